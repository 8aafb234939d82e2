"""Where jobs write their intermediate and output tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir`` (or the checkpoint
directory set on the context). Only when neither is set, as in local runs, a folder under the
warehouse directory is set as the checkpoint directory. Every job run takes a new sub-folder, so a
result never overwrites a table that may still be read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a warehouse sub-folder if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_runledger"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the scratch root for one job run."""
    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, spark: SparkSession, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared location and read it back.

    This cuts the lineage, so a lost executor recomputes from the written files and not from the
    raw input, and several consumers of one expensive result scan it instead of recomputing it.
    """
    path = new_folder(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, spark: SparkSession, name: str, flag: str | None = None) -> tuple[DataFrame, int]:
    """:func:`materialize`, also returning how many rows were written (or had ``flag`` true).

    The count reads the written files (row counts from the Parquet footers, or the one flag
    column), not the plan that produced them.
    """
    out = materialize(df, spark, name)
    return out, (out.count() if flag is None else out.where(F.col(flag)).count())
