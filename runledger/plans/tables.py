"""Typed entity tables in the session catalog: create if missing, fill, and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runledger.entities import ENTITIES
from runledger.sources import tables as T
from runledger.workspace import new_folder


def table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write each stored table into a new typed table, create-if-missing again, read back, compare.

    ``same`` is true when the rows read back equal the input as a multiset (NULL equal to NULL).
    """
    database = f"runledger_{uuid.uuid4().hex}"
    base = new_folder(spark, "tables")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}'")
    results = []
    for spec in ENTITIES.values():
        name, path = f"{database}.{spec.table}", f"{base}/{spec.table}"
        source = T.stored(spark, root, spec.name)
        T.create_if_missing(spark, name, path, spec)
        T.insert_rows(spark, name, source, spec)
        back = T.create_if_missing(spark, name, path, spec).select(*spec.columns)
        missing = source.exceptAll(back).limit(1).count()
        extra = back.exceptAll(source).limit(1).count()
        results.append((spec.table, back.count(), missing == 0 and extra == 0))
    return spark.createDataFrame(results, "table_name string, rows bigint, same boolean")
