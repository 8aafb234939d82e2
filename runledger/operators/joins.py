"""Joins that keep their tasks even."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_parent(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Left join on the column ``key``, with rows that have none dealt over all tasks.

    Such rows match nothing, but a plain join would send all of them to one task.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).alias("part")
    keyed = parents.select(
        F.struct(key, F.lit(None).cast("bigint").alias("part")).alias("_key"), *[c for c in parents.columns if c != key]
    )
    return rows.withColumn("_key", F.struct(key, spread)).join(keyed, "_key", "left").drop("_key")
