"""Keyed table changes expressed as DataFrame operators.

Parquet tables take no ``MERGE``, ``UPDATE`` or ``DELETE``, so each change returns the new table
as a DataFrame; saving it writes a new table version to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators.places import PLACE, rows_outside
from runledger.workspace import materialize


class InsertRefused(ValueError):
    """An insert with a NULL, repeated or already stored key; nothing was inserted."""


def latest_per_key(rows: DataFrame, key: str | list[str], order: list[str | Column]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (the last arrival); columns may bring an order of their own.

    ``row_number() == 1`` plans as a ``WindowGroupLimit`` on both sides of the shuffle, so a hot
    key is reduced to one row per map task before it is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() if isinstance(c, str) else c for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def without_keys(target: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``target`` whose key is not among ``keys``, repeats included. A NULL key is never matched.

    The keys on both sides are found first, from the key columns alone, and written. Where they are few, they are sent to
    the tasks that read ``target``, and its rows are not moved. With a column of places (see :func:`with_places`), which is
    left out of the result, that holds for any number of keys.
    """
    if PLACE in target.columns:
        return rows_outside(target, target.select(key, PLACE).join(keys.select(key).distinct(), key, "left_semi"))
    matched = keys.select(key).distinct().join(target.select(key), key, "left_semi")
    return target.join(materialize(matched, target.sparkSession, "matched-keys"), key, "left_anti")


def upsert_by_key(target: DataFrame, source: DataFrame, key: str = "id", keys: DataFrame | None = None) -> DataFrame:
    """Insert new keys and overwrite every row of a matched key with the source row.

    Target rows whose key the source lacks are kept unchanged, repeats included. ``source`` must
    hold one row per key (see :func:`latest_per_key`). A NULL target key never matches. ``keys`` may give the keys of
    ``source``, repeated or not, where they are cheaper to read than ``source`` is to compute.
    """
    kept = without_keys(target, source if keys is None else keys, key)
    return kept.unionByName(source.select(*kept.columns))


def refused_keys(target: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """Why ``rows`` cannot be inserted: each offending key with ``null``, ``repeated`` or ``stored``.

    Only the keys are read and shuffled, combined before the shuffle.
    """
    keys = rows.groupBy(key).agg(F.count("*").alias("n"))
    bad = keys.where(F.col(key).isNull() | (F.col("n") > 1)).select(key, F.when(F.col(key).isNull(), "null").otherwise("repeated").alias("reason"))
    return bad.unionByName(target.select(key).join(keys.select(key), key, "left_semi").distinct().select(key, F.lit("stored").alias("reason")))


def new_rows(target: DataFrame, rows: DataFrame, loaded_at: Column | None = None, key: str = "id", named: int = 20) -> DataFrame:
    """``rows`` as they are to be added to ``target``, or :class:`InsertRefused` if one of their keys is bad.

    An insert is refused whole if a key is NULL, given twice or already stored; the error counts the offending keys
    and names the first ``named``. Columns that ``rows`` lack are NULL, and ``loaded_at`` defaults to the time
    of the insert, the same for all rows; a given one is kept.
    """
    refused = refused_keys(target, rows, key)
    if first := refused.orderBy(key, "reason").limit(named).collect():
        raise InsertRefused(f"{refused.count()} keys refused, the first: " + ", ".join(f"{r[0]} ({r['reason']})" for r in first))
    stamp = (F.localtimestamp() if loaded_at is None else loaded_at).cast("timestamp_ntz")
    given = {c: F.col(c) if c in rows.columns else F.lit(None) for c in target.columns}
    given["loaded_at"] = F.coalesce(given["loaded_at"].cast("timestamp_ntz"), stamp)
    return rows.select(*[value.cast(target.schema[c].dataType).alias(c) for c, value in given.items()])


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``condition`` is true; false or NULL leaves a row unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys that are NULL or occur more than once, with their row count and whether all copies agree.

    Copies agree when the least and the greatest row are equal; NULL fields compare equal.
    """
    row = F.struct(*[F.col(c) for c in df.columns if c != key])
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("rows"), (F.min(row).eqNullSafe(F.max(row))).alias("identical"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(F.col(key), "rows", "identical")
    )
