"""A reproducible shuffle of rows into shards, computed and not stored.

Rows are numbered in a total order. A Feistel network permutes the numbers: it splits a number into
two digits and adds a keyed hash of one digit to the other, in turns, which is one-to-one. Numbers
the network sends past the last row go through it again until they land on a row (cycle walking).
The permuted number gives shard and slot, so anyone who knows a row's number can find its place.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.sequence import dense_index

TURNS = 4


def _permuted(df: DataFrame, column: str, high: int, low: int, seed: int) -> DataFrame:
    """``df`` with ``column``, numbers below ``high * low``, sent once through the network."""
    df = df.withColumns({"_high": F.floor(F.col(column) / low), "_low": F.pmod(F.col(column), F.lit(low))})
    for turn in range(TURNS):
        df = df.withColumn("_high", F.pmod(F.col("_high") + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * turn), "_low"), F.lit(high)), F.lit(high)))
        df = df.withColumn("_low", F.pmod(F.col("_low") + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * turn + 1), "_high"), F.lit(low)), F.lit(low)))
    return df.withColumn(column, F.col("_high") * low + F.col("_low")).drop("_high", "_low")


def shuffled(df: DataFrame, column: str, rows: int, seed: int = 0) -> DataFrame:
    """Replace ``column``, row numbers from 0 to ``rows - 1``, by a reproducible permutation of them.

    Fewer than ``sqrt(rows)`` numbers lie past the last row. How often these must walk is counted
    on them first, so every row gets its final place in a fixed number of steps.
    """
    if rows < 2:
        return df
    high = isqrt(rows - 1) + 1
    low = -(-rows // high)
    walks, before = 0, high * low - rows
    past = df.sparkSession.range(rows, high * low).withColumnRenamed("id", "n")
    while before:
        past = _permuted(past, "n", high, low, seed).where(F.col("n") >= rows)
        left, walks = past.count(), walks + 1
        if left == before:  # what is left goes round among itself and is reached from no row
            break
        before = left
    df = _permuted(df, column, high, low, seed)
    for _ in range(walks):
        again = _permuted(df.withColumn("_again", F.col(column)), "_again", high, low, seed)
        df = again.withColumn(column, F.when(F.col(column) < rows, F.col(column)).otherwise(F.col("_again"))).drop("_again")
    return df


def shard_rows(df: DataFrame, shards: int, order: list[Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to every row.

    Shards differ by at most one row. ``order`` fixes the rows' numbers; rows that tie on it must be
    interchangeable. The same rows, order, shard count and seed give the same places.
    """
    keys = [f"key_{n}" for n in range(len(order))]
    numbered = dense_index(df.select(F.struct("*").alias("row"), *[o.alias(k) for o, k in zip(order, keys)]), [F.col(k) for k in keys])
    placed = shuffled(numbered, "row_index", numbered.count(), seed)
    return placed.select(
        "row.*", F.pmod("row_index", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("row_index") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(documents, 40, [F.col("doc_id"), F.col("text_crc32"), F.col("size")]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
