"""Ordered-sequence operators that never put one whole group into one task.

A per-key window (``lag`` over all runs of a pipeline) sends every row of a key to one task, so a
key holding a third of the rows would run on a single core. These operators split each key's
sequence into time buckets: row-level windows run per ``(key, bucket)``, and only one summary row
per bucket crosses buckets. The per-key window then runs over buckets, whose number is bounded
by the time span covered, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.workspace import materialize

BUCKET_SECONDS = 3600


def time_bucket(ts: F.Column, seconds: int = BUCKET_SECONDS) -> F.Column:
    """Whole ``seconds``-long buckets since the epoch of a zoneless timestamp."""
    return F.floor(
        F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts) / F.lit(seconds)
    ).cast("bigint")


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, carry: list[str],
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``previous_<c>`` for each ``c`` in ``carry``: the values of the row right before.

    Rows are ordered by ``(ts, tiebreak)`` within each ``key``; ``ts`` must be non-null and the
    pair must be unique per key. The first row of a key gets NULLs.
    """
    bucketed = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    order = [F.col(ts), F.col(tiebreak)]
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = bucketed.select(
        "*", *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in carry], F.row_number().over(inner).alias("_pos")
    )
    last = bucketed.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(across).alias("_before"))
    joined = local.join(carried, [key, "_bucket"], "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"previous_{c}")
            for c in carry
        ],
    )
    return out


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Split each key's timestamps into sessions separated by gaps longer than ``gap_seconds``.

    Two rows less than ``gap_seconds`` apart can never start a new session between them, so with
    buckets ``gap_seconds`` wide a session can only start at the first row of a bucket. Rows are
    reduced to one summary per ``(key, bucket)`` before any ordering across the key.
    Returns ``key, session_no, session_start, session_end, rows``.
    """
    per_bucket = (
        df.withColumn("_bucket", time_bucket(F.col(ts), gap_seconds))
        .groupBy(key, "_bucket")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count("*").alias("_rows"))
    )
    w = Window.partitionBy(key).orderBy("_bucket")
    gap = F.timestamp_diff("MICROSECOND", F.lag("_last").over(w), F.col("_first"))
    starts = per_bucket.withColumn(
        "_start", F.when(F.coalesce(gap > F.lit(gap_seconds * 1_000_000), F.lit(True)), 1).otherwise(0)
    )
    numbered = starts.withColumn("session_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "session_no").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_rows").alias("rows")
    )


def suffix_min(df: DataFrame, key: str, order: str, value: str, chunk: int = 4096) -> DataFrame:
    """Add ``after_<value>``: the least ``value`` over rows of the same key with a greater ``order``.

    ``order`` must be an integer column, unique per key. Rows are split into chunks of ``chunk``
    consecutive ``order`` values; windows run per chunk, and only one minimum per chunk is ordered
    across the key, so no task holds a whole key.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    inner = Window.partitionBy(key, "_chunk").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.min(value).over(inner))
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.min(value).alias("_cmin"))
    across = Window.partitionBy(key).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = per_chunk.select(key, "_chunk", F.min("_cmin").over(across).alias("_later"))
    return local.join(later, [key, "_chunk"], "left").select(
        *df.columns, F.least(F.col("_local"), F.col("_later")).alias(f"after_{value}")
    )


def dense_index(df: DataFrame, order: list[F.Column]) -> DataFrame:
    """Add ``row_index`` (0, 1, 2, ...) in a total ``order`` without moving all rows to one task.

    The rows are range-partitioned, sorted, numbered once and written out; the row count of
    every partition (one small row each) gives each partition its starting offset, added to the
    position within the partition.
    """
    sorted_df = materialize(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ), df.sparkSession, "indexed")
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return sorted_df.join(offsets, "_part").select(
        *df.columns, (F.col("_offset") + F.col("_mono") - F.col("_first")).alias("row_index")
    )


def rank_within(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``rank`` (1, 2, ... in ``value`` order within each key) and ``key_rows``.

    The rows are range-partitioned and sorted by ``(key, value)``, which splits a hot key over
    many tasks, and numbered once; the numbered rows are written out so that the counts and the
    rows they are joined back to come from the same partition layout. Each task counts its rows
    per key (one small row per task and key); a key's offset in a task is the number of its rows
    in earlier tasks. Rows that tie on ``value`` get consecutive ranks in an arbitrary order.
    """
    sorted_df = materialize(df.orderBy(key, value).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ), df.sparkSession, "ranked")
    stats = sorted_df.groupBy("_part", key).agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_part").alias("_o_part"), F.col(key).alias("_o_key"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(key)).alias("key_rows"),
    )
    joined = sorted_df.join(
        offsets, (F.col("_part") == F.col("_o_part")) & F.col(key).eqNullSafe(F.col("_o_key"))
    )
    return joined.select(
        *df.columns, (F.col("_before") + F.col("_mono") - F.col("_first") + 1).alias("rank"), "key_rows"
    )


def running_count(df: DataFrame, key: str, ts: str, tiebreak: str, flag: str,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``running``: how many rows of the key up to and including this one have ``flag`` true.

    Rows are ordered by ``(ts, tiebreak)``; ``ts`` must be non-null. Counts run per
    ``(key, bucket)`` and each bucket adds the total of the key's earlier buckets, so no task
    holds a whole key.
    """
    bucketed = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    hits = F.when(F.col(flag), 1).otherwise(0)
    inner = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.withColumn("_local", F.sum(hits).over(inner))
    totals = bucketed.groupBy(key, "_bucket").agg(F.sum(hits).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(offsets, [key, "_bucket"]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("running")
    )


def running_sum(df: DataFrame, key: str, ts: str, value: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``running``: the sum of ``value`` over the rows of the key up to and including this one's ``ts``.

    ``key`` and ``ts`` must be non-null, and together unique. Sums run per ``(key, bucket)``, and each bucket adds the
    total of the key's earlier buckets, so no task holds a whole key.
    """
    bucketed = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    inner = Window.partitionBy(key, "_bucket").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    totals = bucketed.groupBy(key, "_bucket").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return bucketed.withColumn("_local", F.sum(value).over(inner)).join(offsets, [key, "_bucket"]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("running")
    )
