"""Where the time of pipeline runs goes, and which pipeline versions made runs slower or less reliable."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.operators.merge import latest_per_key
from runledger.operators.sequence import rank_within, running_sum
from runledger.sources import tables as T

RUN_TIME_BREAKDOWN_SQL = """
WITH r AS (SELECT * FROM stored_pipeline_runs QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
k AS (SELECT * FROM r WHERE created_at <= started_at AND started_at <= completed_at),
t AS (SELECT * FROM stored_task_runs QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
w AS (SELECT k.id, greatest(t.started_at, k.started_at) AS a, least(coalesce(t.completed_at, k.completed_at), k.completed_at) AS b
      FROM k JOIN t ON t.pipeline_run_id = k.id WHERE t.started_at IS NOT NULL AND (t.completed_at IS NULL OR t.completed_at > t.started_at)),
s AS (SELECT *, max(b) OVER (PARTITION BY id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM w WHERE a < b),
u AS (SELECT id, sum(greatest(date_diff('microsecond', greatest(a, coalesce(reached, a)), b), 0)) AS busy, sum(date_diff('microsecond', a, b)) AS work FROM s GROUP BY 1)
SELECT k.id, k.pipeline_id, CAST(date_diff('microsecond', created_at, started_at) * 0.000001 AS DECIMAL(38,6)) AS waiting_seconds,
       CAST(coalesce(busy, 0) * 0.000001 AS DECIMAL(38,6)) AS busy_seconds,
       CAST((date_diff('microsecond', started_at, completed_at) - coalesce(busy, 0)) * 0.000001 AS DECIMAL(38,6)) AS idle_seconds,
       CAST(coalesce(work, 0) * 0.000001 AS DECIMAL(38,6)) AS task_seconds
FROM k LEFT JOIN u ON u.id = k.id
"""


def _micros(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def _seconds(micros: Column) -> Column:
    return (F.coalesce(micros, F.lit(0)).cast("decimal(25,0)") * F.lit(Decimal("0.000001"))).cast("decimal(38,6)")


def covered_time(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key``, the microseconds with at least one open span (``busy``) and those of all spans added up (``work``).

    Keys, starts and ends must be non-null, and every span must end after it starts. Starts and ends are summed by moment,
    and a stretch counts from the moment at which the number of open spans leaves 0 to the one at which it is 0 again,
    so no task holds all spans of a key.
    """
    event = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).cast("long").alias("n"))
    moments = spans.select(F.col(key).alias("_key"), F.inline(F.array(event(start, 1), event(end, -1)))).groupBy("_key", "at").agg(F.sum("n").alias("n"))
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at")).cast("decimal(38,0)")
    opened, closed = (F.col("running") > 0) & (F.col("running") == F.col("n")), (F.col("running") == 0) & (F.col("n") < 0)
    return running_sum(moments, "_key", "at", "n").groupBy(F.col("_key").alias(key)).agg(
        F.sum(F.when(closed, since).when(opened, -since)).alias("busy"),
        F.sum(-F.col("n") * since).alias("work"),  # all ends less all starts
    )


def run_time_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each completed pipeline run's time, split into waiting to start, tasks at work and idle gaps.

    ``task_seconds`` adds up the work of all task runs, so that much more of it than ``busy_seconds`` means tasks side by side.
    """
    runs = latest_per_key(T.stored(spark, root, "pipeline_runs").select("id", "pipeline_id", "created_at", "started_at", "completed_at", "loaded_at"), "id", ["loaded_at"])
    runs = runs.where("created_at <= started_at AND started_at <= completed_at")
    tasks = latest_per_key(T.stored(spark, root, "task_runs").select("id", "pipeline_run_id", "started_at", "completed_at", "loaded_at"), "id", ["loaded_at"])
    tasks = tasks.where("started_at IS NOT NULL AND (completed_at IS NULL OR completed_at > started_at)")
    limits = runs.select(F.col("id").alias("run"), F.col("started_at").alias("first"), F.col("completed_at").alias("last"))
    work = tasks.join(limits, F.col("pipeline_run_id") == F.col("run")).select(
        "run", F.greatest("started_at", "first").alias("from"), F.least("completed_at", "last").alias("to")
    ).where(F.col("from") < F.col("to"))
    return runs.join(covered_time(work, "run", "from", "to"), F.col("id") == F.col("run"), "left").select(
        "id", "pipeline_id", _seconds(_micros("created_at", "started_at")).alias("waiting_seconds"), _seconds(F.col("busy")).alias("busy_seconds"),
        _seconds(_micros("started_at", "completed_at") - F.coalesce("busy", F.lit(0))).alias("idle_seconds"), _seconds(F.col("work")).alias("task_seconds"),
    )


VERSION_IMPACT_SQL = """
WITH r AS (SELECT * FROM stored_pipeline_runs QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
v AS (SELECT pipeline_id, pipeline_version_number, count(*) AS runs,
             count(*) FILTER (run_status = 'FAILED') / nullif(count(*) FILTER (run_status IN ('SUCCESS', 'FAILED', 'CANCELLED')), 0) AS failure_rate,
             median(date_diff('microsecond', started_at, completed_at)) FILTER (run_status = 'SUCCESS') / 1e6 AS median_seconds
      FROM r WHERE pipeline_id IS NOT NULL AND pipeline_version_number IS NOT NULL GROUP BY 1, 2)
SELECT *, lag(pipeline_version_number) OVER w AS previous_version, lag(failure_rate) OVER w AS previous_failure_rate,
       lag(median_seconds) OVER w AS previous_median_seconds
FROM v WINDOW w AS (PARTITION BY pipeline_id ORDER BY pipeline_version_number)
"""


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: the middle ``value`` of each key, or the mean of the two middle ones; values must be non-null.

    Ranks come from a range-partitioned sort, so no task holds all values of a key.
    """
    ranked = rank_within(rows.select(key, value), key, value)
    middle = F.abs(2 * F.col("rank") - F.col("key_rows") - 1) <= 1
    return ranked.where(middle).groupBy(key).agg(F.avg(value).alias("median"))


def version_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline version, how often its runs fail and how long successful ones take, beside the version before."""
    columns = ["id", "pipeline_id", "pipeline_version_number", "run_status", "started_at", "completed_at", "loaded_at"]
    runs = latest_per_key(T.stored(spark, root, "pipeline_runs").select(*columns), "id", ["loaded_at"]).where(
        "pipeline_id IS NOT NULL AND pipeline_version_number IS NOT NULL"
    ).withColumn("version", F.struct("pipeline_id", "pipeline_version_number"))
    ended = F.count(F.when(F.col("run_status").isin("SUCCESS", "FAILED", "CANCELLED"), 1))
    counts = runs.groupBy("version").agg(
        F.count("*").alias("runs"), F.try_divide(F.count(F.when(F.col("run_status") == "FAILED", 1)), ended).alias("failure_rate")
    )
    took = runs.where("run_status = 'SUCCESS'").select("version", _micros("started_at", "completed_at").alias("micros")).where("micros IS NOT NULL")
    medians = exact_medians(took, "version", "micros").select(F.col("version").alias("_version"), (F.col("median") / 1e6).alias("median_seconds"))
    versions = counts.join(medians, F.col("version") == F.col("_version"), "left").select("version.*", "runs", "failure_rate", "median_seconds")
    before = Window.partitionBy("pipeline_id").orderBy("pipeline_version_number")
    return versions.select(
        "*", F.lag("pipeline_version_number").over(before).alias("previous_version"),
        F.lag("failure_rate").over(before).alias("previous_failure_rate"), F.lag("median_seconds").over(before).alias("previous_median_seconds"),
    )
