"""Why runs failed, and how many task runs a connection has to bear at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.merge import latest_per_key
from runledger.operators.sequence import running_sum
from runledger.sources import tables as T

FAILED_RUN_DIAGNOSIS_SQL = """
WITH r AS (SELECT id, pipeline_id, run_status, message FROM stored_pipeline_runs QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
t AS (SELECT * FROM stored_task_runs QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
o AS (SELECT * FROM stored_operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
ft AS (SELECT * FROM t WHERE status = 'FAILED' QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY completed_at NULLS LAST, id) = 1),
fo AS (SELECT * FROM o WHERE operation_status = 'FAILED' QUALIFY row_number() OVER (PARTITION BY task_run_id ORDER BY completed_at NULLS LAST, id) = 1)
SELECT r.id, r.pipeline_id, ft.id AS task_run_id, ft.task_name, fo.id AS operation_id, fo.operation_name,
       coalesce(nullif(fo.message, ''), nullif(ft.external_message, ''), nullif(ft.message, ''), nullif(r.message, '')) AS message
FROM r LEFT JOIN ft ON ft.pipeline_run_id = r.id LEFT JOIN fo ON fo.task_run_id = ft.id WHERE r.run_status = 'FAILED'
"""


def _first_failure(rows: DataFrame, status: str, parent: str, carried: list[str]) -> DataFrame:
    """Per parent, the failed row that completed first (``failure``), picked before anything is shuffled whole."""
    order = F.struct(F.col("completed_at").isNull(), "completed_at", "id")
    failed = rows.where((F.col(status) == "FAILED") & F.col(parent).isNotNull())
    return failed.groupBy(F.col(parent).alias("parent")).agg(F.min_by(F.struct("id", *carried), order).alias("failure"))


def failed_run_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """For every failed pipeline run, the task and operation that failed first and the message that explains it."""
    newest = lambda name, columns: latest_per_key(T.stored(spark, root, name).select("id", "loaded_at", *columns), "id", ["loaded_at"])
    runs = newest("pipeline_runs", ["pipeline_id", "run_status", "message"]).where("run_status = 'FAILED'")
    tasks = newest("task_runs", ["pipeline_run_id", "status", "completed_at", "task_name", "message", "external_message"])
    operations = newest("operations", ["task_run_id", "operation_status", "completed_at", "operation_name", "message"])
    task = _first_failure(tasks, "status", "pipeline_run_id", ["task_name", "message", "external_message"]).select(F.col("parent").alias("run"), F.col("failure").alias("t"))
    operation = _first_failure(operations, "operation_status", "task_run_id", ["operation_name", "message"]).select("parent", F.col("failure").alias("o"))
    said = lambda c: F.nullif(F.col(c), F.lit(""))
    return runs.join(task, F.col("id") == F.col("run"), "left").join(operation, F.col("t.id") == F.col("parent"), "left").select(
        "id", "pipeline_id", F.col("t.id").alias("task_run_id"), "t.task_name", F.col("o.id").alias("operation_id"), "o.operation_name",
        F.coalesce(said("o.message"), said("t.external_message"), said("t.message"), said("message")).alias("message"),
    )


PEAK_CONCURRENCY_SQL = """
WITH t AS (SELECT DISTINCT id, connection_id, started_at, completed_at FROM stored_task_runs
           WHERE started_at IS NOT NULL AND (completed_at IS NULL OR completed_at > started_at)),
e AS (SELECT connection_id, started_at AS moment, 1 AS n FROM t UNION ALL SELECT connection_id, completed_at, -1 FROM t WHERE completed_at IS NOT NULL),
m AS (SELECT connection_id, moment, sum(n) AS n FROM e GROUP BY 1, 2),
s AS (SELECT connection_id, moment, sum(n) OVER (PARTITION BY connection_id ORDER BY moment) AS running FROM m)
SELECT connection_id, CAST(running AS BIGINT) AS peak, moment AS peak_at FROM s
QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY running DESC, moment) = 1
"""


def most_at_once(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key`` (NULL is one too), the most spans that were open at any moment and the first such moment.

    A span is open from ``start`` up to but not including ``end``; with a NULL end it stays open. Spans without a start, or
    that do not end after it, are left out. Starts and ends are summed by moment before the shuffle, and the running
    sum of a key is split over time buckets. Returns ``key, peak, peak_at``.
    """
    kept = spans.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    event = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).cast("long").alias("n"))
    # Marks NULL, which joins would drop, apart from every text.
    named: Column = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))
    moments = kept.select(named.alias("_key"), F.inline(F.array(event(start, 1), event(end, -1)))).where("at IS NOT NULL").groupBy("_key", "at").agg(F.sum("n").alias("n"))
    best = running_sum(moments, "_key", "at", "n").groupBy("_key").agg(F.max(F.struct("running", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("early"), "at")).alias("best"))
    return best.select(F.when(F.col("_key") != "", F.substring("_key", 2, 2**31 - 1)).alias(key), F.col("best.running").alias("peak"), F.col("best.at").alias("peak_at"))


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per connection, the most task runs that ever ran at the same moment and when."""
    columns = ["id", "connection_id", "started_at", "completed_at"]
    return most_at_once(T.stored(spark, root, "task_runs").select(*columns).distinct(), "connection_id", "started_at", "completed_at")
