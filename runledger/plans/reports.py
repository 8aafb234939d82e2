"""Reports over the stored entity tables: activity, failures, durations, hierarchy and quality.

Every report is a declarative DataFrame plan: grouped aggregates use map-side partial
aggregation, so a hot key (one pipeline holding a tenth of the task runs, one pipeline run
holding every run-level operation) is combined before it is shuffled. Child tables are
pre-aggregated by their parent key before joining to the parent. Each report that SQL can state
exactly carries that SQL beside it (``*_SQL``), written for DuckDB over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.entities import ENTITIES
from runledger.operators.joins import left_join_parent
from runledger.operators.merge import delete_where, key_violations, update_where
from runledger.operators.sequence import rank_within, running_count, sessions, with_previous
from runledger.sources import tables as T

STORED = {"stored_pipeline_runs": "pipeline_runs", "stored_task_runs": "task_runs", "stored_operations": "operations"}


def _runs(spark, root):
    return T.stored(spark, root, "pipeline_runs")


def _tasks(spark, root):
    return T.stored(spark, root, "task_runs")


def _ops(spark, root):
    return T.stored(spark, root, "operations")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _seconds_between(start, end) -> F.Column:
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)).cast("double")


def _trim_ws(c) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# Activity per account -------------------------------------------------------------------------

ACCOUNT_USAGE_SQL = """
WITH u AS (
  SELECT account_id, 1 AS r, 0 AS t, 0 AS ft, 0 AS o, CAST(NULL AS DECIMAL(38,0)) AS ra FROM stored_pipeline_runs
  UNION ALL
  SELECT account_id, 0, 1, CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END, 0, NULL FROM stored_task_runs
  UNION ALL
  SELECT account_id, 0, 0, 0, 1, rows_affected FROM stored_operations
)
SELECT account_id, CAST(sum(r) AS BIGINT) AS runs, CAST(sum(t) AS BIGINT) AS tasks,
       CAST(sum(ft) AS BIGINT) AS failed_tasks, CAST(sum(o) AS BIGINT) AS operations,
       CAST(sum(ra) AS DECIMAL(38,0)) AS rows_affected
FROM u GROUP BY account_id
"""


def account_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per account: runs, task runs, failed task runs, operations and rows written."""
    zero, none = F.lit(0), F.lit(None).cast("decimal(38,0)")
    u = (
        _runs(spark, root).select("account_id", F.lit(1).alias("r"), zero.alias("t"), zero.alias("ft"),
                                  zero.alias("o"), none.alias("ra"))
        .unionByName(_tasks(spark, root).select(
            "account_id", zero.alias("r"), F.lit(1).alias("t"),
            F.when(F.col("status") == "FAILED", 1).otherwise(0).alias("ft"), zero.alias("o"), none.alias("ra")))
        .unionByName(_ops(spark, root).select(
            "account_id", zero.alias("r"), zero.alias("t"), zero.alias("ft"), F.lit(1).alias("o"),
            F.col("rows_affected").alias("ra")))
    )
    return u.groupBy("account_id").agg(
        F.sum("r").cast("bigint").alias("runs"),
        F.sum("t").cast("bigint").alias("tasks"),
        F.sum("ft").cast("bigint").alias("failed_tasks"),
        F.sum("o").cast("bigint").alias("operations"),
        F.sum("ra").cast("decimal(38,0)").alias("rows_affected"),
    )


# Pipeline runs --------------------------------------------------------------------------------

BRANCH_ACTIVITY_SQL = r"""
SELECT pipeline_id, regexp_replace(branch, '^\s+|\s+$', '', 'g') AS branch, count(*) AS runs,
       count(*) FILTER (WHERE run_status = 'FAILED') AS failed, max(created_at) AS last_run
FROM stored_pipeline_runs GROUP BY 1, 2
"""


def branch_activity(spark: SparkSession, root: str) -> DataFrame:
    """Runs and failures per pipeline and trimmed git branch."""
    return (
        _runs(spark, root)
        .select("pipeline_id", _trim_ws(F.col("branch")).alias("branch"), "run_status", "created_at")
        .groupBy("pipeline_id", "branch")
        .agg(F.count("*").alias("runs"), _count_if(F.col("run_status") == "FAILED").alias("failed"),
             F.max("created_at").alias("last_run"))
    )


COMMIT_REUSE_SQL = """
SELECT "commit", count(DISTINCT id) AS runs, count(DISTINCT pipeline_id) AS pipelines,
       count(DISTINCT branch) AS branches, min(created_at) AS first_created, max(created_at) AS last_created
FROM stored_pipeline_runs WHERE "commit" IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def commit_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Commits that drove two or more distinct runs, with pipelines and branches using them."""
    return (
        _runs(spark, root)
        .where(F.col("commit").isNotNull())
        .groupBy("commit")
        .agg(F.countDistinct("id").alias("runs"), F.countDistinct("pipeline_id").alias("pipelines"),
             F.countDistinct("branch").alias("branches"), F.min("created_at").alias("first_created"),
             F.max("created_at").alias("last_created"))
        .where(F.col("runs") >= 2)
    )


DAILY_RUN_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS day, run_status, count(*) AS runs, count(DISTINCT account_id) AS accounts
FROM stored_pipeline_runs GROUP BY 1, 2
"""


def daily_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline runs per day of creation and status, with distinct accounts."""
    return (
        _runs(spark, root)
        .groupBy(F.to_date("created_at").alias("day"), "run_status")
        .agg(F.count("*").alias("runs"), F.countDistinct("account_id").alias("accounts"))
    )


FAILURE_RATES_SQL = """
SELECT pipeline_id, env_name, count(*) AS finished, count(*) FILTER (WHERE run_status = 'FAILED') AS failed,
       CAST(count(*) FILTER (WHERE run_status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate
FROM stored_pipeline_runs WHERE run_status IN ('SUCCESS', 'FAILED', 'CANCELLED') GROUP BY 1, 2
"""


def failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of finished runs that failed, per pipeline and environment name as stored."""
    return (
        _runs(spark, root)
        .where(F.col("run_status").isin("SUCCESS", "FAILED", "CANCELLED"))
        .groupBy("pipeline_id", "env_name")
        .agg(F.count("*").alias("finished"), _count_if(F.col("run_status") == "FAILED").alias("failed"))
        .withColumn("failure_rate", (F.col("failed") / F.col("finished")).cast("double"))
    )


NEWEST_RUN_EACH_SQL = """
SELECT pipeline_id, id, run_status, created_at, completed_at, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_id ORDER BY created_at DESC NULLS LAST, id DESC, loaded_at DESC) AS rn,
         count(*) OVER (PARTITION BY pipeline_id) AS runs
  FROM stored_pipeline_runs WHERE pipeline_id IS NOT NULL)
WHERE rn = 1
"""


def newest_run_each(spark: SparkSession, root: str) -> DataFrame:
    """The most recent run of every pipeline, with its status and the pipeline's run count."""
    order = F.struct(F.col("created_at").isNotNull(), "created_at", "id", "loaded_at")
    return (
        _runs(spark, root)
        .where(F.col("pipeline_id").isNotNull())
        .groupBy("pipeline_id")
        .agg(F.max_by(F.struct("id", "run_status", "created_at", "completed_at"), order).alias("n"),
             F.count("*").alias("runs"))
        .select("pipeline_id", "n.id", "n.run_status", "n.created_at", "n.completed_at", "runs")
    )


RUN_DURATIONS_SQL = """
WITH d AS (
  SELECT pipeline_id, CASE WHEN started_at IS NOT NULL AND completed_at IS NOT NULL
    THEN CAST(date_diff('microsecond', started_at, completed_at) AS DOUBLE) / 1e6 END AS duration
  FROM stored_pipeline_runs
)
SELECT pipeline_id, count(*) AS runs, count(duration) AS timed_runs, avg(duration) AS avg_seconds,
       min(duration) AS min_seconds, max(duration) AS max_seconds
FROM d GROUP BY 1
"""


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline: runs, timed runs and the mean, least and greatest run duration in seconds."""
    d = _runs(spark, root).select("pipeline_id", _seconds_between(F.col("started_at"), F.col("completed_at")).alias("d"))
    return d.groupBy("pipeline_id").agg(
        F.count("*").alias("runs"), F.count("d").alias("timed_runs"), F.avg("d").alias("avg_seconds"),
        F.min("d").alias("min_seconds"), F.max("d").alias("max_seconds"),
    )


RUN_SESSIONS_SQL = """
WITH r AS (
  SELECT pipeline_id, id, min(created_at) AS created_at FROM stored_pipeline_runs
  WHERE pipeline_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, lag(created_at) OVER (PARTITION BY pipeline_id ORDER BY created_at, id) AS prev FROM r
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, created_at) > 3600000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY pipeline_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS session_no FROM g
)
SELECT pipeline_id, CAST(session_no AS INTEGER) AS session_no, min(created_at) AS session_start,
       max(created_at) AS session_end, count(*) AS runs
FROM s GROUP BY 1, 2
"""


def run_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each pipeline's runs grouped into bursts separated by quiet gaps of more than an hour."""
    runs = (
        _runs(spark, root)
        .where(F.col("pipeline_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("pipeline_id", "id")
        .agg(F.min("created_at").alias("created_at"))
    )
    return sessions(runs, "pipeline_id", "created_at", 3600).select(
        "pipeline_id", F.col("session_no").cast("int").alias("session_no"), "session_start", "session_end",
        F.col("rows").cast("bigint").alias("runs"),
    )


SLA_BREACHES_SQL = """
WITH d AS (
  SELECT id, pipeline_id, CAST(date_diff('microsecond', started_at, completed_at) AS DOUBLE) / 1e6 AS duration_seconds
  FROM stored_pipeline_runs
  WHERE pipeline_id IS NOT NULL AND started_at IS NOT NULL AND completed_at IS NOT NULL
), p AS (
  SELECT pipeline_id, quantile_disc(duration_seconds, 0.95) AS p95_seconds FROM d GROUP BY 1 HAVING count(*) >= 20
)
SELECT d.id, d.pipeline_id, d.duration_seconds, p.p95_seconds FROM d JOIN p USING (pipeline_id)
WHERE d.duration_seconds > p.p95_seconds
"""


def nearest_rank_percentile(values: DataFrame, key: str, value: str, fraction: float) -> DataFrame:
    """Exact nearest-rank percentile per key: the least value with at least ``fraction`` at or below.

    That is the value at rank ``ceil(fraction * n)`` in ascending order; ranks come from a global
    range-partitioned sort, so no task holds a whole key. Returns ``key, n, value``.
    """
    ranked = rank_within(values.select(key, value), key, value)
    hit = ranked.where(F.col("rank") == F.greatest(F.ceil(F.col("key_rows") * F.lit(fraction)), F.lit(1)))
    return hit.select(key, F.col("key_rows").alias("n"), value)


def sla_breaches(spark: SparkSession, root: str, fraction: float = 0.95, min_runs: int = 20) -> DataFrame:
    """Completed runs slower than their pipeline's 95th-percentile duration (pipelines with 20+ runs)."""
    d = (
        _runs(spark, root)
        .where(F.col("pipeline_id").isNotNull())
        .select("id", "pipeline_id", _seconds_between(F.col("started_at"), F.col("completed_at")).alias("duration_seconds"))
        .where(F.col("duration_seconds").isNotNull())
    )
    p95 = nearest_rank_percentile(d, "pipeline_id", "duration_seconds", fraction).where(F.col("n") >= min_runs)
    p95 = p95.select("pipeline_id", F.col("duration_seconds").alias("p95_seconds"))
    return d.join(p95, "pipeline_id").where(F.col("duration_seconds") > F.col("p95_seconds")).select(
        "id", "pipeline_id", "duration_seconds", "p95_seconds"
    )


VERSION_REGRESSIONS_SQL = """
WITH r AS (
  SELECT pipeline_id, id, created_at, pipeline_version_number AS version FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, id ORDER BY loaded_at DESC) AS rn
    FROM stored_pipeline_runs WHERE pipeline_id IS NOT NULL)
  WHERE rn = 1
), o AS (
  SELECT *, lag(id) OVER w AS previous_id, lag(version) OVER w AS previous_version
  FROM r WHERE created_at IS NOT NULL AND version IS NOT NULL
  WINDOW w AS (PARTITION BY pipeline_id ORDER BY created_at, id)
)
SELECT id, pipeline_id, created_at, version, previous_id, previous_version FROM o WHERE version < previous_version
"""


def version_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Runs that used an older pipeline version than the run right before them."""
    latest = (
        _runs(spark, root)
        .where(F.col("pipeline_id").isNotNull())
        .groupBy("pipeline_id", "id")
        .agg(F.max_by(F.struct("created_at", F.col("pipeline_version_number").alias("version")), "loaded_at").alias("r"))
        .select("pipeline_id", "id", "r.created_at", "r.version")
        .where(F.col("created_at").isNotNull() & F.col("version").isNotNull())
    )
    prev = with_previous(latest, "pipeline_id", "created_at", "id", ["id", "version"])
    return prev.where(F.col("version") < F.col("previous_version")).select(
        "id", "pipeline_id", "created_at", "version", "previous_id", "previous_version"
    )


RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id, loaded_at DESC) AS INTEGER) AS rank, *
FROM stored_pipeline_runs ORDER BY created_at DESC NULLS FIRST, id, loaded_at DESC LIMIT 100
"""


def top_k(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1 to ``k``.

    ``orderBy().limit()`` plans as a top-k (each task keeps k rows), so only k rows per task
    are exchanged and only k rows are ranked in the final window.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def recent_runs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Newest pipeline runs first (NULL creation time first, then id), the top ``k``."""
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc(), F.col("loaded_at").desc()]
    return top_k(_runs(spark, root), order, k)


UPDATE_WHERE_SQL = """
SELECT id, pipeline_id, pipeline_name, account_id, env_id, env_name,
       CASE WHEN c THEN 'TIMED_OUT' ELSE run_status END AS run_status,
       CASE WHEN c THEN 'no update for 3 days' ELSE message END AS message,
       created_at, updated_at, completed_at, started_at, branch, "commit", pipeline_version_number,
       CASE WHEN c THEN TIMESTAMP '2026-10-01 01:00:00' ELSE loaded_at END AS loaded_at
FROM (SELECT *, coalesce(run_status = 'RUNNING' AND updated_at < TIMESTAMP '2026-09-28 00:00:00', false) AS c
      FROM stored_pipeline_runs)
"""


def mark_timed_out(runs: DataFrame, as_of: dt.datetime, stamp: dt.datetime, days: int = 3) -> DataFrame:
    """Runs stuck in RUNNING with no update for ``days`` days become TIMED_OUT, stamped ``stamp``."""
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    cond = (F.col("run_status") == "RUNNING") & (F.col("updated_at") < cutoff)
    return update_where(runs, cond, {
        "run_status": F.lit("TIMED_OUT"),
        "message": F.lit(f"no update for {days} days"),
        "loaded_at": F.lit(stamp).cast("timestamp_ntz"),
    })


def update_where_query(spark: SparkSession, root: str) -> DataFrame:
    """Mark runs stuck in RUNNING since before 2026-09-28 as timed out."""
    return mark_timed_out(_runs(spark, root), dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 1, 1))


# Task runs ------------------------------------------------------------------------------------

CONNECTION_FAILURE_RATES_SQL = """
SELECT connection_id, count(*) AS finished, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate,
       max(completed_at) FILTER (WHERE status = 'FAILED') AS last_failure
FROM stored_task_runs WHERE status IN ('SUCCESS', 'FAILED', 'SKIPPED', 'CANCELLED') GROUP BY 1
"""


def connection_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per connection, the share of finished task runs that failed and the last failure."""
    failed = F.col("status") == "FAILED"
    return (
        _tasks(spark, root)
        .where(F.col("status").isin("SUCCESS", "FAILED", "SKIPPED", "CANCELLED"))
        .groupBy("connection_id")
        .agg(F.count("*").alias("finished"), _count_if(failed).alias("failed"),
             F.max(F.when(failed, F.col("completed_at"))).alias("last_failure"))
        .select("connection_id", "finished", "failed", (F.col("failed") / F.col("finished")).cast("double").alias(
            "failure_rate"), "last_failure")
    )


FILTER_TASK_STATUS_SQL = "SELECT * FROM stored_task_runs WHERE status = 'SUCCESS'"


def tasks_with_status(tasks: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """Task runs whose status equals ``status`` exactly (case and white space matter)."""
    return tasks.where(F.col("status") == F.lit(status))


def filter_task_status(spark: SparkSession, root: str, status: str = "SUCCESS") -> DataFrame:
    """Task runs with status SUCCESS."""
    return tasks_with_status(_tasks(spark, root), status)


LONG_RUNNING_TASKS_SQL = """
SELECT id, pipeline_run_id, task_name, started_at,
       CAST(date_diff('microsecond', started_at, TIMESTAMP '2026-10-01 00:00:00') AS DOUBLE) / 3.6e9 AS hours_running
FROM stored_task_runs
WHERE status = 'RUNNING' AND started_at IS NOT NULL AND started_at < TIMESTAMP '2026-09-30 18:00:00'
"""


def long_running_tasks(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 10, 1),
                       limit_hours: float = 6) -> DataFrame:
    """Task runs still RUNNING more than ``limit_hours`` after they started, as of ``as_of``."""
    now = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.lit(as_of - dt.timedelta(hours=limit_hours)).cast("timestamp_ntz")
    return (
        _tasks(spark, root)
        .where((F.col("status") == "RUNNING") & F.col("started_at").isNotNull() & (F.col("started_at") < cutoff))
        .select("id", "pipeline_run_id", "task_name", "started_at",
                (_seconds_between(F.col("started_at"), now) / 3600).alias("hours_running"))
    )


RETRY_SUMMARY_SQL = """
SELECT integration, integration_job, count(*) AS tasks, count(*) FILTER (WHERE number_of_attempts > 1) AS retried,
       max(number_of_attempts) AS max_attempts, avg(CAST(number_of_attempts AS DOUBLE)) AS avg_attempts
FROM stored_task_runs GROUP BY 1, 2
"""


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per integration and job: task runs, retried ones, and the greatest and mean attempt count."""
    return _tasks(spark, root).groupBy("integration", "integration_job").agg(
        F.count("*").alias("tasks"),
        _count_if(F.col("number_of_attempts") > 1).alias("retried"),
        F.max("number_of_attempts").alias("max_attempts"),
        F.avg(F.col("number_of_attempts").cast("double")).alias("avg_attempts"),
    )


TABLE_SCAN_SQL = "SELECT * FROM stored_task_runs"


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored task-run table read with its declared schema."""
    return _tasks(spark, root)


TASK_STATUS_BY_RUN_SQL = """
SELECT pipeline_run_id, count(*) AS tasks,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running, count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED', 'RUNNING', 'SKIPPED')) AS other
FROM stored_task_runs GROUP BY 1
"""


def task_status_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline run, how many of its task runs are in each status."""
    s = F.col("status")
    known = ["SUCCESS", "FAILED", "RUNNING", "SKIPPED"]
    return _tasks(spark, root).groupBy("pipeline_run_id").agg(
        F.count("*").alias("tasks"),
        _count_if(s == "SUCCESS").alias("succeeded"),
        _count_if(s == "FAILED").alias("failed"),
        _count_if(s == "RUNNING").alias("running"),
        _count_if(s == "SKIPPED").alias("skipped"),
        _count_if(s.isNull() | ~s.isin(*known)).alias("other"),
    )


# Operations -----------------------------------------------------------------------------------

DELETE_WHERE_SQL = """
SELECT * FROM stored_operations WHERE NOT coalesce(completed_at < TIMESTAMP '2026-07-01 00:00:00', false)
"""


def delete_completed_before(ops: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Retention: drop operations completed before ``cutoff``; a NULL completion time stays."""
    return delete_where(ops, F.col("completed_at") < F.lit(cutoff).cast("timestamp_ntz"))


def delete_where_query(spark: SparkSession, root: str) -> DataFrame:
    """Delete operations completed before 2026-07-01."""
    return delete_completed_before(_ops(spark, root), dt.datetime(2026, 7, 1))


OPERATIONS_FOR_RUN_SQL = """
SELECT * FROM stored_operations WHERE pipeline_run_id = (
  SELECT pipeline_run_id FROM stored_operations WHERE pipeline_run_id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, pipeline_run_id LIMIT 1)
"""


def operations_of_run(ops: DataFrame, run_id: str) -> DataFrame:
    """All operations of one pipeline run (exact match; NULL never matches)."""
    return ops.where(F.col("pipeline_run_id") == F.lit(run_id))


def busiest_run_id(ops: DataFrame) -> str | None:
    """The pipeline run with the most operations (least id on ties), as a parameter value."""
    row = (
        ops.where(F.col("pipeline_run_id").isNotNull())
        .groupBy("pipeline_run_id").count()
        .orderBy(F.col("count").desc(), "pipeline_run_id")
        .first()
    )
    return None if row is None else row["pipeline_run_id"]


def operations_for_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Operations of one pipeline run; by default the run with the most operations."""
    ops = _ops(spark, root)
    return operations_of_run(ops, run_id if run_id is not None else busiest_run_id(ops))


ROWS_AFFECTED_DAILY_SQL = """
SELECT CAST(started_at AS DATE) AS day, operation_type, count(*) AS operations,
       count(*) FILTER (WHERE operation_status = 'FAILED') AS failed, CAST(sum(rows_affected) AS DECIMAL(38,0)) AS rows_affected
FROM stored_operations GROUP BY 1, 2
"""


def rows_affected_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per day of start and operation type, with operation and failure counts."""
    return _ops(spark, root).groupBy(F.to_date("started_at").alias("day"), "operation_type").agg(
        F.count("*").alias("operations"),
        _count_if(F.col("operation_status") == "FAILED").alias("failed"),
        F.sum("rows_affected").cast("decimal(38,0)").alias("rows_affected"),
    )


SLOWEST_OPERATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY operation_duration DESC, id, loaded_at DESC) AS INTEGER) AS rank,
       id, operation_name, operation_type, pipeline_run_id, operation_duration
FROM stored_operations WHERE operation_duration IS NOT NULL
ORDER BY operation_duration DESC, id, loaded_at DESC LIMIT 100
"""


def slowest_operations(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` longest operations by reported duration."""
    order = [F.col("operation_duration").desc(), F.col("id").asc(), F.col("loaded_at").desc()]
    ops = _ops(spark, root).where(F.col("operation_duration").isNotNull())
    return top_k(ops, order, k).select("rank", "id", "operation_name", "operation_type", "pipeline_run_id",
                                        "operation_duration")


# Across the hierarchy -------------------------------------------------------------------------

HIERARCHY_MISMATCHES_SQL = """
SELECT t.id AS task_run_id, r.id AS pipeline_run_id,
       coalesce(bool_or(t.account_id <> r.account_id), false) AS account_differs,
       coalesce(bool_or(t.pipeline_id <> r.pipeline_id), false) AS pipeline_differs
FROM stored_task_runs t JOIN stored_pipeline_runs r ON t.pipeline_run_id = r.id
GROUP BY 1, 2 HAVING bool_or(t.account_id <> r.account_id) OR bool_or(t.pipeline_id <> r.pipeline_id)
"""


def hierarchy_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Task runs whose account or pipeline disagrees with their pipeline run's."""
    t = _tasks(spark, root).select(F.col("id").alias("task_run_id"), "pipeline_run_id", "account_id", "pipeline_id")
    r = _runs(spark, root).select(F.col("id").alias("pipeline_run_id"), F.col("account_id").alias("r_account"),
                                  F.col("pipeline_id").alias("r_pipeline")).dropDuplicates()
    pairs = t.join(r, "pipeline_run_id")
    return (
        pairs.groupBy("task_run_id", "pipeline_run_id")
        .agg(F.coalesce(F.bool_or(F.col("account_id") != F.col("r_account")), F.lit(False)).alias("account_differs"),
             F.coalesce(F.bool_or(F.col("pipeline_id") != F.col("r_pipeline")), F.lit(False)).alias("pipeline_differs"))
        .where(F.col("account_differs") | F.col("pipeline_differs"))
    )


OPERATIONS_ENRICHED_SQL = """
SELECT o.id, o.operation_status, t.task_name, t.status AS task_status, r.pipeline_id, r.env_name, r.run_status
FROM stored_operations o
LEFT JOIN stored_task_runs t ON t.id = o.task_run_id
LEFT JOIN stored_pipeline_runs r ON r.id = o.pipeline_run_id
"""


def operations_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Operations with their task run's name and status and their pipeline run's attributes."""
    o = _ops(spark, root).select("id", "operation_status", "task_run_id", "pipeline_run_id")
    t = _tasks(spark, root).select(F.col("id").alias("task_run_id"), "task_name", F.col("status").alias("task_status"))
    r = _runs(spark, root).select(F.col("id").alias("pipeline_run_id"), "pipeline_id", "env_name", "run_status")
    return left_join_parent(left_join_parent(o, t, "task_run_id"), r, "pipeline_run_id").select(
        "id", "operation_status", "task_name", "task_status", "pipeline_id", "env_name", "run_status"
    )


ORPHAN_OPERATIONS_SQL = """
SELECT o.id,
       bool_or(o.task_run_id IS NOT NULL AND t.id IS NULL) AS missing_task,
       bool_or(o.pipeline_run_id IS NULL OR r.id IS NULL) AS missing_run
FROM stored_operations o
LEFT JOIN (SELECT DISTINCT id FROM stored_task_runs) t ON t.id = o.task_run_id
LEFT JOIN (SELECT DISTINCT id FROM stored_pipeline_runs) r ON r.id = o.pipeline_run_id
GROUP BY o.id
HAVING bool_or(o.task_run_id IS NOT NULL AND t.id IS NULL) OR bool_or(o.pipeline_run_id IS NULL OR r.id IS NULL)
"""


def orphan_operations(spark: SparkSession, root: str) -> DataFrame:
    """Operations whose task run or pipeline run is in no stored table."""
    o = _ops(spark, root).select("id", "task_run_id", "pipeline_run_id")
    t = _tasks(spark, root).select(F.col("id").alias("task_run_id")).distinct().withColumn("_t", F.lit(True))
    r = _runs(spark, root).select(F.col("id").alias("pipeline_run_id")).distinct().withColumn("_r", F.lit(True))
    j = left_join_parent(left_join_parent(o, t, "task_run_id"), r, "pipeline_run_id")
    return (
        j.groupBy("id")
        .agg(F.bool_or(F.col("task_run_id").isNotNull() & F.col("_t").isNull()).alias("missing_task"),
             F.bool_or(F.col("pipeline_run_id").isNull() | F.col("_r").isNull()).alias("missing_run"))
        .where(F.col("missing_task") | F.col("missing_run"))
    )


ORPHAN_TASK_RUNS_SQL = """
SELECT t.id, min(t.pipeline_run_id) AS pipeline_run_id
FROM stored_task_runs t LEFT JOIN (SELECT DISTINCT id FROM stored_pipeline_runs) r ON r.id = t.pipeline_run_id
WHERE t.pipeline_run_id IS NULL OR r.id IS NULL
GROUP BY t.id
"""


def orphan_task_runs(spark: SparkSession, root: str) -> DataFrame:
    """Task runs whose pipeline run is in no stored table."""
    t = _tasks(spark, root).select("id", "pipeline_run_id")
    r = _runs(spark, root).select(F.col("id").alias("pipeline_run_id")).distinct().withColumn("_r", F.lit(True))
    return (
        left_join_parent(t, r, "pipeline_run_id")
        .where(F.col("pipeline_run_id").isNull() | F.col("_r").isNull())
        .groupBy("id")
        .agg(F.min("pipeline_run_id").alias("pipeline_run_id"))
    )


RUN_ROLLUP_SQL = """
WITH r AS (
  SELECT id, pipeline_id, run_status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, updated_at DESC NULLS LAST) AS rn
    FROM stored_pipeline_runs)
  WHERE rn = 1
), t AS (
  SELECT pipeline_run_id, count(*) AS tasks, count(*) FILTER (WHERE status = 'FAILED') AS failed_tasks
  FROM stored_task_runs GROUP BY 1
), o AS (
  SELECT pipeline_run_id, count(*) AS operations, sum(rows_affected) AS rows_affected FROM stored_operations GROUP BY 1
)
SELECT r.id, r.pipeline_id, r.run_status, coalesce(t.tasks, 0) AS tasks, coalesce(t.failed_tasks, 0) AS failed_tasks,
       coalesce(o.operations, 0) AS operations, CAST(o.rows_affected AS DECIMAL(38,0)) AS rows_affected
FROM r LEFT JOIN t ON t.pipeline_run_id = r.id LEFT JOIN o ON o.pipeline_run_id = r.id
"""


def run_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each pipeline run with counts of its task runs, failed tasks, operations and rows written.

    Children are aggregated by ``pipeline_run_id`` first (partial aggregation folds a hot run
    before the shuffle), so the joins see one row per run on every side.
    """
    order = F.struct("loaded_at", F.col("updated_at").isNotNull(), "updated_at")
    r = (
        _runs(spark, root)
        .groupBy("id")
        .agg(F.max_by(F.struct("pipeline_id", "run_status"), order).alias("r"))
        .select("id", "r.pipeline_id", "r.run_status")
    )
    t = _tasks(spark, root).groupBy(F.col("pipeline_run_id").alias("id")).agg(
        F.count("*").alias("tasks"), _count_if(F.col("status") == "FAILED").alias("failed_tasks"))
    o = _ops(spark, root).groupBy(F.col("pipeline_run_id").alias("id")).agg(
        F.count("*").alias("operations"), F.sum("rows_affected").alias("rows_affected"))
    return r.join(t, "id", "left").join(o, "id", "left").select(
        "id", "pipeline_id", "run_status",
        F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("failed_tasks", F.lit(0)).cast("bigint").alias("failed_tasks"),
        F.coalesce("operations", F.lit(0)).cast("bigint").alias("operations"),
        F.col("rows_affected").cast("decimal(38,0)").alias("rows_affected"),
    )


RUN_TASK_SPAN_SQL = """
WITH t AS (
  SELECT pipeline_run_id, min(started_at) AS first_task_start, max(completed_at) AS last_task_end
  FROM stored_task_runs WHERE pipeline_run_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT id, min(started_at) AS run_started_at, max(completed_at) AS run_completed_at FROM stored_pipeline_runs GROUP BY 1
)
SELECT t.pipeline_run_id, first_task_start, last_task_end, run_started_at, run_completed_at,
       last_task_end > run_completed_at AS overrun
FROM t LEFT JOIN r ON r.id = t.pipeline_run_id
"""


def run_task_span(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline run: first task start and last task end against the run's own times."""
    t = (
        _tasks(spark, root)
        .where(F.col("pipeline_run_id").isNotNull())
        .groupBy("pipeline_run_id")
        .agg(F.min("started_at").alias("first_task_start"), F.max("completed_at").alias("last_task_end"))
    )
    r = _runs(spark, root).groupBy(F.col("id").alias("pipeline_run_id")).agg(
        F.min("started_at").alias("run_started_at"), F.max("completed_at").alias("run_completed_at"))
    return t.join(r, "pipeline_run_id", "left").select(
        "pipeline_run_id", "first_task_start", "last_task_end", "run_started_at", "run_completed_at",
        (F.col("last_task_end") > F.col("run_completed_at")).alias("overrun"),
    )


# Data quality ---------------------------------------------------------------------------------


def _stored_tables(spark, root):
    return {name: T.stored(spark, root, entity) for name, entity in STORED.items()}


FRESHNESS_REPORT_SQL = """
WITH f AS (
  SELECT 'stored_pipeline_runs' AS table_name, count(*) AS rows, max(updated_at) AS latest_change,
         max(loaded_at) AS latest_load FROM stored_pipeline_runs
  UNION ALL
  SELECT 'stored_task_runs', count(*), max(updated_at), max(loaded_at) FROM stored_task_runs
  UNION ALL
  SELECT 'stored_operations', count(*), max(inserted_at), max(loaded_at) FROM stored_operations
)
SELECT *, CAST(date_diff('microsecond', latest_change, latest_load) AS DOUBLE) / 1e6 AS lag_seconds FROM f
"""


def freshness_report(spark: SparkSession, root: str) -> DataFrame:
    """How current each stored table is: newest change, newest load and the lag between them."""
    parts = []
    for name, df in _stored_tables(spark, root).items():
        change = ENTITIES[STORED[name]].change_column
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                            F.max(change).alias("latest_change"), F.max("loaded_at").alias("latest_load")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("lag_seconds", _seconds_between(F.col("latest_change"), F.col("latest_load")))


KEY_VIOLATIONS_SQL = """
SELECT 'stored_pipeline_runs' AS table_name, id, count(*) AS rows, count(DISTINCT s) = 1 AS identical
FROM (SELECT id, to_json(t) AS s FROM stored_pipeline_runs t) GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stored_task_runs', id, count(*), count(DISTINCT s) = 1
FROM (SELECT id, to_json(t) AS s FROM stored_task_runs t) GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stored_operations', id, count(*), count(DISTINCT s) = 1
FROM (SELECT id, to_json(t) AS s FROM stored_operations t) GROUP BY id HAVING id IS NULL OR count(*) > 1
"""


def key_violations_query(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated ids in the three stored tables, and whether the repeats are exact copies."""
    parts = [key_violations(df, "id").select(F.lit(name).alias("table_name"), "id", "rows", "identical")
             for name, df in _stored_tables(spark, root).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _null_profile_sql() -> str:
    parts = []
    for name, entity in STORED.items():
        for c in ENTITIES[entity].columns:
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count(\"{c}\") AS nulls, "
                f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) - count(\"{c}\") AS DOUBLE) / count(*) END "
                f"AS null_fraction FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of SQL NULLs in every column of the three stored tables (one scan per table)."""
    parts = []
    for name, df in _stored_tables(spark, root).items():
        cols = df.columns
        counts = df.agg(F.count("*").alias("_rows"), *[_count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("s"),
        )
        parts.append(stacked.select("table_name", "s.column_name", "rows", "s.nulls",
                                    F.when(F.col("rows") > 0, F.col("s.nulls") / F.col("rows")).alias("null_fraction")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


STATUS_COLUMNS = [
    ("stored_pipeline_runs", "run_status"),
    ("stored_task_runs", "status"),
    ("stored_task_runs", "external_status"),
    ("stored_operations", "operation_status"),
    ("stored_operations", "external_status"),
]

STATUS_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
    f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS rows FROM {t} GROUP BY {c}"
    for t, c in STATUS_COLUMNS
)


def status_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw value of every status column with its trimmed upper-case form and row count."""
    tables = _stored_tables(spark, root)
    parts = []
    for name in STORED:
        cols = [c for t, c in STATUS_COLUMNS if t == name]
        df = tables[name]
        tagged = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                               for c in cols])).alias("s"))
        parts.append(tagged.select(F.lit(name).alias("table_name"), "s.column_name", "s.value"))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("rows")).select(
        "table_name", "column_name", "value", F.upper(_trim_ws(F.col("value"))).alias("normalized"), "rows"
    )


# Further reports --------------------------------------------------------------------------------

TASK_RETRY_OUTCOMES_SQL = """
SELECT task_id, count(*) AS retried_runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CASE WHEN count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS DOUBLE)
                 / count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) END AS recovery_rate,
       max(number_of_attempts) AS max_attempts
FROM stored_task_runs WHERE task_id IS NOT NULL AND number_of_attempts > 1 GROUP BY 1
"""


def task_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per task definition: task runs that needed retries and how often the retries recovered."""
    s = F.col("status")
    finished = _count_if(s.isin("SUCCESS", "FAILED"))
    return (
        _tasks(spark, root)
        .where(F.col("task_id").isNotNull() & (F.col("number_of_attempts") > 1))
        .groupBy("task_id")
        .agg(F.count("*").alias("retried_runs"), _count_if(s == "SUCCESS").alias("succeeded"),
             _count_if(s == "FAILED").alias("failed"), finished.alias("_finished"),
             F.max("number_of_attempts").alias("max_attempts"))
        .select("task_id", "retried_runs", "succeeded", "failed",
                F.when(F.col("_finished") > 0, F.col("succeeded") / F.col("_finished")).alias("recovery_rate"),
                "max_attempts")
    )


OPERATION_RETRIES_SQL = """
WITH timed AS (
  SELECT *, max(started_at) OVER (PARTITION BY task_run_id, operation_name) AS last_start
  FROM operation_attempts WHERE task_run_id IS NOT NULL
), repeated AS (
  SELECT task_run_id, operation_name, count(DISTINCT id) AS attempts,
         coalesce(bool_or(operation_status = 'SUCCESS') FILTER (WHERE started_at IS NOT DISTINCT FROM last_start), false) AS ok
  FROM timed GROUP BY 1, 2 HAVING count(DISTINCT id) > 1
)
SELECT operation_name, count(*) AS repeated, CAST(sum(attempts - 1) AS BIGINT) AS extra_attempts,
       count(*) FILTER (WHERE ok) AS recovered, count(*) FILTER (WHERE NOT ok) AS not_recovered
FROM repeated GROUP BY 1
"""


def operation_retries(spark: SparkSession, root: str) -> DataFrame:
    """Per operation name: task runs that repeated it, extra attempts, and whether the last succeeded.

    Attempts are combined by id first, so an operation that polls for long is spread over tasks.
    Attempts that never started come before all others; of several last ones, one success is enough.
    """
    last = F.struct("started_at", F.coalesce(F.col("operation_status") == "SUCCESS", F.lit(False)).alias("ok"))
    attempts = (
        T.read_entity_table(spark, T.table_path(root, "operation_attempts"), ENTITIES["operations"])
        .where(F.col("task_run_id").isNotNull())
        .groupBy("task_run_id", "operation_name", "id")
        .agg(F.max(last).alias("last"))
    )
    repeated = attempts.groupBy("task_run_id", "operation_name").agg(
        F.count("id").alias("attempts"), F.max("last").alias("last")
    ).where("attempts > 1")
    return repeated.groupBy("operation_name").agg(
        F.count("*").alias("repeated"), F.sum(F.col("attempts") - 1).alias("extra_attempts"),
        _count_if(F.col("last.ok")).alias("recovered"), _count_if(~F.col("last.ok")).alias("not_recovered"),
    )


ACCOUNT_FRESHNESS_SQL = """
WITH u AS (
  SELECT account_id, 'stored_pipeline_runs' AS table_name, updated_at AS changed_at, loaded_at FROM stored_pipeline_runs
  UNION ALL SELECT account_id, 'stored_task_runs', updated_at, loaded_at FROM stored_task_runs
  UNION ALL SELECT account_id, 'stored_operations', inserted_at, loaded_at FROM stored_operations
)
SELECT account_id, table_name, count(*) AS rows, max(changed_at) AS latest_change, max(loaded_at) AS latest_load,
       CAST(date_diff('microsecond', max(changed_at), max(loaded_at)) AS DOUBLE) / 1e6 AS lag_seconds
FROM u GROUP BY 1, 2
"""


def account_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per account and stored table: newest change, newest load and their lag, to spot stalled feeds."""
    parts = []
    for name, df in _stored_tables(spark, root).items():
        change = ENTITIES[STORED[name]].change_column
        parts.append(df.select("account_id", F.lit(name).alias("table_name"), F.col(change).alias("changed_at"),
                               "loaded_at"))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("account_id", "table_name").agg(
        F.count("*").alias("rows"), F.max("changed_at").alias("latest_change"), F.max("loaded_at").alias("latest_load")
    ).withColumn("lag_seconds", _seconds_between(F.col("latest_change"), F.col("latest_load")))


INTEGRATION_USAGE_SQL = """
WITH u AS (
  SELECT integration, integration_job, 1 AS t,
         CAST(date_diff('microsecond', started_at, completed_at) AS DOUBLE) / 1e6 AS secs,
         0 AS o, CAST(NULL AS DECIMAL(38,0)) AS ra FROM stored_task_runs
  UNION ALL
  SELECT integration, integration_job, 0, NULL, 1, rows_affected FROM stored_operations
)
SELECT integration, integration_job, CAST(sum(t) AS BIGINT) AS task_runs, sum(secs) AS task_seconds,
       CAST(sum(o) AS BIGINT) AS operations, CAST(sum(ra) AS DECIMAL(38,0)) AS rows_affected
FROM u GROUP BY 1, 2
"""


def integration_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per integration and job: task runs, their summed run time, operations and rows written."""
    none_d, none_n = F.lit(None).cast("double"), F.lit(None).cast("decimal(38,0)")
    u = (
        _tasks(spark, root).select("integration", "integration_job", F.lit(1).alias("t"),
                                   _seconds_between(F.col("started_at"), F.col("completed_at")).alias("secs"),
                                   F.lit(0).alias("o"), none_n.alias("ra"))
        .unionByName(_ops(spark, root).select("integration", "integration_job", F.lit(0).alias("t"),
                                              none_d.alias("secs"), F.lit(1).alias("o"),
                                              F.col("rows_affected").alias("ra")))
    )
    return u.groupBy("integration", "integration_job").agg(
        F.sum("t").cast("bigint").alias("task_runs"), F.sum("secs").alias("task_seconds"),
        F.sum("o").cast("bigint").alias("operations"), F.sum("ra").cast("decimal(38,0)").alias("rows_affected"),
    )


PIPELINE_DAILY_SLA_SQL = """
WITH d AS (
  SELECT pipeline_id, CAST(completed_at AS DATE) AS day,
         CAST(date_diff('microsecond', started_at, completed_at) AS DOUBLE) / 1e6 AS duration
  FROM stored_pipeline_runs
  WHERE pipeline_id IS NOT NULL AND started_at IS NOT NULL AND completed_at IS NOT NULL
), p AS (
  SELECT pipeline_id, quantile_disc(duration, 0.95) AS p95 FROM d GROUP BY 1
)
SELECT d.pipeline_id, d.day, count(*) AS completed,
       count(*) FILTER (WHERE d.duration <= p.p95) AS within_usual,
       count(*) FILTER (WHERE d.duration > p.p95) AS beyond_usual, max(p.p95) AS p95_seconds
FROM d JOIN p USING (pipeline_id) GROUP BY 1, 2
"""


def pipeline_daily_sla(spark: SparkSession, root: str, fraction: float = 0.95) -> DataFrame:
    """Per pipeline and day of completion: runs within and beyond the pipeline's usual duration.

    The usual duration is the pipeline's exact nearest-rank 95th percentile over all its timed
    runs (repeats included). With fewer than 20 runs that is the longest one.
    """
    d = (
        _runs(spark, root)
        .where(F.col("pipeline_id").isNotNull())
        .select("pipeline_id", F.to_date("completed_at").alias("day"),
                _seconds_between(F.col("started_at"), F.col("completed_at")).alias("duration"))
        .where(F.col("duration").isNotNull())
    )
    norm = nearest_rank_percentile(d, "pipeline_id", "duration", fraction).select(
        "pipeline_id", F.col("duration").alias("p95_seconds"))
    within = F.col("duration") <= F.col("p95_seconds")
    return d.join(norm, "pipeline_id").groupBy("pipeline_id", "day").agg(
        F.count("*").alias("completed"), _count_if(within).alias("within_usual"), _count_if(~within).alias("beyond_usual"),
        F.max("p95_seconds").alias("p95_seconds"),
    )


CONNECTION_OUTAGES_SQL = """
WITH t AS (
  SELECT connection_id, id, started_at, status FROM stored_task_runs
  WHERE connection_id IS NOT NULL AND started_at IS NOT NULL
    AND status IN ('SUCCESS', 'FAILED', 'SKIPPED', 'CANCELLED')
), s AS (
  SELECT *, lag(status) OVER (PARTITION BY connection_id ORDER BY started_at, id) AS prev FROM t
), n AS (
  SELECT *, sum(CASE WHEN status = 'FAILED' AND (prev IS NULL OR prev <> 'FAILED') THEN 1 ELSE 0 END)
    OVER (PARTITION BY connection_id ORDER BY started_at, id ROWS UNBOUNDED PRECEDING) AS outage_no FROM s
)
SELECT connection_id, CAST(outage_no AS INTEGER) AS outage_no, min(started_at) AS first_failure,
       max(started_at) AS last_failure, count(*) AS failures
FROM n WHERE status = 'FAILED' GROUP BY 1, 2
"""


def connection_outages(spark: SparkSession, root: str) -> DataFrame:
    """Per connection, spans of consecutive failed task runs (in start order) with their extent.

    Finished task runs with a start time are ordered by ``(started_at, id)`` per connection; an
    outage is a maximal run of consecutive FAILED rows. Previous rows and running counts come
    from hour buckets, so a busy connection is spread over many tasks.
    """
    t = (
        _tasks(spark, root)
        .where(F.col("connection_id").isNotNull() & F.col("started_at").isNotNull()
               & F.col("status").isin("SUCCESS", "FAILED", "SKIPPED", "CANCELLED"))
        .select("connection_id", "id", "started_at", "status")
    )
    prev = with_previous(t, "connection_id", "started_at", "id", ["status"])
    failed = F.col("status") == "FAILED"
    starts = prev.withColumn(
        "_start", failed & (F.col("previous_status").isNull() | (F.col("previous_status") != "FAILED")))
    numbered = running_count(starts, "connection_id", "started_at", "id", "_start")
    return numbered.where(failed).groupBy("connection_id", F.col("running").cast("int").alias("outage_no")).agg(
        F.min("started_at").alias("first_failure"), F.max("started_at").alias("last_failure"),
        F.count("*").alias("failures"),
    )
