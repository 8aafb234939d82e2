"""Approximate dashboards over the stored tables, cheap at any scale.

Distinct counts use HyperLogLog++ sketches and percentiles Greenwald-Khanna summaries; both are
built per task and merged, so memory per group is fixed by the chosen error, not by the data.
The relative standard error of each sketch is set well inside the error each report allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.sources import tables as T

# Relative standard errors: an allowed error of 5% (3%) is five (six) standard errors away.
DISTINCT_RSD_5PCT = 0.01
DISTINCT_RSD_3PCT = 0.005
PERCENTILE_ACCURACY = 20000


def approx_distinct_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per account: task-run rows and the distinct pipelines that ran them.

    Pipelines are few next to task runs and a small group leaves no room for error, so they are counted.
    """
    return T.stored(spark, root, "task_runs").groupBy("account_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("pipeline_id").cast("double").alias("pipelines_estimate"),
    )


def approx_daily_distinct_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Per day of creation: estimated distinct task runs, and distinct pipelines counted exactly."""
    return T.stored(spark, root, "task_runs").groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("id", DISTINCT_RSD_3PCT).cast("double").alias("tasks_estimate"),
        F.count_distinct("pipeline_id").cast("double").alias("pipelines_estimate"),
    )


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per operation type: estimated median, 90th and 99th percentile of operation durations."""
    ops = T.stored(spark, root, "operations").where(F.col("operation_duration").isNotNull())
    q = F.percentile_approx("operation_duration", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return ops.groupBy("operation_type").agg(F.count("*").alias("operations"), q.alias("q")).select(
        "operation_type", "operations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_failing_tasks(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` task definitions with the most failed task runs.

    Counting per ``task_id`` with map-side combine is exact and costs one small shuffle (one
    partial count per task id and map task), so the estimate here is the exact count; only the
    ``k`` largest are ordered, as a top-k.
    """
    failed = T.stored(spark, root, "task_runs").where(
        (F.col("status") == "FAILED") & F.col("task_id").isNotNull()
    )
    counts = failed.groupBy("task_id").agg(F.count("*").cast("double").alias("failures_estimate"))
    return counts.orderBy(F.col("failures_estimate").desc(), "task_id").limit(k)
