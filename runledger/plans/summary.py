"""The reporting table with one row per pipeline run, kept current from the ids that a refresh changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.entities import ENTITIES
from runledger.operators.merge import latest_per_key
from runledger.operators.places import with_places
from runledger.plans.loads import refresh_all
from runledger.sources import tables as T
from runledger.workspace import materialize, new_folder


def run_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per pipeline run: its pipeline and status, its task runs, failed ones, operations and rows affected.

    Children are counted by parent before they are joined. A repeated run counts once, by its newest row.
    """
    runs = latest_per_key(tables["pipeline_runs"].select("id", "pipeline_id", "run_status", "loaded_at", "updated_at"), "id", ["loaded_at", "updated_at"])
    tasks = tables["task_runs"].groupBy(F.col("pipeline_run_id").alias("id")).agg(F.count("*").alias("tasks"), F.count_if(F.col("status") == "FAILED").alias("failed_tasks"))
    operations = tables["operations"].groupBy(F.col("pipeline_run_id").alias("id")).agg(
        F.count("*").alias("operations"), F.sum("rows_affected").cast("decimal(38,0)").alias("rows_affected"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return runs.join(tasks, "id", "left").join(operations, "id", "left").select(
        "id", "pipeline_id", "run_status", none("tasks"), none("failed_tasks"), none("operations"), "rows_affected")


def updated_summary(summary: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``summary`` of the tables ``before``, brought up to date with those ``after``, from the changed runs alone.

    A load stamps what it writes, so rows are changed if their id and ``loaded_at`` are on one side only. A run is summed
    up again if its own row changed, or one of its children did on either side; a child that moved touches both runs.
    """
    touched = []
    for name, parent in (("pipeline_runs", "id"), ("task_runs", "pipeline_run_id"), ("operations", "pipeline_run_id")):
        keys = [table[name].select("id", "loaded_at", F.col(parent).alias("run"), F.lit(side).alias("side")) for side, table in ((1, before), (2, after))]
        one_sided = keys[0].unionByName(keys[1]).groupBy("id", "loaded_at", "run").agg(F.min("side").alias("a"), F.max("side").alias("b")).where("a = b")
        touched.append(one_sided.select("run"))
    changed = materialize(reduce(DataFrame.unionByName, touched).where("run IS NOT NULL").distinct().withColumnRenamed("run", "id"), summary.sparkSession, "changed-runs")
    again = {
        name: table.join(changed.withColumnRenamed("id", key), key, "left_semi")
        for (name, table), key in zip(((n, after[n]) for n in ENTITIES), ("id", "pipeline_run_id", "pipeline_run_id"))
    }
    return summary.join(changed, "id", "left_anti").unionByName(run_summary(again))


def refresh_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed pages into the three tables and write the summary of the results beside them."""
    output = new_folder(spark, "refresh")
    stored = {name: with_places(T.stored(spark, root, name)) for name in ENTITIES}
    done = refresh_all(spark, T.landed_pages(spark, root), T.load_requests(spark, root), stored, output)
    for error in done.errors.values():
        raise error
    summary = run_summary({name: load.table for name, load in done.loads.items()})
    T.write_table(summary, f"{output}/run_summary")
    return spark.read.schema(summary.schema).parquet(f"{output}/run_summary")
