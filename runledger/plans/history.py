"""Jobs that follow task runs and pipeline runs through time: versions, causes of failure, missed starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.entities import JSON, TASK_RUNS, EntitySpec
from runledger.functions import json as J
from runledger.operators.merge import latest_per_key
from runledger.operators.sequence import with_previous
from runledger.plans.loads import accepted_records, load_report
from runledger.plans.staging import stage_and_write
from runledger.sources import tables as T
from runledger.workspace import new_folder


def version_intervals(versions: DataFrame, spec: EntitySpec, order: list[str]) -> DataFrame:
    """Versions that differ from the one right before, each with ``valid_to``, when the next one replaced it.

    ``versions`` has the entity's columns and those in ``order``. ``loaded_at`` is not compared; NULL equals
    NULL and JSON null, and JSON columns compare as JSON values.
    """
    json_columns = {f.column for f in spec.fields if f.kind == JSON}
    value = lambda c: F.nullif(J.to_json_text(F.col(c)), F.lit("null")) if c in json_columns else F.col(c)
    in_turn = Window.partitionBy("id").orderBy(*order)
    content = versions.withColumn("_content", F.struct(*[value(c).alias(c) for c in spec.record_columns]))
    changed = content.withColumn("_before", F.lag("_content").over(in_turn)).where(~F.col("_content").eqNullSafe(F.col("_before")))
    return changed.select(*spec.columns, F.lead("loaded_at").over(in_turn).alias("valid_to"))


def entity_history(staged: DataFrame, report: DataFrame, requests: DataFrame, stored: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every version of an entity: the stored rows, then one for each accepted load that holds the id."""
    records = accepted_records(staged, report, spec).select("load_id", "page", "position", "file_path", *spec.record_columns)
    last = latest_per_key(records, ["id", "load_id"], ["page", "position", F.col("file_path").asc()])
    loaded = last.join(requests.select("load_id", F.col("requested_at").alias("loaded_at")), "load_id").select(*spec.columns, "load_id")
    versions = stored.select(*spec.columns, F.lit(None).cast("long").alias("load_id")).unionByName(loaded)
    early = F.when(F.col("load_id").isNull(), F.struct("loaded_at", spec.change_column))
    return version_intervals(versions.withColumn("_early", early), spec, ["load_id", "_early"])


def task_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every version that each task run has had, with the time in which it was current."""
    pages, requests, stored = T.landed_pages(spark, root), T.load_requests(spark, root), T.stored(spark, root, TASK_RUNS.name)
    staged = stage_and_write(spark, pages.where(F.col("entity") == TASK_RUNS.name), [TASK_RUNS])
    report = load_report(staged, requests.where(F.col("entity") == TASK_RUNS.name))
    history = entity_history(staged, report, requests, stored, TASK_RUNS)
    path = new_folder(spark, "task_run_history")
    T.write_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


def _differences(prefix: str, old: Column, new: Column) -> Column:
    """Top-level keys of two JSON texts whose values differ, as structs of ``item``, ``old_value`` and ``new_value``."""
    objects = [F.coalesce(F.try_variant_get(F.try_parse_json(t), "$", "map<string,variant>"), F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<variant>"))) for t in (old, new)]
    keys = F.array_union(*[F.map_keys(o) for o in objects])
    values = lambda key: [F.try_element_at(o, key) for o in objects]
    text = lambda v: F.try_variant_get(v, "$", "string")
    same = lambda key: F.equal_null(*[F.nullif(J.comparable_text(v), F.lit("null")) for v in values(key)])
    return F.transform(F.filter(keys, lambda key: ~same(key)), lambda key: F.struct(
        F.concat(F.lit(f"{prefix}."), key).alias("item"), text(values(key)[0]).alias("old_value"), text(values(key)[1]).alias("new_value")
    ))


def changes_before_failure(spark: SparkSession, root: str) -> DataFrame:
    """What had changed since the last success for each task run that failed right after one.

    One row per changed item: the connection, the environment, branch, commit and version of the pipeline run, and
    every task and run parameter.
    """
    tasks = latest_per_key(T.stored(spark, root, "task_runs"), "id", ["loaded_at"]).where(
        F.col("status").isin("SUCCESS", "FAILED") & F.col("task_id").isNotNull() & F.col("started_at").isNotNull())
    carried = ["id", "status", "connection_id", "pipeline_run_id", "task_parameters", "run_parameters"]
    pairs = with_previous(tasks.select("task_id", "started_at", *carried), "task_id", "started_at", "id", carried)
    failed = pairs.where((F.col("status") == "FAILED") & (F.col("previous_status") == "SUCCESS"))
    about = ["env_name", "branch", "commit", "pipeline_version_number"]
    runs = latest_per_key(T.stored(spark, root, "pipeline_runs"), "id", ["loaded_at"])
    for side in ("previous_", ""):
        failed = failed.join(runs.select(F.col("id").alias(f"{side}pipeline_run_id"), *[F.col(c).alias(f"{side}{c}") for c in about]), f"{side}pipeline_run_id", "left")
    plain = F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(f"previous_{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value"))
        for c in ["connection_id", *about]
    ])
    items = F.concat(
        F.filter(plain, lambda i: ~F.equal_null(i["old_value"], i["new_value"])),
        *[_differences(c, F.col(f"previous_{c}"), F.col(c)) for c in ("task_parameters", "run_parameters")],
    )
    return failed.select("id", "previous_id", F.explode(items).alias("i")).select("id", "i.item", "previous_id", "i.old_value", "i.new_value")


def missed_starts(runs: DataFrame, tolerance: float = 0.25, regular: float = 0.6) -> DataFrame:
    """Times at which a run was due but none started, for every key with a steady rhythm.

    ``runs`` has ``pipeline_id``, ``id`` and ``at``. A pipeline's rhythm is the median gap between its runs. It counts as
    steady if it has at least three gaps and the share ``regular`` of them is within ``tolerance`` of the median. A gap of
    more than one and a half times the median misses a run after each median that passed in it, but for the last one; the
    newest run of any pipeline ends each pipeline's last gap. Returns ``pipeline_id, due_at, usual_gap_seconds, last_run_at``.
    """
    timed = runs.where(F.col("at").isNotNull() & F.col("pipeline_id").isNotNull() & F.col("id").isNotNull()).dropDuplicates(["pipeline_id", "at"])
    now = timed.agg(F.max("at").alias("now"))
    gaps = with_previous(timed.select("pipeline_id", "id", "at"), "pipeline_id", "at", "id", ["at"]).select(
        "pipeline_id", F.col("previous_at").alias("from"), F.col("at").alias("to"), F.timestamp_diff("SECOND", F.col("previous_at"), F.col("at")).alias("gap")
    ).where("gap > 0")
    usual = gaps.groupBy("pipeline_id").agg(F.percentile_approx("gap", 0.5, 10_000).alias("usual"))
    near = F.abs(F.col("gap") - F.col("usual")) <= tolerance * F.col("usual")
    steady = gaps.join(usual, "pipeline_id").groupBy("pipeline_id", "usual").agg(
        F.count("*").alias("n"), F.avg(near.cast("double")).alias("share"), F.max("to").alias("from")
    ).where((F.col("n") >= 3) & (F.col("share") >= regular))
    since = steady.join(F.broadcast(now), F.col("now") > F.col("from")).select(
        "pipeline_id", "from", F.timestamp_diff("SECOND", F.col("from"), F.col("now")).alias("gap"), "usual")
    spans = gaps.join(steady.select("pipeline_id", "usual"), "pipeline_id").select("pipeline_id", "from", "gap", "usual").unionByName(since)
    missed = F.round(F.col("gap") / F.col("usual")).cast("int") - 1
    return spans.where(F.col("gap") > 1.5 * F.col("usual")).select(
        "pipeline_id", F.explode(F.sequence(F.lit(1), missed)).alias("n"), "from", "usual"
    ).select(
        "pipeline_id", F.timestamp_add("SECOND", (F.col("n") * F.col("usual")).cast("int"), F.col("from")).alias("due_at"),
        F.col("usual").cast("long").alias("usual_gap_seconds"), F.col("from").alias("last_run_at"),
    )


def missed_runs(spark: SparkSession, root: str) -> DataFrame:
    """When runs of pipelines with a steady rhythm were due but none was created."""
    return missed_starts(T.stored(spark, root, "pipeline_runs").select("pipeline_id", "id", F.col("created_at").alias("at")))
