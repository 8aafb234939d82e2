"""Batch loads: merge landed pages into the entity tables by id and report every load.

A load is the set of pages one request fetched (``load_requests``). Loads take effect in
increasing ``load_id``; within the landed data the record with the greatest
``(load_id, page, position)`` wins per id, whatever its ``updatedAt``. A load fails, adding
nothing, when a record in one of its valid files is not an object, has no non-null id, or holds
a timestamp, counter or double that does not convert. Failed loads are rejected before anything
is written. A record's ``loaded_at`` is its load's ``requested_at``, so rerunning the same pages
reproduces the same table.

Plan shape: one scan and parse of the landed files (staged and written once), an aggregate of the
small file-level rows for the report, one shuffle by id for the latest version per key, and an
anti join with the ids to replace plus a union for the merge. Load-level tables hold one row per load and are left to
adaptive execution to broadcast when their measured size allows it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.entities import ENTITIES, EntitySpec
from runledger.functions import json as J
from runledger.operators import pages as P
from runledger.operators.merge import InsertRefused, latest_per_key, new_rows, upsert_by_key
from runledger.operators.places import PLACE, with_places
from runledger.plans.staging import record_rows, records_once, stage, stage_and_write
from runledger.sources import tables as T
from runledger.workspace import materialize, new_folder

REPORT_COLUMNS = ["load_id", "entity", "pages", "failed_pages", "processed", "accepted", "message"]
ORIGIN = ["load_id", "page", "position"]


def load_report(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per load request: pages landed, failed pages, records processed, acceptance, message.

    One pass over the staged rows, aggregated per file, then per page, then per load, so the
    staged data is read once and only a few small columns are shuffled.
    """
    bad = F.col("problem").isNotNull() | (F.size("bad_fields") > 0)
    per_file = staged.groupBy("load_id", "page", "file_path").agg(
        F.min(F.col("valid").cast("int")).alias("valid"),
        F.max("n_records").alias("n_records"),
        F.max(F.when(F.col("position").isNotNull(), bad.cast("int"))).alias("bad"),
    )
    per_page = per_file.groupBy("load_id", "page").agg(
        F.sum(1 - F.col("valid")).alias("failed"),
        F.max(F.when(F.col("valid") == 1, F.col("n_records"))).alias("records"),
        F.max("bad").alias("bad"),
    )
    per_load = per_page.groupBy("load_id").agg(
        F.count("*").alias("pages"),
        F.sum("failed").alias("failed_pages"),
        F.sum(F.coalesce(F.col("records"), F.lit(0))).alias("processed"),
        F.coalesce(F.max("bad"), F.lit(0)).alias("rejected"),
    )
    labels = F.create_map(*[x for s in ENTITIES.values() for x in (F.lit(s.name), F.lit(s.label))])
    report = (
        requests.select("load_id", "entity")
        .join(per_load, "load_id", "left")
        .select(
            "load_id",
            "entity",
            F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
            F.coalesce("failed_pages", F.lit(0)).cast("bigint").alias("failed_pages"),
            F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
            (F.coalesce("rejected", F.lit(0)) == 0).alias("accepted"),
        )
    )
    message = F.concat(
        F.lit("Successfully processed "),
        F.col("processed").cast("string"),
        F.lit(" "),
        labels[F.col("entity")],
        F.lit(" (inserted new or updated existing)"),
    )
    return report.withColumn("message", F.when(F.col("accepted"), message)).select(*REPORT_COLUMNS)


def accepted_records(staged: DataFrame, report: DataFrame, spec: EntitySpec, once: bool = False) -> DataFrame:
    """Records of the entity's accepted loads (every copy unless ``once``)."""
    recs = records_once(staged) if once else record_rows(staged)
    accepted = report.where((F.col("entity") == spec.name) & F.col("accepted")).select("load_id")
    return recs.where(F.col("entity") == spec.name).join(accepted, "load_id", "left_semi")


def winners(staged: DataFrame, report: DataFrame, requests: DataFrame, spec: EntitySpec) -> DataFrame:
    """The last-arriving accepted record per id, stamped with its load's ``requested_at``.

    Columns: the entity's table columns plus its origin ``load_id, page, position``.
    """
    recs = accepted_records(staged, report, spec)
    # Copies of a page that differ tie; the one with the least path counts, whatever order rows are read in.
    latest = latest_per_key(recs.select(*ORIGIN, "file_path", *spec.record_columns), "id", [*ORIGIN, F.col("file_path").asc()])
    stamps = requests.select("load_id", F.col("requested_at").alias("loaded_at"))
    return latest.join(stamps, "load_id", "left").select(*spec.columns, *ORIGIN)


def merged_table(staged: DataFrame, report: DataFrame, requests: DataFrame, stored: DataFrame,
                 spec: EntitySpec) -> DataFrame:
    """The stored table with every accepted winner inserted or overwriting all rows of its id.

    Every accepted record has a winner of its id, so the ids to replace are read from the staged records, and the shuffle
    by id that picks the winners runs a single time, when the table is written. Give ``stored`` with the places of its rows
    (:func:`with_places`) where many may be replaced; those that stay are then never shuffled.
    """
    latest = winners(staged, report, requests, spec).select(*spec.columns)
    place = [c for c in stored.columns if c == PLACE]
    return upsert_by_key(stored.select(*spec.columns, *place), latest, "id", accepted_records(staged, report, spec))


def appended_rows(staged: DataFrame, report: DataFrame, requests: DataFrame, spec: EntitySpec) -> DataFrame:
    """One new row per accepted record, copies of a page counted once."""
    recs = accepted_records(staged, report, spec, once=True)
    stamps = requests.select("load_id", F.col("requested_at").alias("loaded_at"))
    return recs.join(stamps, "load_id", "left").select(*spec.columns)


@dataclass
class LoadResult:
    """What a load produced: the per-load report, the new table, and the values that kept loads out.

    Report and quarantine are stored beside the table, as ``<table_path>_report`` and ``<table_path>_quarantine``.
    """

    report: DataFrame
    table_path: str
    table: DataFrame
    quarantine: DataFrame


class LoadFailed(RuntimeError):
    """A load with ``on_error='fail'`` met failed pages or a rejected load; nothing was written."""


def load_entity(spark: SparkSession, pages: DataFrame, requests: DataFrame, stored: DataFrame,
                spec: EntitySpec, output_path: str | None = None, staged: DataFrame | None = None,
                on_error: str = "skip") -> LoadResult:
    """Merge the entity's landed pages into ``stored`` and write the result to a new location.

    ``output_path`` must not exist; by default a fresh folder under the shared scratch root.
    With ``on_error='skip'`` rejected loads are left out and reported; with ``'fail'`` any failed
    page or rejected load raises :class:`LoadFailed` before anything is written.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    if staged is None:
        staged = stage_and_write(spark, pages.where(F.col("entity") == spec.name), [spec])
    report = load_report(staged, requests.where(F.col("entity") == spec.name))
    if on_error == "fail":
        failed = report.where((F.col("failed_pages") > 0) | ~F.col("accepted")).select("load_id")
        if first := failed.orderBy("load_id").limit(10).collect():
            raise LoadFailed(f"{spec.name}: failed pages or rejected records in {failed.count()} loads, from load {first[0].load_id} on")
    path = output_path or new_folder(spark, spec.table)
    T.write_table(report, f"{path}_report")
    report = spark.read.schema(report.schema).parquet(f"{path}_report")
    held_back = quarantined(staged, spec)
    T.write_table(held_back, f"{path}_quarantine")
    T.write_table(merged_table(staged, report, requests, stored, spec), path)
    return LoadResult(
        report, path, T.read_entity_table(spark, path, spec), spark.read.schema(held_back.schema).parquet(f"{path}_quarantine")
    )


def quarantined(staged: DataFrame, spec: EntitySpec) -> DataFrame:
    """What keeps loads of an entity out: ``load_id, page, position, id, field, raw``, one row per bad value.

    Records without a usable id have their problem as ``field`` and themselves as ``raw``. Equal copies of a page count
    once. The staged rows hold bad records as sent, so the landed bodies are neither read nor moved again.
    """
    keep = [*P.ORIGIN_PAGE, "body_md5"]
    bad = record_rows(staged).where((F.col("entity") == spec.name) & F.col("bad")).select(*keep, "position", F.col("bad_record").alias("rec"))
    keyless = P.problems_of(bad, keep).select(*keep, "position", F.lit(None).cast("string").alias("id"), F.col("problem").alias("field"), F.col("record").alias("raw"))
    values = P.cast_failures_of(bad, [spec], keep).unionByName(keyless)
    return values.dropDuplicates([*keep, "position", "field"]).select("load_id", "page", "position", "id", "field", "raw")


@dataclass
class Refresh:
    """The combined report, the loads that finished by entity, and the errors of those that did not."""

    report: DataFrame
    loads: dict[str, LoadResult]
    errors: dict[str, Exception]


def refresh_all(spark: SparkSession, pages: DataFrame, requests: DataFrame, stored: dict[str, DataFrame],
                output_root: str | None = None) -> Refresh:
    """Load the three entities independently over one landing set.

    All entities share one staged parse of the landed files. Neither a rejected load nor an error in one entity
    (an unreadable table, say) affects the others; errors are returned. The three loads are submitted as
    concurrent Spark jobs, so a small entity does not wait for a large one.
    """
    staged = stage_and_write(spark, pages)
    root = output_root or new_folder(spark, "refresh")

    def run(name: str) -> LoadResult:
        spec = ENTITIES[name]
        return load_entity(spark, pages, requests, stored[name], spec, f"{root}/{spec.table}", staged=staged)

    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        futures = {name: pool.submit(run, name) for name in ENTITIES}
    errors = {name: f.exception() for name, f in futures.items() if f.exception()}
    done = {name: f.result() for name, f in futures.items() if name not in errors}
    return Refresh(materialize(load_report(staged, requests), spark, "report"), done, errors)


# Query entry points over a folder of tables ---------------------------------------------------


def _inputs(spark: SparkSession, root: str, entity: str):
    return T.landed_pages(spark, root), T.load_requests(spark, root), with_places(T.stored(spark, root, entity))


def _load(spark: SparkSession, root: str, entity: str) -> DataFrame:
    pages, requests, stored = _inputs(spark, root, entity)
    return load_entity(spark, pages, requests, stored, ENTITIES[entity]).table


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed pipeline-run pages into the stored table by id; the new table."""
    return _load(spark, root, "pipeline_runs")


def load_task_runs(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed task-run pages into the stored table by id; the new table."""
    return _load(spark, root, "task_runs")


def load_operations(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed operation pages into the stored table by id; the new table."""
    return _load(spark, root, "operations")


def load_report_query_of(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The per-load report of landed pages against their load requests."""
    return load_report(stage(pages), requests)


def load_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Report every load request: pages landed, failed pages, records processed and acceptance."""
    pages, requests = T.landed_pages(spark, root), T.load_requests(spark, root)
    return load_report(stage(pages), requests)


def refresh_all_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the three loads over the landed pages, write all three tables, return the report."""
    pages, requests = T.landed_pages(spark, root), T.load_requests(spark, root)
    stored = {name: with_places(T.stored(spark, root, name)) for name in ENTITIES}
    return refresh_all(spark, pages, requests, stored).report


def append_runs(spark: SparkSession, root: str) -> DataFrame:
    """Append every accepted pipeline-run record as a new row, matching no ids.

    Only the new rows are written; the table then lies in two folders.
    """
    spec = ENTITIES["pipeline_runs"]
    pages, requests, _ = _inputs(spark, root, spec.name)
    staged = stage_and_write(spark, pages.where(F.col("entity") == spec.name), [spec])
    report = load_report(staged, requests.where(F.col("entity") == spec.name))
    path = new_folder(spark, "appended_pipeline_runs")
    T.write_table(appended_rows(staged, report, requests, spec), path)
    return T.read_entity_table(spark, [T.table_path(root, spec.table), path], spec)


def placeholder_runs(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids of pipeline runs that landed task runs name but ``stored`` lacks."""
    recs = P.records(pages.where(F.col("entity") == "task_runs"), dedupe_copies=False, keep=[]).where(J.is_object(F.col("rec")))
    named = recs.select(F.try_variant_get("rec", "$.pipelineRunId", "string").alias("id")).where("id IS NOT NULL").distinct()
    return named.join(stored.select("id"), "id", "left_anti")


def insert_rows(spark: SparkSession, root: str, loaded_at: str = "2026-12-01 00:00:00") -> DataFrame:
    """Insert a placeholder run for every task run that arrived before its pipeline run.

    The same insert is then tried again, which is refused and changes nothing.
    """
    spec = ENTITIES["pipeline_runs"]
    stored = T.stored(spark, root, spec.name)
    rows = materialize(placeholder_runs(T.landed_pages(spark, root), stored), spark, "placeholders")
    path, stamp = new_folder(spark, "inserted_pipeline_runs"), F.lit(loaded_at).cast("timestamp_ntz")
    T.write_table(new_rows(stored, rows, stamp), path)
    table = T.read_entity_table(spark, [T.table_path(root, spec.table), path], spec)
    try:
        T.write_table(new_rows(table, rows, stamp), path, mode="append")
    except InsertRefused:
        pass
    return table


def state_as_of(spark: SparkSession, pages: DataFrame, requests: DataFrame, stored: DataFrame,
                spec: EntitySpec, last_load: float) -> DataFrame:
    """The entity table as it stood right after load ``last_load``: later loads have no effect."""
    subset = pages.where((F.col("entity") == spec.name) & (F.col("load_id") <= F.lit(last_load)))
    return load_entity(spark, subset, requests, stored, spec).table


def median_load_id(requests: DataFrame, entity: str) -> float:
    """The exact median ``load_id`` of an entity's load requests (one small aggregate)."""
    row = requests.where(F.col("entity") == entity).agg(F.percentile("load_id", 0.5).alias("m")).first()
    return row["m"]


def state_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    """Task-run table as it stood after the median task-run load."""
    pages, requests, stored = _inputs(spark, root, "task_runs")
    last = median_load_id(requests, "task_runs")
    return state_as_of(spark, pages, requests, stored, ENTITIES["task_runs"], last)


def load_pages_between(spark: SparkSession, pages: DataFrame, requests: DataFrame, stored: DataFrame,
                       spec: EntitySpec, first_page: int, last_page: int) -> DataFrame:
    """A backfill: the load run on only the pages between ``first_page`` and ``last_page``."""
    subset = pages.where(F.col("page").between(first_page, last_page))
    return load_entity(spark, subset, requests, stored, spec).table


def load_page_range(spark: SparkSession, root: str, first_page: int = 1, last_page: int = 3) -> DataFrame:
    """Merge only pages 1 to 3 of every task-run load."""
    pages, requests, stored = _inputs(spark, root, "task_runs")
    return load_pages_between(spark, pages, requests, stored, ENTITIES["task_runs"], first_page, last_page)


def _json_equal(a, b):
    return J.to_json_text(a).eqNullSafe(J.to_json_text(b))


def change_kinds(winning: DataFrame, stored: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per winning id: ``inserted``, ``updated`` (some stored row differs) or ``unchanged``."""
    compare = [c for c in spec.record_columns if c != "id"]
    json_cols = {f.column for f in spec.fields if f.kind == "json"}
    old = stored.select("id", *[F.col(c).alias(f"old_{c}") for c in compare], F.lit(True).alias("_stored"))
    joined = winning.select("id", "load_id", *compare).join(old, "id", "left")
    same = F.lit(True)
    for c in compare:
        eq = _json_equal(F.col(c), F.col(f"old_{c}")) if c in json_cols else F.col(c).eqNullSafe(F.col(f"old_{c}"))
        same = same & eq
    return (
        joined.groupBy("id", "load_id")
        .agg(F.max("_stored").alias("_stored"), F.min(F.when(F.col("_stored"), same)).alias("_same"))
        .select(
            "id",
            F.when(F.col("_stored").isNull(), "inserted").when(F.col("_same"), "unchanged").otherwise("updated").alias(
                "change"
            ),
            "load_id",
        )
    )


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """For each task-run id the landed loads touch: inserted, updated or unchanged by the merge."""
    spec = ENTITIES["task_runs"]
    pages, requests, stored = _inputs(spark, root, spec.name)
    staged = stage_and_write(spark, pages.where(F.col("entity") == spec.name), [spec])
    report = load_report(staged, requests.where(F.col("entity") == spec.name))
    return change_kinds(winners(staged, report, requests, spec), stored, spec)


def stale_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Ids where last-load-wins kept a version older than the newest one seen for that id."""
    spec = ENTITIES["task_runs"]
    pages, requests, stored = _inputs(spark, root, spec.name)
    staged = stage_and_write(spark, pages.where(F.col("entity") == spec.name), [spec])
    report = load_report(staged, requests.where(F.col("entity") == spec.name))
    win = materialize(winners(staged, report, requests, spec).select(
        "id", F.col("updated_at").alias("kept_updated_at"), F.col("load_id").alias("kept_load_id")
    ), spark, "winners")
    seen = accepted_records(staged, report, spec).select("id", "updated_at", "load_id").unionByName(
        stored.select("id", "updated_at", F.lit(None).cast("bigint").alias("load_id"))
    )
    newest = (
        seen.where(F.col("updated_at").isNotNull())
        .join(win.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(F.max_by(F.struct("updated_at", "load_id"), F.struct("updated_at", F.coalesce("load_id", F.lit(-1)))).alias("n"))
        .select("id", F.col("n.updated_at").alias("newest_updated_at"), F.col("n.load_id").alias("newest_load_id"))
    )
    return (
        win.join(newest, "id")
        .where(F.col("kept_updated_at").isNotNull() & (F.col("kept_updated_at") < F.col("newest_updated_at")))
        .select("id", "kept_updated_at", "newest_updated_at", "kept_load_id", "newest_load_id")
    )
