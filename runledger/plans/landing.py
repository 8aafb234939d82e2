"""Reports over the landed response files: status, gaps, copies, lateness, drift and quarantine.

File-level metadata (``file_path, entity, load_id, page, landed_at``) is read without the body
wherever a report does not need it, so those scans skip the large body column entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.entities import ENTITIES, PIPELINE_RUNS, TASK_RUNS
from runledger.functions import json as J
from runledger.operators import pages as P
from runledger.operators.merge import latest_per_key
from runledger.operators.sequence import dense_index, suffix_min
from runledger.plans.staging import records_once, stage_and_write
from runledger.sources import tables as T
from runledger.workspace import new_folder

SPECS = list(ENTITIES.values())


def _pages(spark, root):
    return T.landed_pages(spark, root)


def page_status(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its response status: success, the API's error text, or unreadable."""
    return P.page_status(_pages(spark, root))


def flatten_results(spark: SparkSession, root: str) -> DataFrame:
    """Every valid landed page as one row per record, with its origin, id and JSON text."""
    return P.flatten_results(_pages(spark, root))


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Requested pages that never arrived as a valid file: ``absent`` or only ``failed`` copies."""
    files = P.parse_files(_pages(spark, root)).groupBy("load_id", "page").agg(
        F.count("*").alias("attempts"), F.bool_or("valid").alias("any_valid")
    )
    wanted = T.load_requests(spark, root).select(
        "load_id", "entity", F.explode(F.sequence("page_from", "page_to")).alias("page")
    )
    return (
        wanted.join(files, ["load_id", "page"], "left")
        .where(~F.coalesce(F.col("any_valid"), F.lit(False)))
        .select(
            "load_id", "entity", F.col("page").cast("int").alias("page"),
            F.when(F.col("attempts").isNull(), "absent").otherwise("failed").alias("reason"),
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        )
    )


DUPLICATE_PAGE_FILES_SQL = """
SELECT load_id, page, min(entity) AS entity, count(*) AS files, count(DISTINCT body) AS distinct_bodies,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM landed_pages GROUP BY 1, 2 HAVING count(*) >= 2
"""


def duplicate_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Pages landed more than once, with how many distinct bodies their copies carry.

    Repeated pages are found from the file metadata alone; only their bodies are then read and
    compared, byte for byte.
    """
    pages = T.landed_pages(spark, root, parse=False)
    repeated = pages.groupBy("load_id", "page").agg(F.count("*").alias("files")).where(F.col("files") >= 2)
    copies = pages.join(repeated.select("load_id", "page"), ["load_id", "page"], "left_semi")
    return copies.groupBy("load_id", "page").agg(
        F.min("entity").alias("entity"),
        F.count("*").alias("files"),
        F.countDistinct("body").alias("distinct_bodies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def record_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Records that are not objects or have no usable id; they would make their load fail."""
    return P.record_problems(_pages(spark, root))


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every timestamp, counter or double value that cannot be converted, naming record and field."""
    return P.cast_failures(_pages(spark, root), SPECS)


def quarantine(spark: SparkSession, pages: DataFrame, output_root: str | None = None) -> dict[str, str]:
    """Write the records and values a load would reject beside its report; return their paths."""
    root = output_root or new_folder(spark, "quarantine")
    paths = {"record_key_violations": f"{root}/record_key_violations", "cast_failures": f"{root}/cast_failures"}
    P.record_problems(pages).write.parquet(paths["record_key_violations"])
    P.cast_failures(pages, SPECS).write.parquet(paths["cast_failures"])
    return paths


def unknown_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Record keys the entity spec does not know (schema drift), with counts and load range."""
    return P.unknown_record_keys(_pages(spark, root), SPECS)


def inconsistent_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ids sent more than once within one load, with how many different versions were sent."""
    return P.inconsistent_duplicates(_pages(spark, root))


def extract_run_fields(spark: SparkSession, root: str) -> DataFrame:
    """Ad hoc extraction of a few run fields straight from raw pages, storing nothing."""
    pages = _pages(spark, root).where(F.col("entity") == PIPELINE_RUNS.name)
    recs = P.records(pages, keep=[]).where(J.is_object(F.col("rec")))
    fields = {f.key: f for f in PIPELINE_RUNS.fields}
    rec = F.col("rec")
    return recs.select(
        J.typed_value(rec, fields["id"]).alias("pipeline_run_id"),
        J.typed_value(rec, fields["pipelineId"]).alias("pipeline_id"),
        J.typed_value(rec, fields["runStatus"]).alias("status"),
        J.typed_value(rec, fields["startedAt"]).alias("started_at"),
        J.typed_value(rec, fields["completedAt"]).alias("completed_at"),
    )


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Chosen task-run fields, two of them nested parameters, straight from raw pages."""
    return P.extract_fields(_pages(spark, root), TASK_RUNS.name, [
        ("id", "task_run_id", "string"), ("taskParameters.target", "target", "string"), ("status", "task_status", "string"),
        ("numberOfAttempts", "attempts", "decimal(38,0)"), ("taskParameters.threads", "threads", "decimal(38,0)"),
        ("startedAt", "started_at", "timestamp_ntz"),
    ])


def stage_task_runs_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging of every incoming task-run record, unconvertible values as NULL."""
    pages = _pages(spark, root).where(F.col("entity") == TASK_RUNS.name)
    recs = P.records(pages, keep=["load_id", "page"]).where(J.is_object(F.col("rec")))
    return P.typed_records(recs.withColumn("position", F.col("position").cast("int")), TASK_RUNS,
                           ["load_id", "page", "position"])


def latest_task_run_versions(spark: SparkSession, root: str) -> DataFrame:
    """The last-arriving version of each task run among all landed pages, before any merge.

    Copies of a page carry the same records at the same origin, so they tie and either one
    wins with identical values; copies need not be removed first.
    """
    pages = _pages(spark, root).where(F.col("entity") == TASK_RUNS.name)
    recs = P.records(pages, dedupe_copies=False, keep=["load_id", "page"])
    rec = F.col("rec")
    fields = {f.column: f for f in TASK_RUNS.fields}
    typed = recs.select(
        "load_id", "page", F.col("position").cast("int").alias("position"),
        *[J.typed_value(rec, fields[c]).alias(c) for c in
          ["id", "status", "updated_at", "number_of_attempts", "task_parameters"]],
    ).where(F.col("id").isNotNull())
    return latest_per_key(typed, "id", ["load_id", "page", "position"]).select(
        "id", "load_id", "page", "position", "status", "updated_at", "number_of_attempts", "task_parameters"
    )


PAGE_ARRIVAL_LAG_SQL = """
SELECT r.load_id, r.entity, count(*) AS files, min(p.landed_at) AS first_landed, max(p.landed_at) AS last_landed,
       CAST(date_diff('microsecond', r.requested_at, max(p.landed_at)) AS DOUBLE) / 1e6 AS lag_seconds
FROM load_requests r JOIN landed_pages p ON p.load_id = r.load_id
GROUP BY r.load_id, r.entity, r.requested_at
"""


def page_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per load: files landed, first and last landing time and the lag after the request."""
    files = T.landed_pages(spark, root, parse=False).groupBy("load_id").agg(
        F.count("*").alias("files"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
    )
    return T.load_requests(spark, root).join(files, "load_id").select(
        "load_id", "entity", "files", "first_landed", "last_landed",
        (F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("last_landed")) / 1e6).cast("double").alias(
            "lag_seconds"),
    )


LATE_FILES_SQL = """
WITH l AS (SELECT entity, load_id, min(landed_at) AS first_arrival FROM landed_pages GROUP BY 1, 2)
SELECT p.file_path, p.entity, p.load_id, p.page, p.landed_at, count(*) AS later_loads
FROM landed_pages p JOIN l ON l.entity = p.entity AND l.load_id > p.load_id AND l.first_arrival < p.landed_at
GROUP BY 1, 2, 3, 4, 5
"""


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after some later load of the same entity had begun to arrive.

    For a file of load L landed at t, later_loads counts loads L' > L of the entity whose first
    file arrived before t. Each load's earliest arrival among all later loads bounds where such
    loads can start, so only files landed after that bound are checked, by a range join over day
    buckets between the bound and t (no cross join).
    """
    files = T.landed_pages(spark, root, parse=False).select("file_path", "entity", "load_id", "page", "landed_at")
    loads = files.groupBy("entity", "load_id").agg(F.min("landed_at").alias("first_arrival"))
    bound = suffix_min(loads, "entity", "load_id", "first_arrival")
    candidates = (
        files.join(bound.select("entity", "load_id", F.col("after_first_arrival").alias("bound")), ["entity", "load_id"])
        .where(F.col("bound") < F.col("landed_at"))
        .withColumn("day", F.explode(F.sequence(F.to_date("bound"), F.to_date("landed_at"))))
    )
    later = loads.select("entity", F.col("load_id").alias("later_id"), "first_arrival",
                         F.to_date("first_arrival").alias("day"))
    return (
        candidates.join(later, ["entity", "day"])
        .where((F.col("later_id") > F.col("load_id")) & (F.col("first_arrival") < F.col("landed_at")))
        .groupBy("file_path", "entity", "load_id", "page", "landed_at")
        .agg(F.count("*").alias("later_loads"))
    )


def published_pages(runs: DataFrame, per_page: int = 100) -> DataFrame:
    """The pipeline-run table as API-shaped JSON pages of ``per_page`` records.

    Rows are ordered by id, loaded_at and record text and numbered without a single-task window;
    each page then gathers at most ``per_page`` records.
    """
    fields = [F.col(f.column).alias(f.key) for f in PIPELINE_RUNS.fields]
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    recs = runs.select("id", "loaded_at", F.to_json(F.struct(*fields), options).alias("record"))
    indexed = dense_index(recs, [F.col("id").asc(), F.col("loaded_at").asc(), F.col("record").asc()])
    paged = indexed.select(
        (F.floor(F.col("row_index") / per_page) + 1).cast("int").alias("page"),
        F.struct("row_index", "record").alias("r"),
    )
    return paged.groupBy("page").agg(F.array_sort(F.collect_list("r")).alias("rs")).select(
        "page",
        F.size("rs").cast("int").alias("records"),
        F.concat(F.lit('{"results":['), F.array_join(F.transform("rs", lambda r: r["record"]), ","), F.lit("]}")).alias(
            "body"),
    )


def export_pages(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored pipeline-run table as API-shaped JSON pages of 100 records."""
    return published_pages(T.stored(spark, root, "pipeline_runs"))



def load_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why loads are rejected: per load, how many records lack a usable id and which fields fail.

    One row per load and reason: ``not_object``, ``missing_id``, ``null_id``, or the camelCase
    key of a field whose value does not convert. Copies of a page count once.
    """
    staged = stage_and_write(spark, _pages(spark, root))
    recs = records_once(staged).select(
        "entity", "load_id", F.array_union(
            F.when(F.col("problem").isNotNull(), F.array("problem")).otherwise(F.array().cast("array<string>")),
            F.coalesce("bad_fields", F.array().cast("array<string>")),
        ).alias("reasons"),
    )
    return recs.select("entity", "load_id", F.explode("reasons").alias("reason")).groupBy(
        "load_id", "entity", "reason").agg(F.count("*").alias("records"))
