"""Getting more out of pages that have landed: good records of rejected loads, fields that had no column, fewer files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.entities import ENTITIES, SPARK_TYPES, STRING, EntitySpec, Field
from runledger.operators import pages as P
from runledger.operators.merge import latest_per_key, upsert_by_key
from runledger.operators.places import PLACE, with_places
from runledger.plans.loads import ORIGIN, accepted_records, load_entity, load_report, winners
from runledger.plans.staging import record_rows, records_once, stage, stage_and_write
from runledger.sources import tables as T
from runledger.workspace import materialize, new_folder


def bad_records(staged: DataFrame) -> DataFrame:
    """The records that keep their loads out, as sent: ``entity, load_id, page, position, reason, record``.

    The reason is ``not_object``, ``missing_id``, ``null_id`` or the keys whose values do not convert. Copies of a page count
    once.
    """
    reason = F.coalesce("problem", F.concat_ws(", ", "bad_fields")).alias("reason")
    return records_once(staged).where("bad").select(
        "entity", "load_id", "page", "position", reason, F.to_json("bad_record").alias("record")
    )


def recover(spark: SparkSession, pages: DataFrame, requests: DataFrame, stored: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Merge all good records into the stored tables, also those of rejected loads, and set the bad ones aside.

    Writes the three tables and ``bad_records`` under ``output_root``. The load order still decides, so a recovered record
    never replaces one from a later load. Returns one row per load request: ``load_id, entity, rejected, records,
    quarantined, current_ids``, the last being the ids whose row now comes from this load.
    """
    staged = stage_and_write(spark, pages)
    T.write_table(bad_records(staged), T.table_path(output_root, "bad_records"))
    good = staged.where(F.col("position").isNull() | (F.col("problem").isNull() & (F.size("bad_fields") == 0)))
    every_load = requests.select("load_id", "entity", F.lit(True).alias("accepted"))
    current = []
    for name, table in stored.items():
        spec = ENTITIES[name]
        latest = materialize(winners(good, every_load, requests, spec), spark, "winners")
        place = [c for c in table.columns if c == PLACE]
        T.write_table(upsert_by_key(table.select(*spec.columns, *place), latest), T.table_path(output_root, spec.table))
        current.append(latest.groupBy("load_id").agg(F.count("*").alias("current_ids")))
    ids = current[0]
    for more in current[1:]:
        ids = ids.unionByName(more)
    aside = spark.read.parquet(T.table_path(output_root, "bad_records")).groupBy("load_id").agg(F.count("*").alias("quarantined"))
    return load_report(staged, requests).join(aside, "load_id", "left").join(ids, "load_id", "left").select(
        "load_id", "entity", (~F.col("accepted")).alias("rejected"), F.col("processed").alias("records"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"), F.coalesce("current_ids", F.lit(0)).alias("current_ids"),
    )


def recover_rejected_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the good records of loads that were rejected for a few bad ones; what came of each load."""
    stored = {name: with_places(T.stored(spark, root, name)) for name in ENTITIES}
    return recover(spark, T.landed_pages(spark, root), T.load_requests(spark, root), stored, new_folder(spark, "recovered"))


def compact(spark: SparkSession, pages: DataFrame, output_path: str, pages_per_file: int = 20) -> DataFrame:
    """Write new landed pages that hold only the records that a full reload would keep, each once.

    Per entity and id that is the last-arriving record of the loads that are not rejected. It keeps its load, so loading
    the new pages gives the same tables as loading the old ones, which stay as they are. The records of ``pages_per_file``
    neighbouring pages of a load go into one new page, which bounds its size. Returns one row per load:
    ``load_id, entity, files, records, kept``.
    """
    checked = ["valid", "n_records", "position", "problem", "bad_fields", "id"]
    staged = materialize(stage(pages).select(*P.FILE_COLUMNS, *checked), spark, "checked")
    report = load_report(staged, staged.select("load_id", "entity").distinct())
    parts = [accepted_records(staged, report, spec) for spec in ENTITIES.values()]
    # An id may occur in several entities, and each keeps its own record.
    origins = [latest_per_key(part.select("id", *ORIGIN, "file_path"), "id", [*ORIGIN, F.col("file_path").asc()]) for part in parts]
    kept = materialize(origins[0].unionByName(origins[1]).unionByName(origins[2]).drop("id", "page"), spark, "kept")
    files = pages.join(kept.select("file_path").distinct(), "file_path", "left_semi")
    records = P.records(files, dedupe_copies=False).join(kept.drop("load_id"), ["file_path", "position"])
    target = F.floor((F.col("page") - 1) / pages_per_file).cast("int") + 1
    merged = records.groupBy("entity", "load_id", target.alias("page")).agg(
        F.max("landed_at").alias("landed_at"), F.array_sort(F.collect_list(F.struct("page", "position", F.to_json("rec").alias("record")))).alias("records")
    )
    path = F.format_string("landing/entity=%s/load_id=%d/page-%06d.json", "entity", "load_id", "page")
    body = F.concat(F.lit('{"results":['), F.array_join("records.record", ","), F.lit("]}"))
    T.write_table(merged.select(path.alias("file_path"), "entity", "load_id", "page", "landed_at", body.alias("body")), output_path)
    landed = staged.groupBy("load_id").agg(F.countDistinct("file_path").alias("files"))
    return report.join(landed, "load_id").join(kept.groupBy("load_id").agg(F.count("*").alias("kept")), "load_id", "left").select(
        "load_id", "entity", "files", F.col("processed").alias("records"), F.coalesce("kept", F.lit(0)).alias("kept")
    )


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """Compact the landed pages into few with only the records that still count; what is left of each load."""
    return compact(spark, T.landed_pages(spark, root), T.table_path(new_folder(spark, "compacted"), "landed_pages"))


def with_field(spec: EntitySpec, key: str, column: str, kind: str = STRING) -> EntitySpec:
    """The entity with one more record key, stored as ``column``; ``kind`` is one of the kinds of field values."""
    if kind not in SPARK_TYPES:
        raise ValueError(f"unknown kind {kind!r}; expected one of {sorted(SPARK_TYPES)}")
    if key in spec.keys or column in spec.columns:
        raise ValueError(f"{spec.table} already has a column for {key!r} or one named {column!r}")
    return replace(spec, fields=(*spec.fields, Field(key, kind, column)))


def backfill(spark: SparkSession, pages: DataFrame, requests: DataFrame, stored: DataFrame, spec: EntitySpec,
             key: str, column: str, kind: str = STRING, output_path: str | None = None) -> DataFrame:
    """Load the landed pages into a table with a new last column, filled from a record key that had none so far.

    Each row takes the value of the very record it comes from; rows that no landed record touches have NULL. Values convert
    by the rules of their kind, and one that does not convert fails its load.
    """
    wider = with_field(spec, key, column, kind)
    empty = stored.withColumn(column, F.lit(None).cast(SPARK_TYPES[kind]))
    return load_entity(spark, pages, requests, empty, wider, output_path).table.select(*spec.columns, column)


def backfill_new_column(spark: SparkSession, root: str, entity: str = "task_runs", key: str = "schemaVersion",
                        column: str = "schema_version", kind: str = STRING) -> DataFrame:
    """The entity's table after loading all landed pages, with a column for the newly sent key."""
    stored = with_places(T.stored(spark, root, entity))
    return backfill(spark, T.landed_pages(spark, root), T.load_requests(spark, root), stored, ENTITIES[entity], key, column, kind)
