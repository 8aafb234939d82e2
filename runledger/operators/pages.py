"""Operators over landed response files: validate, flatten and type their records.

A landed file is one row ``file_path, entity, load_id, page, landed_at, body``. Parsing happens
once per file into a variant; records come out with ``posexplode`` (a ``Generate`` with no
shuffle) and keep their origin ``(load_id, page, position)``, which is the arrival order used by
every merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.entities import EntitySpec
from runledger.functions import json as J

FILE_COLUMNS = ["file_path", "entity", "load_id", "page", "landed_at"]
ORIGIN_PAGE = ["entity", "load_id", "page"]


def parse_files(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``parsed`` and ``valid`` to landed files.

    ``parsed``: the body is a JSON object without repeated keys. ``valid``: parsed, and its
    ``error`` is absent or null. The parsed body comes out of a generator, so that expressions over it
    use it as it is and do not parse the text again.
    """
    body = F.col("body")
    doc = F.col("doc")
    return pages.select("*", F.explode(F.array(J.parse_body(body))).alias("doc")).withColumns(
        {"parsed": J.is_parsed(body, doc), "valid": J.is_parsed(body, doc) & ~J.has_error(doc)}
    )


def page_status(pages: DataFrame) -> DataFrame:
    """One row per landed file with its response status and record count."""
    files = parse_files(pages)
    doc = F.col("doc")
    results = J.results_array(doc)
    return files.select(
        "file_path",
        "entity",
        "load_id",
        "page",
        "parsed",
        J.response_status(F.col("body"), doc).alias("status"),
        F.when(F.col("parsed") & results.isNotNull(), F.size(results)).otherwise(0).cast("bigint").alias("records"),
    )


def one_copy_per_page(pages: DataFrame) -> DataFrame:
    """Keep one file per ``(load_id, page)`` and body; copies that differ are all kept.

    Pages that landed more than once are found from the file metadata; only their bodies are shuffled and
    compared. The least ``file_path`` is kept, so the choice does not depend on task or listing order.
    """
    again = pages.groupBy("load_id", "page").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    w = Window.partitionBy("load_id", "page", F.md5("body")).orderBy("file_path")
    copies = pages.join(again, ["load_id", "page"], "left_semi").withColumn("_copy", F.row_number().over(w))
    return pages.join(again, ["load_id", "page"], "left_anti").unionByName(copies.where("_copy = 1").drop("_copy"))


def valid_files(pages: DataFrame, dedupe_copies: bool = True) -> DataFrame:
    """Parsed, error-free files; with ``dedupe_copies`` equal copies of a page count once."""
    return parse_files(one_copy_per_page(pages) if dedupe_copies else pages).where("valid")


def explode_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``results``: the file columns in ``keep``, ``position`` and ``rec``.

    ``results`` that is absent, null, empty or not an array gives no rows.
    """
    keep = FILE_COLUMNS if keep is None else keep
    return files.select(*keep, F.posexplode(J.results_array(F.col("doc"))).alias("position", "rec"))


def records(pages: DataFrame, dedupe_copies: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Records of the valid landed files with their origin."""
    return explode_records(valid_files(pages, dedupe_copies), keep)


def flatten_results(pages: DataFrame) -> DataFrame:
    """Every valid landed page as one row per record, keeping where it came from."""
    recs = records(pages, keep=["entity", "load_id", "page"])
    rec = F.col("rec")
    return recs.select(
        "entity",
        "load_id",
        "page",
        F.col("position").cast("int").alias("position"),
        J.record_id(rec).alias("id"),
        F.to_json(rec).alias("record"),
    )


def project_record(rec, spec: EntitySpec) -> list:
    """Typed columns of one record, in table order (``loaded_at`` excluded)."""
    return [J.typed_value(rec, f).alias(f.column) for f in spec.fields]


def typed_records(recs: DataFrame, spec: EntitySpec, keep: list[str]) -> DataFrame:
    """Project records into the entity's typed columns, leniently: failures become NULL."""
    return recs.select(*keep, *project_record(F.col("rec"), spec))


def extract_fields(pages: DataFrame, entity: str, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Any fields of an entity's landed records, one row for each record that is an object; nothing is stored.

    A field is a key path (``taskParameters.target``), an output name and a Spark type. All fields are read in one
    projection. Keys match in exact case; a value that is absent, null or does not convert is NULL.
    """
    recs = records(pages.where(F.col("entity") == entity), keep=[]).where(J.is_object(F.col("rec")))
    return recs.select(*[J.value_at(F.col("rec"), path, kind).alias(name) for path, name, kind in fields])


def record_problems(pages: DataFrame) -> DataFrame:
    """Records in valid files that lack a usable id: not an object, no id key, or a null id."""
    return problems_of(records(pages, keep=ORIGIN_PAGE))


def problems_of(recs: DataFrame, keep: list[str] = ORIGIN_PAGE) -> DataFrame:
    """:func:`record_problems` of records that are already apart; ``keep`` names the columns to carry along."""
    rec = F.col("rec")
    return (
        recs.select(
            *keep,
            F.col("position").cast("int").alias("position"),
            J.record_problem(rec).alias("problem"),
            F.to_json(rec).alias("record"),
        )
        .where(F.col("problem").isNotNull())
    )


def cast_failures(pages: DataFrame, specs: list[EntitySpec]) -> DataFrame:
    """One row per timestamp, counter or double field value that is neither null nor convertible."""
    return cast_failures_of(records(pages, keep=ORIGIN_PAGE), specs)


def cast_failures_of(recs: DataFrame, specs: list[EntitySpec], keep: list[str] = ORIGIN_PAGE) -> DataFrame:
    """:func:`cast_failures` of records that are already apart; ``keep`` names the columns to carry along."""
    recs = recs.where(J.is_object(F.col("rec")))
    parts = []
    for spec in specs:
        rec = F.col("rec")
        checks = [
            F.when(
                J.conversion_failed(rec, f, J.typed_value(rec, f)),
                F.struct(F.lit(f.key).alias("field"), F.to_json(J.raw_value(rec, f.key)).alias("raw")),
            )
            for f in J.checked_fields(spec)
        ]
        failed = F.filter(F.array(*checks), lambda s: s.isNotNull())
        parts.append(
            recs.where(F.col("entity") == spec.name)
            .select(
                *keep,
                F.col("position").cast("int").alias("position"),
                J.record_id(rec).alias("id"),
                F.explode(failed).alias("f"),
            )
            .select(*keep, "position", "id", "f.field", "f.raw")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_record_keys(pages: DataFrame, specs: list[EntitySpec]) -> DataFrame:
    """Top-level record keys that the entity spec does not know, with where they occur."""
    recs = records(pages, keep=["entity", "load_id"])
    known = F.create_map(
        *[x for spec in specs for x in (F.lit(spec.name), F.array(*[F.lit(k) for k in spec.keys]))]
    )
    keys = F.map_keys(F.try_variant_get(F.col("rec"), "$", "map<string,variant>"))
    return (
        recs.select("entity", "load_id", F.explode(F.array_except(keys, known[F.col("entity")])).alias("json_key"))
        .groupBy("entity", "json_key")
        .agg(
            F.count("*").alias("records"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
        )
    )


def inconsistent_duplicates(pages: DataFrame) -> DataFrame:
    """Ids sent more than once within one load, with how many distinct versions were sent."""
    recs = records(pages, keep=["entity", "load_id"])
    rec = F.col("rec")
    return (
        recs.where(J.is_object(rec))
        .select("entity", "load_id", J.record_id(rec).alias("id"), J.comparable_text(rec).alias("record"))
        .where(F.col("id").isNotNull())
        .groupBy("entity", "load_id", "id")
        .agg(F.count("*").alias("copies"), F.countDistinct("record").alias("variants"))
        .where(F.col("copies") >= 2)
    )
