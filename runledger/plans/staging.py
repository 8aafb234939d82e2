"""Stage landed files once: parse, validate, flatten and type every record of every entity.

One scan and one parse serve all three entities. The staged table holds one row per record plus
one row for each file without records, carries the file's validity and record count on every
row, and is written out once before anything reads it twice. Entity columns that share a name
share a type, so the staged schema is the union of the three tables' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.entities import ENTITIES, EntitySpec
from runledger.functions import json as J
from runledger.operators.pages import FILE_COLUMNS, parse_files
from runledger.workspace import materialize


def staged_columns(specs: list[EntitySpec]) -> list[tuple[str, object]]:
    """Union of the record columns of the specs, in order of first appearance, with their types."""
    seen: dict[str, object] = {}
    for spec in specs:
        for f in spec.fields:
            if f.column in seen and seen[f.column] != f.spark_type:
                raise ValueError(f"column {f.column} has two types across entities")
            seen.setdefault(f.column, f.spark_type)
    return list(seen.items())


def _per_entity(specs: list[EntitySpec], make) -> F.Column:
    """``CASE entity WHEN <name> THEN make(spec) ... END``; NULL for specs where make gives None.

    With one spec the rows are already that entity's, so the value is used as it is.
    """
    if len(specs) == 1:
        value = make(specs[0])
        return F.lit(None) if value is None else value
    expr = None
    for spec in specs:
        value = make(spec)
        if value is None:
            continue
        cond = F.col("entity") == F.lit(spec.name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def stage(pages: DataFrame, specs: list[EntitySpec] | None = None) -> DataFrame:
    """Parse and flatten landed files into typed records, lazily.

    Columns: the file columns, ``parsed``, ``valid``, ``n_records`` (elements of ``results`` in
    a valid file), ``position`` (NULL on the row of a file without records), every typed record
    column, ``problem`` (``not_object``, ``missing_id`` or ``null_id``), ``bad_fields`` (keys
    whose values did not convert), ``bad_record`` (the record as sent if it has either, else NULL)
    and ``body_md5``, which tells copies of a page apart. Values convert leniently here; a load
    decides what a failure means.
    """
    specs = list(ENTITIES.values()) if specs is None else specs
    names = [s.name for s in specs]
    files = parse_files(pages.where(F.col("entity").isin(names)))
    # The results array and its size are file-level: computed once per file, before the explode
    # (an expression beside a generator would be evaluated again for every record).
    per_file = files.select(
        *FILE_COLUMNS, "parsed", "valid", F.md5("body").alias("body_md5"), F.when(F.col("valid"), J.results_array(F.col("doc"))).alias("_results")
    ).select("*", F.coalesce(F.size("_results"), F.lit(0)).cast("bigint").alias("n_records"))
    exploded = per_file.select(
        *FILE_COLUMNS, "parsed", "valid", "body_md5", "n_records", F.posexplode_outer("_results").alias("position", "rec")
    )
    rec = F.col("rec")
    typed = []
    for column, spark_type in staged_columns(specs):
        def make(spec, column=column):
            field = next((f for f in spec.fields if f.column == column), None)
            return None if field is None else J.typed_value(rec, field)

        typed.append(_per_entity(specs, make).cast(spark_type).alias(column))
    with_values = exploded.select(
        *FILE_COLUMNS, "parsed", "valid", "body_md5", "n_records", F.col("position").cast("int").alias("position"), "rec", *typed
    )

    def failures(spec):
        checks = [
            F.when(J.present(rec, f.key) & F.col(f.column).isNull(), F.lit(f.key)) for f in J.checked_fields(spec)
        ]
        return F.filter(F.array(*checks), lambda k: k.isNotNull())

    checked = with_values.select(
        "*",
        F.when(F.col("position").isNotNull(), J.record_problem(rec)).alias("problem"),
        F.when(F.col("position").isNotNull(), _per_entity(specs, failures)).alias("bad_fields"),
    )
    return checked.withColumn("bad_record", F.when(_is_bad(), rec)).drop("rec")


def _is_bad() -> F.Column:
    return F.col("problem").isNotNull() | (F.size("bad_fields") > 0)


def stage_and_write(spark: SparkSession, pages: DataFrame, specs: list[EntitySpec] | None = None) -> DataFrame:
    """:func:`stage`, written once to the shared scratch folder and read back."""
    return materialize(stage(pages, specs), spark, "staged", "zstd")


def file_rows(staged: DataFrame) -> DataFrame:
    """One row per landed file (its first record row, or its only row when it has none)."""
    return staged.where(F.col("position").isNull() | (F.col("position") == 0)).select(
        *FILE_COLUMNS, "parsed", "valid", "n_records"
    )


def record_rows(staged: DataFrame) -> DataFrame:
    """One row per record of a valid file, every copy of a page included."""
    return staged.where(F.col("position").isNotNull()).withColumn("bad", _is_bad())


def chosen_copies(files: DataFrame) -> DataFrame:
    """``(load_id, page, file_path)`` of the one valid file kept per page (the least path)."""
    return (
        files.where("valid")
        .groupBy("load_id", "page")
        .agg(F.min("file_path").alias("file_path"))
    )


def records_once(staged: DataFrame) -> DataFrame:
    """Records with copies of one ``(load_id, page)`` counted once."""
    keep = chosen_copies(file_rows(staged))
    return record_rows(staged).join(keep, ["load_id", "page", "file_path"], "left_semi")
