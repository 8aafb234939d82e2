"""Recovery, compaction and backfills against plain-Python readings of the pages, and against the ordinary loads."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from runledger.entities import ENTITIES, TASK_RUNS
from runledger.plans import loads, recovery
from runledger.sources import tables as T
from tests import brute
from tests.helpers import diff, norm_rows, same_multiset, spark_rows

JSON_COLUMNS = {f.column for spec in ENTITIES.values() for f in spec.fields if f.kind == "json"}


def _check(got, want):
    assert same_multiset(got, want), diff(got, want)


def _pages(root):
    return pd.read_parquet(T.table_path(root, "landed_pages"))


def _without_bad_records(pages: pd.DataFrame) -> pd.DataFrame:
    """The same files, with bad records taken out of those that can be loaded."""
    bodies = []
    for row in pages.itertuples(index=False):
        doc, _, valid, results = brute.file_state(row.body)
        bad = [r for r in results or [] if brute.record_bad(r, ENTITIES[row.entity])] if valid else []
        bodies.append(brute.canonical(doc | {"results": [r for r in results if not any(r is b for b in bad)]}) if bad else row.body)
    return pages.assign(body=bodies)


def test_recovered_tables_equal_loads_of_pages_without_bad_records(spark, tables, tmp_path):
    stored = {name: T.stored(spark, tables, name) for name in ENTITIES}
    requests, pages = T.load_requests(spark, tables), _pages(tables)
    found = recovery.recover(spark, T.landed_pages(spark, tables), requests, stored, str(tmp_path)).collect()
    cleaned, asked = _without_bad_records(pages), requests.toPandas()
    current = Counter()
    for name, spec in ENTITIES.items():
        table = spark.read.parquet(T.table_path(str(tmp_path), spec.table)).select(*spec.columns)
        _check(spark_rows(table, JSON_COLUMNS), norm_rows(brute.merged(cleaned, asked, stored[name].toPandas(), name), JSON_COLUMNS, spec.columns))
        current.update(origin[0] for origin, _ in brute.winners(cleaned, asked, name).values())
    bad = Counter(row.load_id for row, _, rec in brute.records(pages) if brute.record_bad(rec, ENTITIES[row.entity]))
    want = [(load, entity, not accepted, n, bad[load], current[load]) for load, entity, _, _, n, accepted, _ in brute.load_report(pages, asked)]
    assert bad
    _check([tuple(r) for r in found], want)
    aside = spark.read.parquet(T.table_path(str(tmp_path), "bad_records")).collect()
    assert Counter(r["load_id"] for r in aside) == bad and all(r["reason"] for r in aside)


def test_compacted_pages_load_into_the_same_tables(spark, tables, tmp_path):
    old, requests, path = T.landed_pages(spark, tables), T.load_requests(spark, tables), str(tmp_path / "once")
    counts = recovery.compact(spark, old, path).collect()
    pages, new = _pages(tables), T.read_landed_pages(spark, path)
    asked = pages[["load_id", "entity"]].drop_duplicates().assign(requested_at=pd.Timestamp(0))
    kept = Counter(origin[0] for name in ENTITIES for origin, _ in brute.winners(pages, asked, name).values())
    files, records = Counter(pages.load_id), Counter(row.load_id for row, _, _ in brute.records(pages))
    _check([tuple(r) for r in counts], [(r.load_id, r.entity, files[r.load_id], records[r.load_id], kept[r.load_id]) for r in asked.itertuples()])
    assert new.count() < len(pages) and new.select("file_path").distinct().count() == new.count()
    for name, spec in ENTITIES.items():
        before, after = (loads.load_entity(spark, p, requests, T.stored(spark, tables, name), spec).table for p in (old, new))
        _check(spark_rows(after, JSON_COLUMNS), spark_rows(before, JSON_COLUMNS))
    again = recovery.compact(spark, new, str(tmp_path / "twice"))
    assert again.where("kept <> records").count() == 0


def test_new_column_holds_the_value_of_the_winning_record(spark, tables):
    got = recovery.backfill_new_column(spark, tables)
    assert got.columns == [*TASK_RUNS.columns, "schema_version"]
    _check(spark_rows(got.drop("schema_version"), JSON_COLUMNS), spark_rows(loads.load_task_runs(spark, tables), JSON_COLUMNS))
    best = brute.winners(_pages(tables), T.load_requests(spark, tables).toPandas(), "task_runs")
    want = {i: brute.to_text(rec.get("schemaVersion")) for i, (_, rec) in best.items()}
    assert any(v is not None for v in want.values())
    for row in got.select("id", "schema_version").collect():
        assert row["schema_version"] == want.get(row["id"])


def test_a_new_column_can_have_a_type_and_must_be_new(spark):
    """Made-up pages: a number arrives as text, and one that is none fails its load."""
    page = lambda load, value: (f"p{load}", "task_runs", load, 1, pd.Timestamp(0).to_pydatetime(), json.dumps({"results": [{"id": f"r{load}", "cost": value}]}))
    pages = spark.createDataFrame([page(1, "12"), page(2, "much"), page(3, None)], T.LANDED_PAGES_SCHEMA)
    requests = spark.createDataFrame([(i, "task_runs", pd.Timestamp(0).to_pydatetime(), 1, 1, 100) for i in (1, 2, 3)], T.LOAD_REQUESTS_SCHEMA)
    got = recovery.backfill(spark, pages, requests, spark.createDataFrame([], TASK_RUNS.schema), TASK_RUNS, "cost", "price", "counter")
    assert {r["id"]: r["price"] for r in got.select("id", F.col("price").cast("int").alias("price")).collect()} == {"r1": 12, "r3": None}
    for key, column in (("status", "other"), ("other", "status")):
        with pytest.raises(ValueError, match="already"):
            recovery.with_field(TASK_RUNS, key, column)


def test_a_backfill_shuffles_only_landed_records_by_id(spark, data_dir, monkeypatch):
    from tests.test_loads import shuffles_by_id

    assert shuffles_by_id(spark, monkeypatch, recovery.backfill_new_column, f"{data_dir}/sf0.001") == 1
