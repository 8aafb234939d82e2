from __future__ import annotations

import os

import pandas as pd
import pytest

from runledger.entities import ENTITIES
from runledger.plans import loads
from tests import brute
from tests.helpers import diff, norm_rows, same_multiset, spark_rows


def _pd(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_load_report_matches_rules(spark, tables):
    got = spark_rows(loads.load_report_query(spark, tables))
    want = norm_rows(brute.load_report(_pd(tables, "landed_pages"), _pd(tables, "load_requests")))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("entity,query", [
    ("pipeline_runs", loads.load_runs),
    ("task_runs", loads.load_task_runs),
    ("operations", loads.load_operations),
])
def test_load_matches_rules(spark, tables, entity, query):
    spec = ENTITIES[entity]
    json_cols = {f.column for f in spec.fields if f.kind == "json"}
    got = spark_rows(query(spark, tables), json_cols)
    stored = _pd(tables, spec.table)
    stored = stored.astype(object).where(stored.notna(), None)
    want = norm_rows(
        brute.merged(_pd(tables, "landed_pages"), _pd(tables, "load_requests"), stored, entity),
        json_cols,
        spec.columns,
    )
    assert same_multiset(got, want), diff(got, want)


def test_reload_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from runledger.sources import tables as T

    spec = ENTITIES["pipeline_runs"]
    pages, requests = T.landed_pages(spark, root), T.load_requests(spark, root)
    first = loads.load_entity(spark, pages, requests, T.stored(spark, root, spec.name), spec)
    second = loads.load_entity(spark, pages, requests, first.table, spec)
    assert first.table.exceptAll(second.table).count() == 0
    assert second.table.exceptAll(first.table).count() == 0


def test_on_error_fail_raises_before_writing(spark, data_dir):
    from runledger.sources import tables as T

    root = os.path.join(data_dir, "sf0.01")
    spec = ENTITIES["task_runs"]
    with pytest.raises(loads.LoadFailed):
        loads.load_entity(spark, T.landed_pages(spark, root), T.load_requests(spark, root),
                          T.stored(spark, root, spec.name), spec, on_error="fail")


def test_insert_is_refused_whole_or_fills_missing_columns(spark, data_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from runledger.operators.merge import InsertRefused, new_rows
    from runledger.sources import tables as T

    stored = T.stored(spark, os.path.join(data_dir, "sf0.01"), "pipeline_runs")
    some_id = stored.select("id").first()["id"]
    now, then = dt.datetime(2026, 12, 2), dt.datetime(2026, 11, 1)
    stamp = F.lit(now).cast("timestamp_ntz")
    # Made-up rows for the test.
    rows = spark.createDataFrame([("new-run", "RUNNING", None), ("other", None, then)], "id string, run_status string, loaded_at timestamp_ntz")
    added = {r["id"]: r for r in new_rows(stored, rows, stamp).collect()}
    assert added["new-run"]["loaded_at"] == now and added["other"]["loaded_at"] == then and added["other"]["pipeline_id"] is None
    for bad, reason in ((some_id, "stored"), (None, "null"), ("new-run", "repeated")):
        with pytest.raises(InsertRefused, match=f"1 keys refused.*{bad} .{reason}"):
            new_rows(stored, rows.unionByName(spark.createDataFrame([(bad,)], "id string"), allowMissingColumns=True), stamp)


def test_placeholder_runs_are_inserted_once(spark, tables):
    from collections import Counter

    stored = _pd(tables, "stored_pipeline_runs").id
    named = {brute.to_text(rec.get("pipelineRunId")) for _, _, rec in brute.records(_pd(tables, "landed_pages"), "task_runs", once=False) if isinstance(rec, dict)}
    want = Counter(stored) + Counter(named - {None} - set(stored))
    rows = loads.insert_rows(spark, tables).collect()
    assert Counter(r["id"] for r in rows) == want
    assert {str(r["loaded_at"]) for r in rows if r["id"] not in set(stored)} == {"2026-12-01 00:00:00"}


def test_differing_copies_of_a_page_give_one_result(spark):
    """Made-up pages: two files of one page that disagree, read in either order."""
    import datetime as dt

    from runledger.entities import PIPELINE_RUNS
    from runledger.sources import tables as T

    at = dt.datetime(2026, 10, 2)
    page = lambda path, name: (path, "pipeline_runs", 1, 1, at, '{"results":[{"id":"r","pipelineName":"%s"}]}' % name)
    requests = spark.createDataFrame([(1, "pipeline_runs", at, 1, 1, 100)], T.LOAD_REQUESTS_SCHEMA)
    stored = spark.createDataFrame([], PIPELINE_RUNS.schema)
    names = set()
    for files in ([page("b", "B"), page("a", "A")], [page("a", "A"), page("b", "B")]):
        pages = spark.createDataFrame(files, T.LANDED_PAGES_SCHEMA).coalesce(1)
        names |= {r["pipeline_name"] for r in loads.load_entity(spark, pages, requests, stored, PIPELINE_RUNS).table.collect()}
    assert names == {"A"}


def test_load_leaves_report_and_quarantine_beside_the_table(spark, data_dir, tmp_path):
    from runledger.entities import TASK_RUNS
    from runledger.sources import tables as T

    root, path = os.path.join(data_dir, "odd"), str(tmp_path / "task_runs")
    loads.load_entity(spark, T.landed_pages(spark, root), T.load_requests(spark, root), T.stored(spark, root, "task_runs"), TASK_RUNS, path)
    report = spark.read.parquet(f"{path}_report")
    rejected = {r["load_id"] for r in report.where("NOT accepted").collect()}
    held_back = {r["load_id"] for r in spark.read.parquet(f"{path}_quarantine").collect()}
    assert rejected == held_back and rejected


def test_refresh_all_writes_each_entity_as_its_load(spark, data_dir):
    from runledger.sources import tables as T

    root = os.path.join(data_dir, "sf0.01")
    stored = {name: T.stored(spark, root, name) for name in ENTITIES}
    done = loads.refresh_all(spark, T.landed_pages(spark, root), T.load_requests(spark, root), stored)
    results = done.loads
    assert done.report.count() == T.load_requests(spark, root).count() and not done.errors
    for name, query in [("pipeline_runs", loads.load_runs), ("task_runs", loads.load_task_runs),
                        ("operations", loads.load_operations)]:
        single = query(spark, root)
        assert results[name].table.exceptAll(single).count() == 0
        assert single.exceptAll(results[name].table).count() == 0


def test_a_broken_entity_leaves_the_others(spark, data_dir):
    from pyspark.sql import functions as F

    from runledger.sources import tables as T

    root = os.path.join(data_dir, "sf0.01")
    stored = {name: T.stored(spark, root, name) for name in ENTITIES}
    stored["operations"] = stored["operations"].withColumn("message", F.raise_error(F.lit("unreadable")).cast("string"))
    done = loads.refresh_all(spark, T.landed_pages(spark, root), T.load_requests(spark, root), stored)
    assert set(done.errors) == {"operations"} and set(done.loads) == {"pipeline_runs", "task_runs"}
    assert done.report.count() == T.load_requests(spark, root).count()
    assert done.loads["task_runs"].table.count() > 0


def test_held_back_values_come_from_the_staged_rows_alone(spark):
    """Made-up pages: a bad value and a record without an id, landed twice alike and once with another value."""
    import datetime as dt

    from runledger.entities import PIPELINE_RUNS
    from runledger.plans.staging import stage_and_write
    from runledger.sources import tables as T
    from tests.test_plans import _plan

    body = '{"results":[{"id":"a","createdAt":"%s"},{"pipelineName":"p"},{"id":"b"}]}'
    files = [(name, "pipeline_runs", 1, 1, dt.datetime(2026, 10, 1), body % value) for name, value in (("x", "soon"), ("y", "soon"), ("z", "late"))]
    held_back = loads.quarantined(stage_and_write(spark, spark.createDataFrame(files, T.LANDED_PAGES_SCHEMA)), PIPELINE_RUNS)
    missing = (1, 1, 1, None, "missing_id", '{"pipelineName":"p"}')
    want = [(1, 1, 0, "a", "createdAt", '"late"'), (1, 1, 0, "a", "createdAt", '"soon"'), missing, missing]
    assert sorted(map(tuple, held_back.collect()), key=repr) == sorted(want, key=repr)
    plan = _plan(held_back)
    assert "Join" not in plan and "body:string" not in plan


def test_rows_that_stay_are_not_moved_by_a_load(spark, tmp_path):
    """Made-up rows: many new ids, one of which replaces a repeated row; the new rows are too many to be sent to all tasks."""
    from pyspark.sql import functions as F

    from runledger.operators.merge import upsert_by_key
    from tests.test_plans import _plan

    spark.createDataFrame([("a", "old"), ("a", "older"), ("b", "old"), ("b", "old"), (None, "old")], "id string, v string").write.parquet(str(tmp_path / "stored"))
    spark.range(20000).select(F.when(F.col("id") == 0, "a").otherwise(F.sha1(F.col("id").cast("string"))).alias("id"), F.lit("new").alias("v")).write.parquet(str(tmp_path / "new"))
    stored, new = (spark.read.parquet(str(tmp_path / name)) for name in ("stored", "new"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        merged = upsert_by_key(stored, new)
        assert "hashpartitioning" not in _plan(merged)
        kept = merged.where("v <> 'new'").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, kept), key=repr) == [("b", "old"), ("b", "old"), (None, "old")]
    assert merged.where("id = 'a'").collect() == [("a", "new")] and merged.count() == 20003


def shuffles_by_id(spark, monkeypatch, query, root) -> int:
    """How often the last table that ``query`` writes takes a shuffle by id where no table can be sent to all tasks."""
    from tests.test_plans import _plan

    plans, write = [], loads.T.write_table
    monkeypatch.setattr(loads.T, "write_table", lambda df, *rest, **options: (plans.append(_plan(df)), write(df, *rest, **options)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query(spark, root)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return plans[-1].count("hashpartitioning(id#")


def test_a_load_shuffles_only_landed_records_by_id(spark, data_dir, monkeypatch):
    assert shuffles_by_id(spark, monkeypatch, loads.load_task_runs, os.path.join(data_dir, "sf0.001")) == 1
