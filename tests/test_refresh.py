"""Incremental refresh against the batch load, over several micro-batches, restarts and late requests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from runledger.entities import PIPELINE_RUNS
from runledger.plans import loads
from runledger.sources import tables as T
from runledger.streaming.refresh import IncrementalRefresh


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_refresh_takes_late_requests_and_restarts(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    pages, requests = T.landed_pages(spark, root), T.load_requests(spark, root)
    stored = T.stored(spark, root, PIPELINE_RUNS.name)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    last = requests.where(F.col("entity") == PIPELINE_RUNS.name).agg(F.max("load_id")).first()[0]
    known = requests.where(F.col("load_id") != last)

    def refresh(table):
        return IncrementalRefresh(PIPELINE_RUNS, landing, state, files_per_trigger=1).refresh(spark, table, stored)

    def batch(table):
        return _rows(loads.load_entity(spark, pages, table, stored, PIPELINE_RUNS).table)

    odd_page = F.col("page") % 2 == 1
    pages.where(odd_page).repartition(3).write.parquet(landing)
    refresh(known)
    pages.where(~odd_page).repartition(2).write.mode("append").parquet(landing)
    assert _rows(refresh(known)) == batch(known)
    assert len(os.listdir(tmp_path / "state" / "records")) > 2
    whole = _rows(refresh(requests))
    assert whole == batch(requests)
    versions = os.listdir(tmp_path / "state" / "versions")
    assert _rows(refresh(requests)) == whole
    assert os.listdir(tmp_path / "state" / "versions") == versions


def test_a_publish_writes_only_touched_buckets(spark, data_dir, tmp_path):
    """Made-up pages: a load of one record after the stored table, then a bad record that takes the load back."""
    root = os.path.join(data_dir, "sf0.01")
    stored = T.stored(spark, root, PIPELINE_RUNS.name)
    at = dt.datetime(2026, 10, 2)
    requests = spark.createDataFrame([(1, "pipeline_runs", at, 1, 2, 100)], T.LOAD_REQUESTS_SCHEMA)
    job = IncrementalRefresh(PIPELINE_RUNS, str(tmp_path / "landing"), str(tmp_path / "state"), buckets=8)
    some_id = stored.select("id").first()["id"]

    def land(page, body):
        files = [(f"p{page}", "pipeline_runs", 1, page, at, body)]
        spark.createDataFrame(files, T.LANDED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(job.landing_dir)
        table = job.refresh(spark, requests, stored)
        newest = max(os.listdir(tmp_path / "state" / "current"))
        return table, [name for name in os.listdir(tmp_path / "state" / "current" / newest) if name.startswith("bucket=")]

    _, first = land(3, '{"results":[]}')
    assert len(first) == 8
    table, second = land(1, '{"results":[{"id":"%s","pipelineName":"renamed"}]}' % some_id)
    assert len(second) == 1 and table.where(F.col("id") == some_id).first()["pipeline_name"] == "renamed"
    table, third = land(2, '{"results":[{"id":"x","createdAt":"n/a"}]}')
    assert len(third) <= 2 and _rows(table) == _rows(stored)


def test_a_publish_moves_stored_rows_once(spark, tmp_path):
    """Made-up rows: a repeated id that is replaced, and a repeated one that stays."""
    from tests.test_plans import _plan

    at = dt.datetime(2026, 10, 2)
    row = lambda key, name: {"id": key, "pipeline_name": name, "loaded_at": at}
    for folder, rows in (("base", [row("a", "old"), row("a", "older"), row("b", "old"), row("b", "old")]), ("latest", [row("a", "new"), row("c", "new")])):
        spark.createDataFrame([{c: r.get(c) for c in PIPELINE_RUNS.columns} for r in rows], PIPELINE_RUNS.schema).write.parquet(str(tmp_path / folder))
    base, latest = (T.read_entity_table(spark, str(tmp_path / folder), PIPELINE_RUNS) for folder in ("base", "latest"))
    merged = IncrementalRefresh(PIPELINE_RUNS, str(tmp_path / "landing"), str(tmp_path / "state"))._merged(base, latest)
    assert _plan(merged).count("\nArguments: hashpartitioning") == 1
    assert sorted((r["id"], r["pipeline_name"]) for r in merged.collect()) == [("a", "new"), ("b", "old"), ("b", "old"), ("c", "new")]
