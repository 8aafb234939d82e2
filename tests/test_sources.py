"""Raw landing folders and quarantine output."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from runledger.entities import PIPELINE_RUNS
from runledger.plans import landing, loads
from runledger.sources import tables as T


def _land(root, entity, load_id, page, body, copy=None):
    folder = os.path.join(root, f"entity={entity}", f"load_id={load_id}")
    os.makedirs(folder, exist_ok=True)
    name = f"page-{page:06d}" + (f"-{copy}" if copy else "") + ".json"
    with open(os.path.join(folder, name), "w") as f:
        f.write(body)


def test_read_landing_files_and_load_them(spark, tmp_path):
    root = str(tmp_path / "landing")
    # Made-up API responses for the test, one per file, with a newline inside a body.
    first = {"results": [{"id": "r1", "runStatus": "RUNNING", "message": "line one\nline two"}]}
    second = {"results": [{"id": "r1", "runStatus": "SUCCESS"}, {"id": "r2", "runStatus": "FAILED"}]}
    _land(root, "pipeline_runs", 1, 1, json.dumps(first, indent=2))
    _land(root, "pipeline_runs", 2, 1, json.dumps(second))
    _land(root, "pipeline_runs", 2, 2, '{"error": "made-up outage", "error_code": "API_ERROR", "pipeline_runs": []}')
    _land(root, "pipeline_runs", 2, 2, json.dumps({"results": []}), copy=1)
    pages = T.read_landing_files(spark, root)
    rows = sorted((r["entity"], r["load_id"], r["page"]) for r in pages.collect())
    assert rows == [("pipeline_runs", 1, 1), ("pipeline_runs", 2, 1), ("pipeline_runs", 2, 2), ("pipeline_runs", 2, 2)]
    assert pages.where(F.col("body").contains("line one")).count() == 1
    assert pages.where(F.col("landed_at").isNull()).count() == 0

    import datetime as dt

    requests = spark.createDataFrame(
        [(1, "pipeline_runs", dt.datetime(2026, 11, 1), 1, 1, 100), (2, "pipeline_runs", dt.datetime(2026, 11, 2), 1, 2, 100)],
        T.LOAD_REQUESTS_SCHEMA)
    stored = spark.createDataFrame([], PIPELINE_RUNS.schema)
    result = loads.load_entity(spark, pages, requests, stored, PIPELINE_RUNS)
    got = {r["id"]: (r["run_status"], r["loaded_at"]) for r in result.table.collect()}
    assert got == {"r1": ("SUCCESS", dt.datetime(2026, 11, 2)), "r2": ("FAILED", dt.datetime(2026, 11, 2))}
    report = {r["load_id"]: r for r in result.report.collect()}
    assert (report[2]["pages"], report[2]["failed_pages"], report[2]["processed"]) == (2, 1, 2)
    assert report[1]["message"] == "Successfully processed 1 pipeline runs (inserted new or updated existing)"


def test_quarantine_writes_beside_the_report(spark, tables, tmp_path):
    pages = T.landed_pages(spark, tables)
    paths = landing.quarantine(spark, pages, str(tmp_path / "quarantine"))
    problems = spark.read.parquet(paths["record_key_violations"])
    failures = spark.read.parquet(paths["cast_failures"])
    assert problems.count() == landing.record_key_violations(spark, tables).count()
    assert failures.count() == landing.cast_failures(spark, tables).count()
