from __future__ import annotations

import json

from pyspark.sql import functions as F

from runledger.entities import PIPELINE_RUNS
from runledger.plans import loads
from runledger.plans.tables import table_roundtrip
from runledger.sources import api
from runledger.sources import tables as T


def test_table_roundtrip_keeps_rows(spark, tables):
    rows = {r["table_name"]: r for r in table_roundtrip(spark, tables).collect()}
    assert set(rows) == {"stored_pipeline_runs", "stored_task_runs", "stored_operations"}
    for r in rows.values():
        assert r["same"]


def test_table_ddl_declares_types_and_not_null_id():
    ddl = T.table_ddl("db.t", "/x", PIPELINE_RUNS)
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS db.t (`id` STRING NOT NULL,")
    assert "`pipeline_version_number` DECIMAL(38,0)" in ddl and "`created_at` TIMESTAMP_NTZ" in ddl


def fake_fetch(base_url, entity, page, per_page):
    """A made-up API for the test: odd pages answer with one record, even pages fail."""
    if page % 2 == 0:
        return api.error_envelope(entity, "made-up outage")
    return json.dumps({"results": [{"id": f"{entity}-{page}", "runStatus": "SUCCESS"}]})


def test_fetch_lands_every_requested_page(spark, tables):
    requests = T.load_requests(spark, tables)
    fetched = api.fetch_pages(requests, "http://api.invalid", fetch=fake_fetch).cache()
    wanted = requests.select(F.sum(F.col("page_to") - F.col("page_from") + 1)).first()[0]
    assert fetched.count() == wanted
    bodies = {(r["load_id"], r["page"]): json.loads(r["body"]) for r in fetched.collect()}
    for (_, page), body in bodies.items():
        assert ("error" in body) == (page % 2 == 0)
    report = {r["load_id"]: r for r in loads.load_report_query_of(fetched, requests).collect()}
    for r in requests.collect():
        pages = r["page_to"] - r["page_from"] + 1
        assert report[r["load_id"]]["failed_pages"] == sum(1 for p in range(r["page_from"], r["page_to"] + 1)
                                                           if p % 2 == 0)
        assert report[r["load_id"]]["pages"] == pages


def test_unconfigured_api_gives_error_envelopes():
    body = json.loads(api.http_fetch(None, "task_runs", 1, 100))
    assert body == {"error": "no API base URL configured", "error_code": "API_ERROR", "task_runs": []}
