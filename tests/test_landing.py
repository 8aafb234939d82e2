"""Landed-file reports against plain-Python readings of the same files, or against SQL."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from runledger.entities import ENTITIES, PIPELINE_RUNS, TASK_RUNS
from runledger.plans import landing as L
from tests import brute
from tests.helpers import diff, duckdb_rows, norm_rows, same_multiset, spark_rows


def _pages(root):
    return pd.read_parquet(os.path.join(root, "landed_pages.parquet"))


def _check(got, want):
    assert same_multiset(got, want), diff(got, want)


def test_page_status(spark, tables):
    want = []
    for r in _pages(tables).itertuples(index=False):
        doc, parsed, _, results = brute.file_state(r.body)
        status = None
        if parsed:
            err = doc.get("error")
            status = f"Error: {err}" if isinstance(err, str) else "Success"
        n = len(results) if parsed and isinstance(doc.get("results"), list) else 0
        want.append((r.file_path, r.entity, r.load_id, r.page, parsed, status, n))
    _check(spark_rows(L.page_status(spark, tables)), norm_rows(want))


def test_flatten_results(spark, tables):
    want = []
    for row, pos, rec in brute.records(_pages(tables)):
        rid = brute.to_text(rec.get("id")) if isinstance(rec, dict) else None
        want.append((row.entity, row.load_id, row.page, pos, rid, brute.canonical(rec)))
    got = spark_rows(L.flatten_results(spark, tables), json_cols={"record"})
    _check(got, norm_rows(want, {"record"}, ["entity", "load_id", "page", "position", "id", "record"]))


def test_record_key_violations(spark, tables):
    want = []
    for row, pos, rec in brute.records(_pages(tables)):
        problem = None
        if not isinstance(rec, dict):
            problem = "not_object"
        elif "id" not in rec:
            problem = "missing_id"
        elif rec["id"] is None:
            problem = "null_id"
        if problem:
            want.append((row.entity, row.load_id, row.page, pos, problem, brute.canonical(rec)))
    got = spark_rows(L.record_key_violations(spark, tables), json_cols={"record"})
    _check(got, norm_rows(want, {"record"}, ["entity", "load_id", "page", "position", "problem", "record"]))


def test_cast_failures(spark, tables):
    want = []
    for row, pos, rec in brute.records(_pages(tables)):
        if not isinstance(rec, dict):
            continue
        for f in ENTITIES[row.entity].fields:
            if f.kind in ("timestamp", "counter", "double") and f.key in rec:
                _, failed = brute.convert(rec[f.key], f.kind)
                if failed:
                    rid = brute.to_text(rec.get("id"))
                    want.append((row.entity, row.load_id, row.page, pos, rid, f.key, brute.canonical(rec[f.key])))
    got = spark_rows(L.cast_failures(spark, tables), json_cols={"raw"})
    _check(got, norm_rows(want, {"raw"}, ["entity", "load_id", "page", "position", "id", "field", "raw"]))


def test_unknown_record_keys(spark, tables):
    acc = {}
    for row, _, rec in brute.records(_pages(tables)):
        if not isinstance(rec, dict):
            continue
        known = set(ENTITIES[row.entity].keys)
        for k in rec:
            if k not in known:
                n, lo, hi = acc.get((row.entity, k), (0, row.load_id, row.load_id))
                acc[(row.entity, k)] = (n + 1, min(lo, row.load_id), max(hi, row.load_id))
    want = [(e, k, n, lo, hi) for (e, k), (n, lo, hi) in acc.items()]
    _check(spark_rows(L.unknown_record_keys(spark, tables)), norm_rows(want))


def test_inconsistent_duplicates(spark, tables):
    acc = {}
    for row, _, rec in brute.records(_pages(tables)):
        if isinstance(rec, dict) and rec.get("id") is not None:
            acc.setdefault((row.entity, row.load_id, brute.to_text(rec["id"])), []).append(brute.canonical(rec))
    want = [(e, l, i, len(v), len(set(v))) for (e, l, i), v in acc.items() if len(v) >= 2]
    _check(spark_rows(L.inconsistent_duplicates(spark, tables)), norm_rows(want))


def _lenient(rec, spec, columns):
    fields = {f.column: f for f in spec.fields}
    return [brute.convert(rec.get(fields[c].key, brute.MISSING), fields[c].kind)[0] for c in columns]


def test_extract_run_fields(spark, tables):
    cols = ["id", "pipeline_id", "run_status", "started_at", "completed_at"]
    want = [tuple(_lenient(rec, PIPELINE_RUNS, cols)) for _, _, rec in brute.records(_pages(tables), "pipeline_runs")
            if isinstance(rec, dict)]
    _check(spark_rows(L.extract_run_fields(spark, tables)), norm_rows(want))


def test_stage_task_runs_lenient(spark, tables):
    cols = TASK_RUNS.record_columns
    json_cols = {"task_parameters", "run_parameters"}
    want = [(row.load_id, row.page, pos, *_lenient(rec, TASK_RUNS, cols))
            for row, pos, rec in brute.records(_pages(tables), "task_runs") if isinstance(rec, dict)]
    got = spark_rows(L.stage_task_runs_lenient(spark, tables), json_cols)
    _check(got, norm_rows(want, json_cols, ["load_id", "page", "position", *cols]))


def test_latest_task_run_versions(spark, tables):
    cols = ["id", "status", "updated_at", "number_of_attempts", "task_parameters"]
    best = {}
    for row, pos, rec in brute.records(_pages(tables), "task_runs"):
        if not isinstance(rec, dict) or rec.get("id") is None:
            continue
        rid = brute.to_text(rec["id"])
        if rid not in best or (row.load_id, row.page, pos) > best[rid][0]:
            best[rid] = ((row.load_id, row.page, pos), rec)
    want = []
    for rid, ((lid, page, pos), rec) in best.items():
        v = _lenient(rec, TASK_RUNS, cols)
        want.append((v[0], lid, page, pos, *v[1:]))
    got = spark_rows(L.latest_task_run_versions(spark, tables), {"task_parameters"})
    _check(got, norm_rows(want, {"task_parameters"},
                          ["id", "load_id", "page", "position", "status", "updated_at", "number_of_attempts",
                           "task_parameters"]))


def test_missing_pages(spark, tables):
    pages = _pages(tables)
    reqs = pd.read_parquet(os.path.join(tables, "load_requests.parquet"))
    want = []
    for r in reqs.itertuples(index=False):
        for p in range(r.page_from, r.page_to + 1):
            files = pages[(pages.load_id == r.load_id) & (pages.page == p)]
            if any(brute.file_state(b)[2] for b in files.body):
                continue
            want.append((r.load_id, r.entity, p, "absent" if len(files) == 0 else "failed", len(files)))
    _check(spark_rows(L.missing_pages(spark, tables)), norm_rows(want))


@pytest.mark.parametrize("query,sql", [
    (L.page_arrival_lag, L.PAGE_ARRIVAL_LAG_SQL),
    (L.late_files, L.LATE_FILES_SQL),
    (L.duplicate_page_files, L.DUPLICATE_PAGE_FILES_SQL),
])
def test_landing_sql(spark, tables, query, sql):
    _check(spark_rows(query(spark, tables)), duckdb_rows(tables, sql))


def test_export_pages_round_trip(spark, tables):
    """Reading the exported pages back gives the stored rows (without loaded_at), in order."""
    stored = pd.read_parquet(os.path.join(tables, "stored_pipeline_runs.parquet"))
    pages = sorted(L.export_pages(spark, tables).collect(), key=lambda r: r["page"])
    assert [r["page"] for r in pages] == list(range(1, len(pages) + 1))
    recs = [rec for r in pages for rec in json.loads(r["body"])["results"]]
    assert all(r["records"] == 100 for r in pages[:-1]) and sum(r["records"] for r in pages) == len(stored)
    ids = [rec["id"] for rec in recs]
    assert ids == sorted(ids)
    assert set(recs[0]) == set(PIPELINE_RUNS.keys)
    got = [(rec["id"], rec["runStatus"], rec["createdAt"]) for rec in recs]
    fmt = lambda t: None if pd.isna(t) else pd.Timestamp(t).strftime("%Y-%m-%dT%H:%M:%S.%f")
    want = [(r.id, r.run_status, fmt(r.created_at)) for r in stored.itertuples(index=False)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_load_rejection_reasons(spark, tables):
    acc = {}
    for row, _, rec in brute.records(_pages(tables)):
        spec = ENTITIES[row.entity]
        reasons = []
        if not isinstance(rec, dict):
            reasons.append("not_object")
        elif "id" not in rec:
            reasons.append("missing_id")
        elif rec["id"] is None:
            reasons.append("null_id")
        if isinstance(rec, dict):
            reasons += [f.key for f in spec.fields if brute.convert(rec.get(f.key, brute.MISSING), f.kind)[1]]
        for r in reasons:
            acc[(row.load_id, row.entity, r)] = acc.get((row.load_id, row.entity, r), 0) + 1
    want = [(l, e, r, n) for (l, e, r), n in acc.items()]
    _check(spark_rows(L.load_rejection_reasons(spark, tables)), norm_rows(want))
