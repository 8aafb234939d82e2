"""Load variants (append, as of a load, page range, change feed, stale overwrites) against the rules."""

from __future__ import annotations

import os

import pandas as pd

from runledger.entities import ENTITIES
from runledger.plans import loads
from tests import brute
from tests.helpers import diff, norm_rows, same_multiset, spark_rows


def _pd(root, name):
    df = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None) if name.startswith("stored_") else df


def _check(got, want):
    assert same_multiset(got, want), diff(got, want)


def test_append_runs(spark, tables):
    spec = ENTITIES["pipeline_runs"]
    pages, requests = _pd(tables, "landed_pages"), _pd(tables, "load_requests")
    ok = brute.accepted_loads(pages, requests, "pipeline_runs")
    stamp = dict(zip(requests.load_id, requests.requested_at))
    want = brute.stored_rows(_pd(tables, spec.table), spec)
    for row, _, rec in brute.records(pages, "pipeline_runs", once=True):
        if row.load_id in ok:
            want.append(tuple(brute.typed(rec, spec)) + (pd.Timestamp(stamp[row.load_id]).to_pydatetime(),))
    _check(spark_rows(loads.append_runs(spark, tables)), norm_rows(want))


def _json_cols(spec):
    return {f.column for f in spec.fields if f.kind == "json"}


def test_state_as_of_median_load(spark, tables):
    spec = ENTITIES["task_runs"]
    pages, requests = _pd(tables, "landed_pages"), _pd(tables, "load_requests")
    median = requests[requests.entity == "task_runs"].load_id.median()
    subset = pages[(pages.entity == "task_runs") & (pages.load_id <= median)]
    want = norm_rows(brute.merged(subset, requests, _pd(tables, spec.table), "task_runs"), _json_cols(spec), spec.columns)
    _check(spark_rows(loads.state_as_of_load(spark, tables), _json_cols(spec)), want)


def test_load_page_range(spark, tables):
    spec = ENTITIES["task_runs"]
    pages, requests = _pd(tables, "landed_pages"), _pd(tables, "load_requests")
    subset = pages[pages.page.between(1, 3)]
    want = norm_rows(brute.merged(subset, requests, _pd(tables, spec.table), "task_runs"), _json_cols(spec), spec.columns)
    _check(spark_rows(loads.load_page_range(spark, tables), _json_cols(spec)), want)


def _stored_by_id(tables, spec):
    out = {}
    for r in brute.stored_rows(_pd(tables, spec.table), spec):
        out.setdefault(r[0], []).append(r)
    return out


def test_change_feed(spark, tables):
    spec = ENTITIES["task_runs"]
    pages, requests = _pd(tables, "landed_pages"), _pd(tables, "load_requests")
    stored = _stored_by_id(tables, spec)
    json_cols = _json_cols(spec)
    want = []
    for rid, ((load_id, _, _), rec) in brute.winners(pages, requests, "task_runs").items():
        new = norm_rows([tuple(brute.typed(rec, spec))], json_cols, spec.record_columns)[0]
        if rid not in stored:
            change = "inserted"
        else:
            olds = norm_rows([r[:-1] for r in stored[rid]], json_cols, spec.record_columns)
            change = "updated" if any(o != new for o in olds) else "unchanged"
        want.append((rid, change, load_id))
    _check(spark_rows(loads.change_feed(spark, tables)), norm_rows(want))


def test_stale_overwrites(spark, tables):
    spec = ENTITIES["task_runs"]
    pages, requests = _pd(tables, "landed_pages"), _pd(tables, "load_requests")
    ok = brute.accepted_loads(pages, requests, "task_runs")
    win = brute.winners(pages, requests, "task_runs")
    seen = {}
    for row, _, rec in brute.records(pages, "task_runs", once=False):
        if row.load_id in ok:
            u = brute.to_timestamp(rec.get("updatedAt"))
            if u is not None:
                seen.setdefault(brute.to_text(rec["id"]), []).append((u, row.load_id))
    for r in _pd(tables, spec.table).itertuples(index=False):
        if r.updated_at is not None:
            seen.setdefault(r.id, []).append((pd.Timestamp(r.updated_at).to_pydatetime(), None))
    want = []
    for rid, ((load_id, _, _), rec) in win.items():
        kept = brute.to_timestamp(rec.get("updatedAt"))
        if kept is None or rid not in seen:
            continue
        newest = max(u for u, _ in seen[rid])
        if kept < newest:
            loads_at = [lid for u, lid in seen[rid] if u == newest and lid is not None]
            want.append((rid, kept, newest, load_id, max(loads_at) if loads_at else None))
    _check(spark_rows(loads.stale_overwrites(spark, tables)), norm_rows(want))
