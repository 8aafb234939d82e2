"""Versions, causes, erasure, extraction and summaries against plain-Python readings of the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from runledger.entities import ENTITIES, TASK_RUNS
from runledger.plans import diagnosis, erasure, history, landing, loads, summary
from runledger.sources import api
from runledger.sources import tables as T
from tests import brute
from tests.helpers import diff, duckdb_rows, norm_rows, same_multiset, spark_rows

JSON_COLUMNS = {f.column for f in TASK_RUNS.fields if f.kind == "json"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def settled(request, spark, data_dir, tmp_path_factory) -> str:
    """The tables without ids whose newest rows tie, so that every rule has one answer."""
    source, root = os.path.join(data_dir, request.param), str(tmp_path_factory.mktemp("settled"))
    for name in ("landed_pages", "load_requests"):
        spark.read.parquet(T.table_path(source, name)).write.parquet(T.table_path(root, name))
    for name, spec in ENTITIES.items():
        table = T.stored(spark, source, name)
        tied = table.groupBy("id", "loaded_at").count().where("count > 1").select("id").distinct()
        table.join(tied, "id", "left_anti").select(*spec.columns).write.parquet(T.table_path(root, spec.table))
    return root


def _pd(root, name):
    table = pd.read_parquet(T.table_path(root, name))
    return table.astype(object).where(table.notna(), None)


def _check(got, want):
    assert same_multiset(got, want), diff(got, want)


def test_task_run_history(spark, settled):
    pages, requests = _pd(settled, "landed_pages"), _pd(settled, "load_requests")
    versions = defaultdict(list)
    for row in sorted(brute.stored_rows(_pd(settled, "stored_task_runs"), TASK_RUNS), key=lambda r: r[-1]):
        versions[row[0]].append(row)
    accepted, stamp, last = brute.accepted_loads(pages, requests, "task_runs"), dict(zip(requests.load_id, requests.requested_at)), {}
    for row, pos, rec in brute.records(pages, "task_runs", once=False):
        if row.load_id in accepted:
            key, typed = (brute.to_text(rec["id"]), row.load_id), brute.typed(rec, TASK_RUNS)
            if key not in last or (row.page, pos) > last[key][0]:
                last[key] = ((row.page, pos), typed)
    for (run, load), (_, typed) in sorted(last.items(), key=lambda kv: kv[0][1]):
        versions[run].append((*typed, pd.Timestamp(stamp[load]).to_pydatetime()))
    want, same = [], lambda row: [None if v == "null" and c in JSON_COLUMNS else v for c, v in zip(TASK_RUNS.columns[:-1], row)]
    for rows in versions.values():
        kept = [r for i, r in enumerate(rows) if i == 0 or same(r) != same(rows[i - 1])]
        want += [(*r, after[-1] if after else None) for r, after in zip(kept, [*kept[1:], None])]
    _check(spark_rows(history.task_run_history(spark, settled), JSON_COLUMNS), norm_rows(want, JSON_COLUMNS, [*TASK_RUNS.columns, "valid_to"]))


def test_changes_before_failure(spark, settled):
    newest = lambda name: {r["id"]: r for r in sorted(_pd(settled, name).to_dict("records"), key=lambda r: r["loaded_at"])}
    runs, tasks = newest("stored_pipeline_runs"), defaultdict(list)
    for t in newest("stored_task_runs").values():
        if t["status"] in ("SUCCESS", "FAILED") and t["task_id"] is not None and t["started_at"] is not None:
            tasks[t["task_id"]].append(t)

    def items(t):
        run = runs.get(t["pipeline_run_id"], {})
        out = {"connection_id": t["connection_id"], **{c: run.get(c) for c in ("env_name", "branch", "commit", "pipeline_version_number")}}
        for column in ("task_parameters", "run_parameters"):
            value = brute.parse(t[column]) if t[column] else None
            out |= {f"{column}.{k}": v for k, v in value.items()} if isinstance(value, dict) else {}
        return out

    want = []
    for of in tasks.values():
        of.sort(key=lambda t: (t["started_at"], t["id"]))
        for before, t in zip(of, of[1:]):
            if (before["status"], t["status"]) == ("SUCCESS", "FAILED"):
                old, new = items(before), items(t)
                for key in old | new:
                    a, b = old.get(key), new.get(key)
                    if (a is None) != (b is None) or (a is not None and brute.canonical(a) != brute.canonical(b)):
                        want.append((t["id"], key, before["id"], brute.to_text(a), brute.to_text(b)))
    _check(spark_rows(history.changes_before_failure(spark, settled)), norm_rows(want))


def test_failed_run_diagnosis(spark, settled):
    _check(spark_rows(diagnosis.failed_run_diagnosis(spark, settled)), duckdb_rows(settled, diagnosis.FAILED_RUN_DIAGNOSIS_SQL, without=["operation_attempts"]))


def test_missed_runs_finds_gaps_in_steady_rhythms_only(spark):
    """Made-up runs: hourly with two hours missing, irregular, and one that stopped before the others."""
    start = dt.datetime(2026, 7, 1)
    hours = {"steady": [h for h in range(40) if h not in (10, 11)], "irregular": [0, 1, 5, 6, 20, 22, 39], "stopped": range(0, 36, 2), "new": [1, 2]}
    rows = [(p, f"{p}{h}", start + dt.timedelta(hours=h, seconds=h % 3 * 60)) for p, at in hours.items() for h in at]
    found = history.missed_starts(spark.createDataFrame(rows, "pipeline_id string, id string, at timestamp_ntz")).collect()
    due = sorted((r["pipeline_id"], round((r["due_at"] - start).total_seconds() / 3600)) for r in found)
    assert due == [("steady", 10), ("steady", 11), ("stopped", 36), ("stopped", 38)]


def test_extract_fields(spark, tables):
    want = []
    for _, _, rec in brute.records(pd.read_parquet(T.table_path(tables, "landed_pages")), "task_runs"):
        if isinstance(rec, dict):
            nested = rec.get("taskParameters") if isinstance(rec.get("taskParameters"), dict) else {}
            value = lambda of, key, kind: brute.convert(of.get(key, brute.MISSING), kind)[0]
            want.append((value(rec, "id", "string"), value(nested, "target", "string"), value(rec, "status", "string"),
                         value(rec, "numberOfAttempts", "counter"), value(nested, "threads", "counter"), value(rec, "startedAt", "timestamp")))
    _check(spark_rows(landing.extract_fields(spark, tables)), norm_rows(want))


def test_erased_account_does_not_come_back(spark, tables, tmp_path):
    stored = {name: T.stored(spark, tables, name) for name in ENTITIES}
    account = erasure.largest_account(stored["pipeline_runs"])
    pages = T.landed_pages(spark, tables)
    counts = {r["table_name"]: (r["removed"], r["kept"]) for r in erasure.erase(spark, pages, stored, account, str(tmp_path)).collect()}
    after = {r["file_path"]: r["body"] for r in T.landed_pages(spark, str(tmp_path)).collect()}
    changed = 0
    for row in pages.collect():
        doc, parsed, _, results = brute.file_state(row["body"])
        if parsed:
            left = [r for r in results or [] if not (isinstance(r, dict) and r.get("accountId") == account)]
            hit = len(left) < len(results or [])
            want = brute.canonical(doc | {"results": left}) if hit else row["body"]
            assert (brute.canonical(brute.parse(after[row["file_path"]])) if hit else after[row["file_path"]]) == want
        else:
            hit = account in row["body"]
            assert after.get(row["file_path"]) == (None if hit else row["body"])
        changed += hit
    assert counts["landed_pages"] == (changed, pages.count() - changed)
    for name, spec in ENTITIES.items():
        theirs = stored[name].where(F.col("account_id") == account).count()
        assert counts[spec.table] == (theirs, stored[name].count() - theirs)
        table = loads.load_entity(spark, T.landed_pages(spark, str(tmp_path)), T.load_requests(spark, tables), T.stored(spark, str(tmp_path), name), spec).table
        assert table.where(F.col("account_id") == account).count() == 0


def test_summary_follows_changed_runs(spark, settled):
    before = {name: T.stored(spark, settled, name) for name in ENTITIES}
    done = loads.refresh_all(spark, T.landed_pages(spark, settled), T.load_requests(spark, settled), before)
    after = {name: load.table for name, load in done.loads.items()}
    whole = spark_rows(summary.run_summary(after))
    _check(spark_rows(summary.updated_summary(summary.run_summary(before), before, after)), whole)
    _check(spark_rows(summary.refresh_run_summary(spark, settled)), whole)
    tasks = Counter(r["pipeline_run_id"] for r in after["task_runs"].select("pipeline_run_id").collect())
    assert {r[0]: r[3] for r in whole} == {r["id"]: tasks[r["id"]] for r in after["pipeline_runs"].select("id").collect()}


def test_moved_task_run_counts_under_its_new_run_only(spark):
    """Made-up rows: task t moves from run a to run b."""
    old, new = dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 2)
    table = lambda name, rows: spark.createDataFrame([{**dict.fromkeys(ENTITIES[name].columns), **r} for r in rows], ENTITIES[name].schema)
    runs, operations = table("pipeline_runs", [{"id": i, "loaded_at": old} for i in "ab"]), table("operations", [])
    sides = [{"pipeline_runs": runs, "operations": operations, "task_runs": table("task_runs", [{"id": "t", "pipeline_run_id": run, "loaded_at": at}])}
             for run, at in (("a", old), ("b", new))]
    updated = summary.updated_summary(summary.run_summary(sides[0]), *sides)
    assert {r["id"]: r["tasks"] for r in updated.collect()} == {"a": 0, "b": 1}


def test_api_source_fetches_chosen_pages(spark):
    pages = api.fetch_entity(spark, "task_runs", page=3, per_page=20, last_page=27, load_id=9)
    rows = pages.collect()
    assert sorted(r["page"] for r in rows) == list(range(3, 28)) and pages.rdd.getNumPartitions() == 3
    assert all(r["load_id"] == 9 and json.loads(r["body"])["task_runs"] == [] for r in rows)
