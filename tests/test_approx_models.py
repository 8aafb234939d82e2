"""Approximate reports within their allowed error of exact SQL, and models on held-out rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from runledger.entities import PIPELINE_RUNS
from runledger.plans import approx as A
from runledger.plans import models as M
from runledger.sources import tables as T
from tests.helpers import duckdb_rows


def _by_key(rows, n_keys):
    return {tuple(r[:n_keys]): r[n_keys:] for r in rows}


def test_approx_distinct_flows(spark, tables):
    exact = _by_key(duckdb_rows(tables, "SELECT account_id, count(*), count(DISTINCT pipeline_id) "
                                        "FROM stored_task_runs GROUP BY 1"), 1)
    got = _by_key([tuple(r) for r in A.approx_distinct_flows(spark, tables).collect()], 1)
    assert got.keys() == exact.keys()
    for k, (rows, est) in got.items():
        n, d = exact[k]
        assert rows == n
        assert (d == 0 and est == 0) or abs(est - d) <= 0.05 * d


def test_approx_daily_distinct_tasks(spark, tables):
    exact = _by_key(duckdb_rows(tables, "SELECT CAST(created_at AS DATE), count(DISTINCT id), "
                                        "count(DISTINCT pipeline_id) FROM stored_task_runs GROUP BY 1"), 1)
    got = _by_key([tuple(r) for r in A.approx_daily_distinct_tasks(spark, tables).collect()], 1)
    assert got.keys() == exact.keys()
    for k, (t, p) in got.items():
        et, ep = exact[k]
        assert abs(t - et) <= 0.03 * et and abs(p - ep) <= 0.03 * ep


def _nearest_rank(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]


def test_approx_duration_percentiles(spark, tables):
    ops = pd.read_parquet(os.path.join(tables, "stored_operations.parquet"))
    ops = ops[ops.operation_duration.notna()]
    got = {r["operation_type"]: r for r in A.approx_duration_percentiles(spark, tables).collect()}
    groups = {}
    for t, d in zip(ops.operation_type, ops.operation_duration):
        groups.setdefault(t if isinstance(t, str) else None, []).append(d)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        r = got[k]
        assert r["operations"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = _nearest_rank(vals, q)
            assert abs(r[name] - exact) <= 0.05 * abs(exact)


def test_approx_top_failing_tasks(spark, tables):
    exact = dict(duckdb_rows(tables, "SELECT task_id, count(*) FROM stored_task_runs "
                                     "WHERE status = 'FAILED' AND task_id IS NOT NULL GROUP BY 1"))
    n = sum(exact.values())
    got = {r["task_id"]: r["failures_estimate"] for r in A.approx_top_failing_tasks(spark, tables).collect()}
    assert len(got) == min(20, len(exact))
    counts = sorted(exact.values(), reverse=True)
    kth = counts[min(20, len(counts)) - 1]
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.005 * n
        assert exact[t] >= kth - 0.01 * n
    for t, c in exact.items():
        if c > kth + 0.01 * n:
            assert t in got


def test_failure_model_beats_base_rate_on_held_out_rows(spark, data_dir):
    tasks = T.stored(spark, os.path.join(data_dir, "sf0.1"), "task_runs").where(F.col("status").isin("SUCCESS", "FAILED"))
    split = F.abs(F.xxhash64("id")) % 5 == 0
    train, test = tasks.where(~split), tasks.where(split)
    model = M.fit_failure_model(train)
    base = model.base
    scored = model.score(test).select(
        (F.col("status") == "FAILED").cast("double").alias("y"), "failure_probability").collect()
    eps = 1e-9
    def loss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    model_loss = sum(loss(r["failure_probability"], r["y"]) for r in scored) / len(scored)
    base_loss = sum(loss(base, r["y"]) for r in scored) / len(scored)
    assert model_loss < base_loss


def test_duration_anomalies_are_far_from_their_pipeline_median(spark, tables):
    rows = M.run_duration_anomalies(spark, tables).collect()
    assert rows
    for r in rows:
        assert abs(r["duration_seconds"] - r["typical_seconds"]) > M.ANOMALY_THRESHOLD * 1.4826 * r["deviation_seconds"] - 1e-6


def test_completion_forecast_covers_every_running_run(spark, tables):
    runs = pd.read_parquet(os.path.join(tables, "stored_pipeline_runs.parquet"))
    want = len(runs[(runs.run_status == "RUNNING") & runs.started_at.notna()])
    rows = M.completion_forecast(spark, tables).collect()
    assert len(rows) == want
    assert all(r["predicted_completed_at"] >= runs.updated_at.max() for r in rows)


def test_forecast_uses_earlier_runs_that_lasted_longer(spark):
    """Made-up runs: now is 12:00; pipeline p took 10, 20, 60 or 100 minutes before, and q took 300."""
    noon = dt.datetime(2026, 7, 1, 12)
    row = lambda i, pipeline, start, minutes: {
        "id": i, "pipeline_id": pipeline, "run_status": "SUCCESS" if minutes else "RUNNING", "started_at": start, "loaded_at": noon, "updated_at": noon,
        "completed_at": start + dt.timedelta(minutes=minutes) if minutes else None}
    ago = lambda minutes: noon - dt.timedelta(minutes=minutes)
    rows = [row(f"p{m}", "p", ago(900), m) for m in (10, 20, 60, 100)] + [row("q300", "q", ago(900), 300)]
    rows += [row("late", "p", ago(70), 0), row("later", "p", ago(200), 0), row("latest", "p", ago(400), 0), row("new", "unknown", ago(299), 0)]
    table = spark.createDataFrame([{**dict.fromkeys(PIPELINE_RUNS.columns), **r} for r in rows], PIPELINE_RUNS.schema)
    found = {r["id"]: (r["basis"], round(r["expected_seconds"] / 60)) for r in M.forecast_completion(table).collect()}
    assert found == {"late": ("pipeline", 100), "later": ("all_pipelines", 300), "latest": ("age", 800), "new": ("all_pipelines", 300)}


def test_tracebacks_of_one_error_share_a_kind(spark):
    """Made-up messages."""
    texts = ["exit code 3\nTraceback:\n  at a.run (x.py:1)\n  at b.run (y.py:2)", "exit code 14\nTraceback:\n  at c.run (z.py:9)",
             "Traceback:\n  File x, line 3\n    f()\nKeyError: 'a'", "Traceback:\n  File y, line 8\nKeyError: 'b'", "exit code 3"]
    kinds = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(M.error_template(F.col("t"))).collect()]
    assert kinds[0] == kinds[1] and kinds[2] == kinds[3] and len(set(kinds)) == 3


def test_error_clusters_cover_every_failure_text(spark, tables):
    rows = M.error_message_clusters(spark, tables).collect()
    tasks = pd.read_parquet(os.path.join(tables, "stored_task_runs.parquet"))
    ops = pd.read_parquet(os.path.join(tables, "stored_operations.parquet"))
    failed_t, failed_o = tasks[tasks.status == "FAILED"], ops[ops.operation_status == "FAILED"]
    texts = [t for t in list(failed_t.message) + list(failed_t.external_message) + list(failed_o.message)
             + list(failed_o.external_detail) if isinstance(t, str) and t.strip()]
    assert sum(r["occurrences"] for r in rows) == len(texts)
    assert len({r["template"] for r in rows}) == len(rows)
