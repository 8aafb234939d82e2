"""Lineage graph jobs against plain-Python graph walks, on the stored tables and a made-up graph."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from runledger.entities import OPERATIONS
from runledger.operators.graph import strongly_connected
from runledger.plans import lineage as G
from tests.helpers import diff, norm_rows, same_multiset, spark_rows


def _ops_rows(root):
    df = pd.read_parquet(os.path.join(root, "stored_operations.parquet"))
    return df.astype(object).where(df.notna(), None).to_dict("records")


def _deps(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return []
    return [d for d in v if isinstance(d, str)] if isinstance(v, list) else []


class Graph:
    def __init__(self, rows):
        self.rows = rows
        self.nodes = {r["id"] for r in rows if r["id"] is not None}
        self.pairs = {(r["id"], d) for r in rows for d in _deps(r["dependencies"])}
        self.out = {n: set() for n in self.nodes}
        for s, d in self.pairs:
            if d in self.nodes and s in self.nodes:
                self.out[s].add(d)

    def reach(self, n):
        seen, stack = set(), list(self.out[n])
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(self.out[x])
        return seen

    def cyclic(self, n):
        """True when n lies on or reaches a cycle."""
        return any(x in self.reach(x) for x in self.reach(n) | {n} if x == n or x in self.reach(n))

    def depth_and_path(self, weight):
        memo = {}

        def go(n, stack):
            if n in memo:
                return memo[n]
            if n in stack:
                return None
            stack.add(n)
            subs = [go(m, stack) for m in self.out[n]]
            stack.discard(n)
            if any(s is None for s in subs):
                res = None
            else:
                res = (1 + max((s[0] for s in subs), default=-1), weight[n] + max((s[1] for s in subs), default=0.0))
            memo[n] = res
            return res

        out = {}
        for n in self.nodes:
            on_cycle = n in self.reach(n) or any(m in self.reach(m) for m in self.reach(n))
            out[n] = None if on_cycle else go(n, set())
        return out


# Made-up operations for the test: a chain, a two-node cycle with a tail, a self loop,
# an unknown dependency, JSON that is not an array, and a repeated id with differing rows.
MADE_UP = [
    ("a", '["b"]', 2.0, "t1", "SUCCESS"),
    ("b", '["c", 5, null]', 3.0, "t1", "FAILED"),
    ("c", "[]", None, "t1", "SUCCESS"),
    ("x", '["y"]', 1.0, "t2", "FAILED"),
    ("y", '["x", "c"]', 1.0, "t2", "SUCCESS"),
    ("z", '["x"]', 4.0, "t2", "SUCCESS"),
    ("s", '["s"]', 1.0, "t3", "FAILED"),
    ("u", '["nowhere"]', 7.0, None, "SUCCESS"),
    ("v", '{"a": 1}', 1.0, "t4", "SUCCESS"),
    ("v", '["a"]', 9.0, "t4", "SUCCESS"),
    ("w", None, None, "t4", "FAILED"),
]


@pytest.fixture(scope="module")
def made_up_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("made_up"))
    cols = {c: None for c in OPERATIONS.columns}
    rows = []
    for i, d, dur, t, st in MADE_UP:
        r = dict(cols, id=i, dependencies=d, operation_duration=dur, task_run_id=t, operation_status=st)
        r["loaded_at"] = dt.datetime(2026, 10, 1)
        rows.append(r)
    df = spark.createDataFrame([tuple(r[c] for c in OPERATIONS.columns) for r in rows], OPERATIONS.schema)
    df.write.parquet(os.path.join(root, "stored_operations.parquet"))
    return root


@pytest.fixture(params=["tables", "made_up"])
def root(request, tables, made_up_root):
    return tables if request.param == "tables" else made_up_root


def _rows(root):
    return _ops_rows(root)


def test_dependency_edges(spark, root):
    g = Graph(_rows(root))
    want = [(s, d, d in g.nodes) for s, d in g.pairs]
    got = spark_rows(G.dependency_edges(spark, root))
    assert same_multiset(got, norm_rows(want)), diff(got, norm_rows(want))


def test_depth_and_critical_path(spark, root):
    rows = _rows(root)
    g = Graph(rows)
    weight = {}
    for r in rows:
        if r["id"] is None:
            continue
        d = r["operation_duration"]
        weight[r["id"]] = max(weight.get(r["id"], 0.0) if r["id"] in weight else float("-inf"),
                              d if d is not None else float("-inf"))
    weight = {k: (0.0 if v == float("-inf") else v) for k, v in weight.items()}
    for n in g.nodes:
        weight.setdefault(n, 0.0)
    res = g.depth_and_path(weight)
    want_depth = [(n, None if res[n] is None else res[n][0]) for n in g.nodes]
    got = spark_rows(G.operation_depth(spark, root))
    assert same_multiset(got, norm_rows(want_depth)), diff(got, norm_rows(want_depth))
    members = {}
    for r in rows:
        if r["task_run_id"] is not None and r["id"] is not None:
            members.setdefault(r["task_run_id"], set()).add(r["id"])
    want_cp = []
    for t, ms in members.items():
        paths = [res[m] for m in ms]
        crit = None if any(p is None for p in paths) else max(p[1] for p in paths)
        want_cp.append((t, len(ms), crit))
    got = spark_rows(G.critical_path(spark, root))
    assert same_multiset(got, norm_rows(want_cp)), diff(got, norm_rows(want_cp))


def test_closure_and_blast_radius(spark, root):
    rows = _rows(root)
    g = Graph(rows)
    want = [(n, len(g.out[n]), len(g.reach(n) - {n})) for n in g.nodes]
    got = spark_rows(G.upstream_closure(spark, root))
    assert same_multiset(got, norm_rows(want)), diff(got, norm_rows(want))
    failed = {r["id"] for r in rows if r["operation_status"] == "FAILED" and r["id"] is not None}
    want_b = []
    for f in failed:
        direct = {s for s in g.nodes if f in g.out[s]}
        down = {s for s in g.nodes if s != f and f in g.reach(s)}
        want_b.append((f, len(direct), len(down)))
    got = spark_rows(G.failure_blast_radius(spark, root))
    assert same_multiset(got, norm_rows(want_b)), diff(got, norm_rows(want_b))


def test_dependency_cycles(spark, root):
    g = Graph(_rows(root))
    want = []
    for n in g.nodes:
        if n in g.reach(n):
            comp = {m for m in g.nodes if m in g.reach(n) and n in g.reach(m)} | {n}
            want.append((n, min(comp), len(comp)))
    got = spark_rows(G.dependency_cycles(spark, root))
    assert same_multiset(got, norm_rows(want)), diff(got, norm_rows(want))


def test_cycles_of_cycles(spark):
    """Rings of several sizes joined by one-way edges, with single nodes between them, each its own component."""
    rings = [["d", "e", "f"], ["a", "b"], ["k"], ["m", "n", "o", "p"]]
    edges = {(r[i], r[(i + 1) % len(r)]) for r in rings for i in range(len(r))}
    edges |= {("b", "d"), ("f", "q"), ("q", "m"), ("d", "n"), ("p", "k"), ("z", "a"), ("m", "o")}
    got = strongly_connected(spark.createDataFrame(sorted(edges), "src string, dst string"))
    assert same_multiset(spark_rows(got), [(n, min(r), len(r)) for r in rings for n in r])


def test_no_edges_no_cycles(spark):
    assert strongly_connected(spark.createDataFrame([], "src string, dst string")).count() == 0
