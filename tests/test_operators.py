"""Sequence operators against plain-Python sorts, on made-up rows with one hot key."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from runledger.functions import json as J
from runledger.operators import sequence as S
from runledger.operators.joins import left_join_parent


@pytest.fixture
def split_partitions(spark):
    """Keep every shuffle partition, so a hot key really spans several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _rows(n_hot=3000, seed=7):
    # Made-up rows for the test: a hot key with many rows, a few small keys, ties and a NULL key.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(n_hot):
        rows.append(("hot", f"r{i:05d}", base + dt.timedelta(seconds=rnd.randint(0, 30 * 86400)), rnd.randint(0, 500)))
    for k in range(5):
        for i in range(rnd.randint(1, 30)):
            rows.append((f"k{k}", f"s{k}-{i:03d}", base + dt.timedelta(seconds=rnd.randint(0, 10 * 86400)),
                         rnd.randint(0, 50)))
    rows.append((None, "n1", base, 3))
    rows.append((None, "n2", base, 3))
    return rows


SCHEMA = "key string, id string, ts timestamp_ntz, v int"


def test_rank_within(spark, split_partitions):
    rows = _rows()
    got = S.rank_within(spark.createDataFrame(rows, SCHEMA), "key", "v").collect()
    by_key = {}
    for k, _, _, v in rows:
        by_key.setdefault(k, []).append(v)
    seen = {}
    for r in got:
        assert r["key_rows"] == len(by_key[r["key"]])
        seen.setdefault(r["key"], []).append((r["rank"], r["v"]))
    for k, ranked in seen.items():
        ranked.sort()
        assert [rk for rk, _ in ranked] == list(range(1, len(ranked) + 1))
        assert [v for _, v in ranked] == sorted(by_key[k])


def test_with_previous(spark, split_partitions):
    rows = [r for r in _rows() if r[0] is not None]
    got = S.with_previous(spark.createDataFrame(rows, SCHEMA), "key", "ts", "id", ["id", "v"]).collect()
    order = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        order.setdefault(r[0], []).append(r)
    want = {}
    for k, rs in order.items():
        for prev, cur in zip([None] + rs[:-1], rs):
            want[cur[1]] = (prev[1], prev[3]) if prev else (None, None)
    assert {r["id"]: (r["previous_id"], r["previous_v"]) for r in got} == want


def test_sessions(spark, split_partitions):
    rows = [r for r in _rows() if r[0] is not None]
    got = S.sessions(spark.createDataFrame(rows, SCHEMA), "key", "ts", 3600).collect()
    want = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r[2])
    for k, ts in by_key.items():
        ts.sort()
        start, prev, n, no = ts[0], ts[0], 0, 1
        for t in ts:
            if (t - prev).total_seconds() > 3600:
                want.append((k, no, start, prev, n))
                no, start, n = no + 1, t, 0
            prev, n = t, n + 1
        want.append((k, no, start, prev, n))
    assert sorted((r["key"], r["session_no"], r["session_start"], r["session_end"], r["rows"]) for r in got) == sorted(want)


def test_suffix_min_and_dense_index(spark, split_partitions):
    rows = [("e", i, (i * 7919) % 1000) for i in range(2000)] + [("f", i, i) for i in range(10)]
    df = spark.createDataFrame(rows, "key string, n long, v long")
    got = {(r["key"], r["n"]): r["after_v"] for r in S.suffix_min(df, "key", "n", "v", chunk=64).collect()}
    for k, n, _ in rows:
        later = [v for k2, n2, v in rows if k2 == k and n2 > n]
        assert got[(k, n)] == (min(later) if later else None)
    idx = S.dense_index(df, [F.col("key"), F.col("n")]).collect()
    assert sorted((r["row_index"], r["key"], r["n"]) for r in idx) == [
        (i, k, n) for i, (k, n) in enumerate(sorted((k, n) for k, n, _ in rows))]


def test_nearest_rank_percentile_definition():
    vals = [5, 1, 3, 3, 9]
    assert sorted(vals)[math.ceil(0.95 * len(vals)) - 1] == 9


def test_running_count(spark, split_partitions):
    rows = [r for r in _rows() if r[0] is not None]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("hit", F.col("v") % 3 == 0)
    got = {r["id"]: r["running"] for r in S.running_count(df, "key", "ts", "id", "hit").collect()}
    want = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        by_key[r[0]] = by_key.get(r[0], 0) + (1 if r[3] % 3 == 0 else 0)
        want[r[1]] = by_key[r[0]]
    assert got == want


def test_equal_json_values_have_equal_text(spark):
    groups = [
        ["100", "1e2", "100.0", " 1.0E2"], ["-1.5e1", "-15"], ["1e-5", "0.00001"], ["0", "0.0", "-0e0"],
        ['{"a": [1e3, "1.0E2 \\" 5.0"], "b": null}', '{"b":null,"a":[1000,"1.0E2 \\" 5.0"]}'],
        ['"1e2"'], ["12345678901234567890"], ["12345678901234567891"], ["1e300"], ["null"], ['""'], ["[]"],
    ]
    rows = [(i, text) for i, texts in enumerate(groups) for text in texts]
    got = spark.createDataFrame(rows, "i int, text string").select("i", J.to_json_text(F.col("text")).alias("t")).distinct().collect()
    assert len(got) == len(groups) == len({r.t for r in got})


def test_rows_without_a_parent_key_are_spread(spark, split_partitions):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 7).cast("string").alias("parent"))
        parents = spark.createDataFrame([("0", "a"), ("1", "b"), ("1", "c"), (None, "none")], "parent string, name string")
        got = left_join_parent(rows, parents, "parent")
        want = rows.join(parents, "parent", "left").select(got.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        sizes = got.where("parent is null").groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) > 4 and max(r["count"] for r in sizes) < 1500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
