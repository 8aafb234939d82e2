"""Run times and version comparisons against SQL over the same tables, and on small made-up spans."""

from __future__ import annotations

import datetime as dt

import pytest

from runledger.entities import ENTITIES
from runledger.plans import timing
from runledger.sources import tables as T
from tests.helpers import diff, duckdb_rows, same_multiset, spark_rows


@pytest.fixture(scope="module")
def settled(spark, tables, tmp_path_factory) -> str:
    """The stored tables without ids whose newest rows tie, so that every rule has one answer."""
    root = str(tmp_path_factory.mktemp("settled"))
    for name, spec in ENTITIES.items():
        table = T.stored(spark, tables, name)
        tied = table.groupBy("id", "loaded_at").count().where("count > 1").select("id").distinct()
        table.join(tied, "id", "left_anti").select(*spec.columns).write.parquet(T.table_path(root, spec.table))
    return root


@pytest.mark.parametrize(("query", "sql"), [(timing.run_time_breakdown, timing.RUN_TIME_BREAKDOWN_SQL), (timing.version_impact, timing.VERSION_IMPACT_SQL)])
def test_timing_matches_sql(spark, settled, query, sql):
    got = spark_rows(query(spark, settled))
    want = duckdb_rows(settled, sql, without=["operation_attempts", "landed_pages", "load_requests"])
    assert got and same_multiset(got, want), diff(got, want)


def test_covered_time_counts_overlaps_once(spark):
    """Made-up spans: overlapping, nested, touching, equal, and apart by more than an hour."""
    at = lambda seconds: dt.datetime(1969, 12, 31, 23) + dt.timedelta(seconds=seconds)
    spans = {"a": [(0, 10), (5, 20), (6, 7), (20, 30), (9000, 9001)], "b": [(1, 2), (1, 2)]}
    rows = [(k, at(x), at(y)) for k, of in spans.items() for x, y in of]
    found = timing.covered_time(spark.createDataFrame(rows, "k string, x timestamp_ntz, y timestamp_ntz"), "k", "x", "y")
    assert {r["k"]: (int(r["busy"]), int(r["work"])) for r in found.collect()} == {"a": (31_000_000, 37_000_000), "b": (1_000_000, 2_000_000)}
