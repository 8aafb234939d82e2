"""Property tests of loads on made-up landing sets generated by hypothesis.

Properties: one load of many pages equals applying the loads one after another; reloading changes
nothing; the result does not depend on how the pages are partitioned.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runledger.entities import PIPELINE_RUNS
from runledger.plans import loads
from runledger.sources.tables import LANDED_PAGES_SCHEMA, LOAD_REQUESTS_SCHEMA

# Made-up field values for the tests, valid and invalid ones mixed.
TIMES = ["2026-10-01T10:00:00.123456Z", "2026-10-02T11:00:00+02:00", "2026-10-03T12:00:00.123456789Z", "", "n/a", None]
COUNTERS = [1, "7", 2.5, "x", True, None]

record = st.fixed_dictionaries(
    {"id": st.sampled_from(["a", "b", "c", "d", None])},
    optional={
        "runStatus": st.sampled_from(["RUNNING", "SUCCESS", "FAILED", None]),
        "updatedAt": st.sampled_from(TIMES),
        "pipelineVersionNumber": st.sampled_from(COUNTERS),
        "message": st.text(max_size=5),
    },
)
body = st.one_of(
    st.lists(record, max_size=4).map(lambda rs: json.dumps({"results": rs})),
    st.just('{"error":"made-up outage","error_code":"API_ERROR","pipeline_runs":[]}'),
    st.just('{"results":[{"id":"a","id":"b"}]}'),
    st.just("not json"),
)
landing = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), body), min_size=1, max_size=8)


def _frames(spark, files):
    base = dt.datetime(2026, 11, 1)
    pages = [(f"landing/entity=pipeline_runs/load_id={l}/page-{p:06d}-{i}.json", "pipeline_runs", l, p,
              base + dt.timedelta(minutes=i), b) for i, (l, p, b) in enumerate(files)]
    requests = [(l, "pipeline_runs", base + dt.timedelta(hours=l), 1, 3, 100) for l in (1, 2, 3)]
    stored = [("a", None, None, None, None, None, "QUEUED", None, None, None, None, None, None, None, None,
               dt.datetime(2026, 10, 1))]
    return (spark.createDataFrame(pages, LANDED_PAGES_SCHEMA), spark.createDataFrame(requests, LOAD_REQUESTS_SCHEMA),
            spark.createDataFrame(stored, PIPELINE_RUNS.schema))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=landing)
def test_loads_compose_reload_and_ignore_partitioning(spark, files):
    pages, requests, stored = _frames(spark, files)
    whole = loads.load_entity(spark, pages, requests, stored, PIPELINE_RUNS).table
    step = stored
    for load_id in (1, 2, 3):
        step = loads.load_entity(spark, pages.where(f"load_id = {load_id}"), requests, step, PIPELINE_RUNS).table
    assert _same(whole, step)
    again = loads.load_entity(spark, pages, requests, whole, PIPELINE_RUNS).table
    assert _same(whole, again)
    spread = loads.load_entity(spark, pages.repartition(5), requests, stored, PIPELINE_RUNS).table
    assert _same(whole, spread)
