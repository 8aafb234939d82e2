"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from runledger.plans import approx, diagnosis, history, landing, lineage, loads, models, reports

QUERIES = [
    reports.account_usage, reports.branch_activity, reports.commit_reuse, reports.daily_run_counts,
    reports.failure_rates, reports.newest_run_each, reports.run_durations, reports.run_sessions,
    reports.sla_breaches, reports.version_regressions, reports.recent_runs, reports.update_where_query,
    reports.connection_failure_rates, reports.filter_task_status, reports.long_running_tasks,
    reports.retry_summary, reports.table_scan, reports.task_status_by_run, reports.delete_where_query,
    reports.operations_for_run, reports.rows_affected_daily, reports.slowest_operations,
    reports.hierarchy_mismatches, reports.operations_enriched, reports.orphan_operations,
    reports.orphan_task_runs, reports.run_rollup, reports.run_task_span, reports.freshness_report,
    reports.key_violations_query, reports.null_profile, reports.status_value_counts,
    reports.task_retry_outcomes, reports.account_freshness, reports.integration_usage,
    reports.pipeline_daily_sla, reports.connection_outages, landing.load_rejection_reasons,
    landing.page_status, landing.flatten_results, landing.missing_pages, landing.duplicate_page_files,
    landing.record_key_violations, landing.cast_failures, landing.unknown_record_keys,
    landing.inconsistent_duplicates, landing.extract_run_fields, landing.stage_task_runs_lenient,
    landing.latest_task_run_versions, landing.page_arrival_lag, landing.late_files, landing.export_pages,
    loads.load_report_query, loads.change_feed, loads.stale_overwrites,
    lineage.dependency_edges, lineage.critical_path,
    approx.approx_distinct_flows, approx.approx_daily_distinct_tasks, approx.approx_duration_percentiles,
    approx.approx_top_failing_tasks, models.task_failure_model, models.run_duration_anomalies,
    models.completion_forecast, models.error_message_clusters, landing.extract_fields,
    diagnosis.failed_run_diagnosis, diagnosis.peak_concurrency, history.changes_before_failure,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_is_jvm_side_without_nested_loops(spark, root, query):
    plan = _plan(query(spark, root))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_status_filter_reaches_the_scan(spark, root):
    plan = _plan(reports.filter_task_status(spark, root))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,SUCCESS)]" in plan


def test_reports_read_only_needed_columns(spark, root):
    plan = _plan(reports.retry_summary(spark, root))
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "message" not in schema and "integration_job" in schema


def test_metadata_reports_skip_bodies(spark, root):
    for query in (landing.page_arrival_lag, landing.late_files):
        for line in _plan(query(spark, root)).splitlines():
            if "ReadSchema" in line:
                assert "body" not in line


def test_bodies_are_parsed_once(spark, root):
    plan = _plan(landing.flatten_results(spark, root))
    assert plan.count("parseJson") == 1
