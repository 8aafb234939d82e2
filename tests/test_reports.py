"""Each stored-table report against its SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from runledger.plans import diagnosis
from runledger.plans import reports as R
from tests.helpers import diff, duckdb_rows, same_multiset, spark_rows

CASES = [
    (R.account_usage, R.ACCOUNT_USAGE_SQL),
    (R.branch_activity, R.BRANCH_ACTIVITY_SQL),
    (R.commit_reuse, R.COMMIT_REUSE_SQL),
    (R.daily_run_counts, R.DAILY_RUN_COUNTS_SQL),
    (R.failure_rates, R.FAILURE_RATES_SQL),
    (R.newest_run_each, R.NEWEST_RUN_EACH_SQL),
    (R.run_durations, R.RUN_DURATIONS_SQL),
    (R.run_sessions, R.RUN_SESSIONS_SQL),
    (R.sla_breaches, R.SLA_BREACHES_SQL),
    (R.version_regressions, R.VERSION_REGRESSIONS_SQL),
    (R.recent_runs, R.RECENT_RUNS_SQL),
    (R.update_where_query, R.UPDATE_WHERE_SQL),
    (R.connection_failure_rates, R.CONNECTION_FAILURE_RATES_SQL),
    (R.filter_task_status, R.FILTER_TASK_STATUS_SQL),
    (R.long_running_tasks, R.LONG_RUNNING_TASKS_SQL),
    (R.retry_summary, R.RETRY_SUMMARY_SQL),
    (R.table_scan, R.TABLE_SCAN_SQL),
    (R.task_status_by_run, R.TASK_STATUS_BY_RUN_SQL),
    (R.delete_where_query, R.DELETE_WHERE_SQL),
    (R.operations_for_run, R.OPERATIONS_FOR_RUN_SQL),
    (R.rows_affected_daily, R.ROWS_AFFECTED_DAILY_SQL),
    (R.slowest_operations, R.SLOWEST_OPERATIONS_SQL),
    (R.hierarchy_mismatches, R.HIERARCHY_MISMATCHES_SQL),
    (R.operations_enriched, R.OPERATIONS_ENRICHED_SQL),
    (R.orphan_operations, R.ORPHAN_OPERATIONS_SQL),
    (R.orphan_task_runs, R.ORPHAN_TASK_RUNS_SQL),
    (R.run_rollup, R.RUN_ROLLUP_SQL),
    (R.run_task_span, R.RUN_TASK_SPAN_SQL),
    (R.freshness_report, R.FRESHNESS_REPORT_SQL),
    (R.key_violations_query, R.KEY_VIOLATIONS_SQL),
    (R.null_profile, R.NULL_PROFILE_SQL),
    (R.status_value_counts, R.STATUS_VALUE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, tables, query, sql):
    got = spark_rows(query(spark, tables))
    want = duckdb_rows(tables, sql)
    assert same_multiset(got, want), diff(got, want)


EXTRA = [
    (diagnosis.peak_concurrency, diagnosis.PEAK_CONCURRENCY_SQL),
    (R.task_retry_outcomes, R.TASK_RETRY_OUTCOMES_SQL),
    (R.operation_retries, R.OPERATION_RETRIES_SQL),
    (R.account_freshness, R.ACCOUNT_FRESHNESS_SQL),
    (R.integration_usage, R.INTEGRATION_USAGE_SQL),
    (R.pipeline_daily_sla, R.PIPELINE_DAILY_SLA_SQL),
    (R.connection_outages, R.CONNECTION_OUTAGES_SQL),
]


@pytest.mark.parametrize("query,sql", EXTRA, ids=[q.__name__ for q, _ in EXTRA])
def test_extra_report_matches_sql(spark, tables, query, sql):
    got = spark_rows(query(spark, tables))
    want = duckdb_rows(tables, sql)
    assert same_multiset(got, want), diff(got, want)
