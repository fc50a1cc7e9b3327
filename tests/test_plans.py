"""Plan shape: no Python evaluation, no cartesian products, partial aggregation before shuffles."""

from __future__ import annotations

import os
import re

import pytest

from acctpulse import jobs
from acctpulse.plans import trends
from tests.conftest import data_root

LAZY_JOBS = [
    "clean_accounts", "clean_users", "clean_subscriptions", "clean_events", "account_event_usage",
    "account_user_summary", "account_subscription_features", "scorecard", "action_plan", "portfolio_risk",
    "portfolio_seat_utilization", "revenue_at_risk_by_industry", "health_by_plan", "unused_paid_addons",
    "top_expansion_accounts", "top_revenue_at_risk_accounts", "industry_benchmarks", "monthly_account_usage",
    "subscription_starts_by_month", "top_hosts_per_account", "late_event_arrivals", "undated_events",
    "approx_unique_hosts", "approx_duration_quantiles", "approx_utilization_quantiles", "sentinel_nulls",
    "cleaned_duplicate_rows", "padded_key_repairs", "ghost_user_list", "event_resend_audit",
    "account_duplicate_resolution", "orphan_references", "raw_column_profile", "staging_row_audit",
    "dedup_funnel", "normalize_dates", "bounded_integers", "bounded_decimals", "daily_usage",
    "health_status_transitions", "seat_rightsizing", "host_concentration", "addon_usage_trend",
    "user_activation_cohorts", "silent_paying_accounts", "role_usage", "host_retention",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_event_rollup_aggregates_before_each_shuffle(spark):
    plan = _plan(jobs.account_event_usage(spark, os.path.join(data_root(), "sf0.001")))
    lines = [ln.strip(" :+-") for ln in plan.splitlines()]
    exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange hashpartitioning")]
    assert exchanges
    for i in exchanges:
        # The operator feeding every hash exchange of the rollup is a partial aggregate.
        below = lines[i + 1]
        assert below.startswith("HashAggregate") or "WindowGroupLimit" in below or below.startswith("Project"), below


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.account_user_summary(spark, os.path.join(data_root(), "sf0.001")))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("raw_events" not in s and "raw_subscriptions" not in s for s in scans)
    assert len(scans) == 2


@pytest.mark.parametrize("name", ["staging_row_audit", "health_status_transitions", "portfolio_risk"])
def test_each_raw_table_is_read_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    read = re.findall(r"FileScan parquet .*?/(raw_\w+)\.parquet", plan)
    assert "raw_events" in read and len(read) == len(set(read)) == plan.count("FileScan parquet")


def test_event_counts_shuffle_twice(spark):
    # Once to collapse copies of a meeting, once per account.
    plan = _plan(jobs.event_counts(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2


def test_hosts_are_cut_to_the_busiest_before_the_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.top_hosts_per_account(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = [ln.strip(" :+-") for ln in plan.splitlines()]
    partial = next(i for i, ln in enumerate(lines) if ln.startswith("WindowGroupLimit") and "Partial" in ln)
    assert lines[partial - 1].startswith("Exchange hashpartitioning(account_id")


def _assert_meetings_added_up_first(df):
    # Otherwise all steps of the report can end up in the same tasks, by account.
    plan = _plan(df).splitlines()
    scan = next(i for i, ln in enumerate(plan) if "FileScan parquet" in ln and "raw_events" in ln)
    shuffled = max(i for i, ln in enumerate(plan[:scan]) if "Exchange hashpartitioning(" in ln)
    assert "event_id#" in plan[shuffled]
    assert not any("Join" in ln for ln in plan[shuffled:scan])


ADDED_UP_FIRST = ["monthly_account_usage", "host_concentration", "addon_usage_trend", "approx_duration_quantiles"]


@pytest.mark.parametrize("name", ADDED_UP_FIRST)
def test_meetings_are_added_up_before_accounts_are_looked_up(spark, name):
    _assert_meetings_added_up_first(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))


def test_level_changes_count_meetings_before_accounts_are_looked_up(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(trends, "stored", lambda df, name: counted.append(df) or df)
    jobs.usage_level_changes(spark, os.path.join(data_root(), "sf0.001"))
    _assert_meetings_added_up_first(counted[0])


def test_reports_read_the_stored_scorecard(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    jobs.build_account_scorecard(spark, source, str(tmp_path))
    for job in (jobs.portfolio_risk, jobs.industry_benchmarks, jobs.seat_rightsizing, jobs.severity_score):
        stored, fresh = job(spark, source, str(tmp_path)), job(spark, source)
        assert "raw_events" not in _plan(stored)
        assert sorted(map(str, stored.collect())) == sorted(map(str, fresh.collect()))
