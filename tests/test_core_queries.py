"""Staging, rollup, summary and scorecard jobs agree with their DuckDB restatement."""

from __future__ import annotations

import os

import pytest

from acctpulse import jobs
from acctpulse.plans import staging_sql as ss
from acctpulse.plans import summaries_sql as su
from tests.conftest import data_root
from tests.sqlcheck import assert_same_rows

CASES = {
    "clean_accounts": (jobs.clean_accounts, ss.CLEAN_ACCOUNTS_SQL),
    "clean_users": (jobs.clean_users, ss.CLEAN_USERS_SQL),
    "clean_subscriptions": (jobs.clean_subscriptions, ss.CLEAN_SUBSCRIPTIONS_SQL),
    "clean_events": (jobs.clean_events, ss.CLEAN_EVENTS_SQL),
    "active_subscriptions": (jobs.active_subscriptions, ss.ACTIVE_SUBSCRIPTIONS_SQL),
    "user_rollup": (jobs.user_rollup, su.USER_ROLLUP_SQL),
    "subscription_rollup": (jobs.subscription_rollup, su.SUBSCRIPTION_ROLLUP_SQL),
    "event_counts": (jobs.event_counts, su.EVENT_COUNTS_SQL),
    "unique_hosts": (jobs.unique_hosts, su.UNIQUE_HOSTS_SQL),
    "usage_volume": (jobs.usage_volume, su.USAGE_VOLUME_SQL),
    "feature_usage_counts": (jobs.feature_usage_counts, su.FEATURE_USAGE_COUNTS_SQL),
    "feature_usage_pcts": (jobs.feature_usage_pcts, su.FEATURE_USAGE_PCTS_SQL),
    "activity_span": (jobs.activity_span, su.ACTIVITY_SPAN_SQL),
    "account_user_summary": (jobs.account_user_summary, su.ACCOUNT_USER_SUMMARY_SQL),
    "account_subscription_features": (jobs.account_subscription_features, su.ACCOUNT_SUBSCRIPTION_FEATURES_SQL),
    "account_event_usage": (jobs.account_event_usage, su.ACCOUNT_EVENT_USAGE_SQL),
    "seat_utilization": (jobs.seat_utilization, su.SEAT_UTILIZATION_SQL),
    "premium_accounts": (jobs.premium_accounts, su.PREMIUM_ACCOUNTS_SQL),
    "basic_usage_only": (jobs.basic_usage_only, su.BASIC_USAGE_ONLY_SQL),
    "engagement_level": (jobs.engagement_level, su.ENGAGEMENT_LEVEL_SQL),
}

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    source = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, source), source, sql)
