"""Reports, audits and rule tables agree with their DuckDB restatement."""

from __future__ import annotations

import os

import pytest

from acctpulse import jobs
from acctpulse.plans import audits_sql as au
from acctpulse.plans import reports_sql as rs
from tests.conftest import data_root
from tests.sqlcheck import assert_same_rows

CASES = {
    "portfolio_seat_utilization": (jobs.portfolio_seat_utilization, rs.PORTFOLIO_SEAT_UTILIZATION_SQL),
    "underutilized_accounts": (jobs.underutilized_accounts, rs.UNDERUTILIZED_ACCOUNTS_SQL),
    "monthly_account_usage": (jobs.monthly_account_usage, rs.MONTHLY_ACCOUNT_USAGE_SQL),
    "subscription_starts_by_month": (jobs.subscription_starts_by_month, rs.SUBSCRIPTION_STARTS_BY_MONTH_SQL),
    "top_hosts_per_account": (jobs.top_hosts_per_account, rs.TOP_HOSTS_PER_ACCOUNT_SQL),
    "late_event_arrivals": (jobs.late_event_arrivals, rs.LATE_EVENT_ARRIVALS_SQL),
    "undated_events": (jobs.undated_events, rs.UNDATED_EVENTS_SQL),
    "daily_usage": (jobs.daily_usage, rs.DAILY_USAGE_SQL),
    "host_concentration": (jobs.host_concentration, rs.HOST_CONCENTRATION_SQL),
    "user_activation_cohorts": (jobs.user_activation_cohorts, rs.USER_ACTIVATION_COHORTS_SQL),
    "role_usage": (jobs.role_usage, rs.ROLE_USAGE_SQL),
    "host_retention": (jobs.host_retention, rs.HOST_RETENTION_SQL),
    "addon_usage_trend": (jobs.addon_usage_trend, rs.ADDON_USAGE_TREND_SQL),
    "sentinel_nulls": (jobs.sentinel_nulls, au.SENTINEL_NULLS_SQL),
    "cleaned_duplicate_rows": (jobs.cleaned_duplicate_rows, au.CLEANED_DUPLICATE_ROWS_SQL),
    "padded_key_repairs": (jobs.padded_key_repairs, au.PADDED_KEY_REPAIRS_SQL),
    "ghost_user_list": (jobs.ghost_user_list, au.GHOST_USER_LIST_SQL),
    "event_resend_audit": (jobs.event_resend_audit, au.EVENT_RESEND_AUDIT_SQL),
    "account_duplicate_resolution": (jobs.account_duplicate_resolution, au.ACCOUNT_DUPLICATE_RESOLUTION_SQL),
    "quarantine_invalid_keys": (jobs.quarantine_invalid_keys, au.QUARANTINE_INVALID_KEYS_SQL),
    "orphan_references": (jobs.orphan_references, au.ORPHAN_REFERENCES_SQL),
    "raw_column_profile": (jobs.raw_column_profile, au.RAW_COLUMN_PROFILE_SQL),
    "staging_row_audit": (jobs.staging_row_audit, au.STAGING_ROW_AUDIT_SQL),
    "dedup_funnel": (jobs.dedup_funnel, au.DEDUP_FUNNEL_SQL),
    "clean_account_names": (jobs.clean_account_names, au.CLEAN_ACCOUNT_NAMES_SQL),
    "canonical_industry": (jobs.canonical_industry, au.CANONICAL_INDUSTRY_SQL),
    "canonical_role": (jobs.canonical_role, au.CANONICAL_ROLE_SQL),
    "canonical_plan": (jobs.canonical_plan, au.CANONICAL_PLAN_SQL),
    "canonical_status": (jobs.canonical_status, au.CANONICAL_STATUS_SQL),
    "canonical_event_type": (jobs.canonical_event_type, au.CANONICAL_EVENT_TYPE_SQL),
    "normalize_dates": (jobs.normalize_dates, au.NORMALIZE_DATES_SQL),
    "bounded_integers": (jobs.bounded_integers, au.BOUNDED_INTEGERS_SQL),
    "bounded_decimals": (jobs.bounded_decimals, au.BOUNDED_DECIMALS_SQL),
    "clean_emails": (jobs.clean_emails, au.CLEAN_EMAILS_SQL),
    "flag_ghost_users": (jobs.flag_ghost_users, au.FLAG_GHOST_USERS_SQL),
    "normalize_addons": (jobs.normalize_addons, au.NORMALIZE_ADDONS_SQL),
    "normalize_features": (jobs.normalize_features, au.NORMALIZE_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    source = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, source), source, sql)
