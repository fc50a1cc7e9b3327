"""Laws the scorecard and the account reports must keep on any delivery."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from acctpulse import jobs
from tests.conftest import data_root

FOLDERS = ("sf0.01", "odd")

ACTIONS = {"Re-engage - No Usage", "Consolidate Seats", "Feature Training", "Upgrade to Pro",
           "Upgrade to Enterprise", "Monitor"}


def _violations(df, condition: str) -> int:
    return df.where(f"NOT coalesce({condition}, false)").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_scorecard_laws(spark, folder):
    src = os.path.join(data_root(), folder)
    card = jobs.scorecard(spark, src).cache()
    accounts = jobs.clean_accounts(spark, src)
    assert card.count() == card.select("account_id").distinct().count() == accounts.count()
    assert _violations(card, "active_users + ghost_users = total_users") == 0
    assert _violations(card, "underutilization_severity_score BETWEEN 0 AND 80") == 0
    # Only premium accounts get an adoption score.
    assert _violations(card, "feature_adoption_score BETWEEN 0 AND 100 OR feature_adoption_score IS NULL") == 0
    assert _violations(card, "has_premium_features = (feature_adoption_score IS NOT NULL)") == 0
    # Risk is a share of the monthly cost; an at-risk account with no known cost has NULL risk.
    assert _violations(card, "revenue_at_risk BETWEEN 0 AND monthly_cost OR revenue_at_risk = 0 "
                             "OR (revenue_at_risk IS NULL AND monthly_cost IS NULL)") == 0
    assert card.where("expansion_opportunity_score < 0").count() == 0
    actions = {r[0] for r in card.select("recommended_action").distinct().collect()}
    assert actions <= ACTIONS
    card.unpersist()


def test_every_engagement_and_health_label_occurs(spark):
    card = jobs.scorecard(spark, os.path.join(data_root(), "sf0.01"))
    levels = {r[0] for r in card.select("engagement_level").distinct().collect()}
    health = {r[0] for r in card.select("account_health_status").distinct().collect()}
    assert levels == {"Inactive", "Low", "Medium", "High"}
    assert health == {"Critical", "At Risk", "Healthy", "Moderate"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_reports_cover_the_same_rows(spark, folder):
    src = os.path.join(data_root(), folder)
    accounts = jobs.clean_accounts(spark, src)
    known = jobs.clean_users(spark, src).join(accounts.select("account_id"), "account_id", "left_semi")
    users, in_roles = known.count(), known.select("account_id", "user_id", "role").distinct().count()
    cohorts = jobs.user_activation_cohorts(spark, src)
    roles = jobs.role_usage(spark, src)
    assert cohorts.agg(F.sum("users")).first()[0] == users
    assert roles.agg(F.sum("users")).first()[0] == in_roles  # a user on several rows of a role counts once
    assert _violations(cohorts, "active_users + ghost_users = users AND hosting_users <= users") == 0
    assert _violations(roles, "hosting_users <= users AND hosted_events >= hosting_users") == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_host_retention_bounds(spark, folder):
    retention = jobs.host_retention(spark, os.path.join(data_root(), folder))
    assert _violations(retention, "retained_hosts <= hosts AND retained_hosts <= prev_month_hosts") == 0
    assert retention.count() == retention.select("account_id", "month").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_silent_paying_accounts_are_paying_and_quiet(spark, folder):
    silent = jobs.silent_paying_accounts(spark, os.path.join(data_root(), folder))
    assert _violations(silent, "monthly_cost > 0") == 0
    assert _violations(silent, "days_silent IS NULL AND last_event_date IS NULL OR days_silent > 30") == 0
