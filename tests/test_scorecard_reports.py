"""Scorecard reports on made-up accounts, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from acctpulse.plans import reports

COLUMNS = """account_id string, industry string, plan_type string, monthly_cost decimal(18,6), licensed_seats int, active_users bigint,
    seat_utilization_pct decimal(18,2), feature_adoption_score decimal(18,2), has_premium_features boolean,
    account_health_status string, engagement_level string, recommended_action string, expansion_opportunity_score int,
    revenue_at_risk decimal(20,7), has_webinar_addon boolean, has_large_meeting_addon boolean, has_cloud_recording_addon boolean,
    webinar_count bigint, avg_participants_per_event decimal(18,2), recording_usage_pct decimal(18,2), last_event_date date"""


@pytest.fixture(scope="module")
def card(spark):
    yes, no = True, False
    rows = [
        ("A1", "Retail", "Pro", Decimal(100), 9, 3, Decimal("33.33"), Decimal(10), yes, "At Risk", "Low", "Train", 40, Decimal(50),
         yes, yes, yes, 0, Decimal("49.99"), Decimal("9.99"), dt.date(2024, 5, 1)),
        ("A2", "Retail", "Pro", Decimal(200), 10, 5, Decimal("50.00"), Decimal(25), no, "At Risk", "Low", "Train", 40, Decimal(0),
         yes, yes, yes, 1, Decimal(50), Decimal(10), dt.date(2024, 6, 1)),
        ("A3", "Retail", None, None, None, 0, None, None, yes, "At Risk", "High", "Train", 70, None,
         None, None, None, 0, Decimal(0), Decimal(0), None),
        ("A4", None, "Pro", Decimal("0.10"), 3, 0, Decimal(0), Decimal(0), None, "Critical", "Low", "Call", 0, Decimal(50),
         no, no, yes, 0, Decimal(0), Decimal(0), None),
        ("A5", None, "Pro", Decimal(200), 4, 4, Decimal(100), Decimal(0), no, "Critical", "Low", "Call", 40, Decimal("50.1"),
         no, no, no, 0, Decimal(0), Decimal(0), dt.date(2024, 5, 31)),
    ]
    return spark.createDataFrame(rows, COLUMNS).cache()


def rows_of(table):
    rows = [tuple(r) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_health_by_plan(card):
    # A mean of 33.33 and 50.00 is 41.665, which rounds away from zero.
    assert rows_of(reports.health_by_plan(card)) == {
        ("Pro", "At Risk", 2, Decimal("41.67")), (None, "At Risk", 1, None), ("Pro", "Critical", 2, Decimal(50)),
    }


def test_engagement_distribution(card):
    assert rows_of(reports.engagement_distribution(card)) == {("Low", "Train", 2), ("High", "Train", 1), ("Low", "Call", 2)}


def test_unused_paid_addons(card):
    # A2 meets each bar exactly; A4 has no meetings and owns one add-on.
    assert rows_of(reports.unused_paid_addons(card)) == {
        ("A1", "webinar", Decimal(100)), ("A1", "large_meeting", Decimal(100)), ("A1", "cloud_recording", Decimal(100)),
        ("A4", "cloud_recording", Decimal("0.10")),
    }


def test_top_expansion_accounts(card):
    # Equal scores go by cost, then by id; a score of 0 is never listed.
    ranked = lambda limit: [tuple(r)[:2] for r in reports.top_expansion_accounts(card, limit).orderBy("rank_no").collect()]
    assert ranked(50) == [(1, "A3"), (2, "A2"), (3, "A5"), (4, "A1")]
    assert ranked(2) == [(1, "A3"), (2, "A2")]


def test_top_revenue_at_risk_accounts(card):
    assert [tuple(r) for r in reports.top_revenue_at_risk_accounts(card, 100).orderBy("rank_no").collect()] == [
        (1, "A5", Decimal("50.1"), "Critical", "Call"), (2, "A1", Decimal(50), "At Risk", "Train"), (3, "A4", Decimal(50), "Critical", "Call"),
    ]


def test_industry_benchmarks(card):
    assert rows_of(reports.industry_benchmarks(card)) == {
        ("Retail", 3, Decimal("41.67"), Decimal("17.50"), 2), (None, 2, Decimal(50), Decimal(0), 0),
    }


def test_seat_rightsizing(card):
    # A1 releases 6 of 9 seats at 100; A4 keeps one seat and saves 0.0667; A5 uses all of its seats.
    assert rows_of(reports.seat_rightsizing(card)) == {
        ("A1", 9, 3, 3, 6, Decimal("66.67"), "Train"), ("A2", 10, 5, 5, 5, Decimal(100), "Train"), ("A4", 3, 0, 1, 2, Decimal("0.07"), "Call"),
    }


def test_silent_paying_accounts(spark, card):
    # The latest meeting was on 1 July: A5's 31 days of silence count, A2's 30 do not.
    events = spark.createDataFrame([(dt.date(2024, 7, 1),), (dt.date(2024, 5, 1),), (None,)], "event_date date")
    got = {(r.account_id, r.days_silent, str(r.as_of_date)) for r in reports.silent_paying_accounts(card, events).collect()}
    assert got == {("A1", 61, "2024-07-01"), ("A4", None, "2024-07-01"), ("A5", 31, "2024-07-01")}


def test_seat_utilization_across_accounts(spark):
    summary = spark.createDataFrame(
        [("A1", "Acme", 9, 3, 1, Decimal("33.33"), True), ("A2", "Bolt", 10, 5, 0, Decimal(50), False), ("A3", "Core", None, 2, 0, None, False)],
        "account_id string, account_name string, licensed_seats int, active_users bigint, ghost_users bigint, "
        "seat_utilization_pct decimal(18,2), is_underutilized_seats boolean")
    assert rows_of(reports.portfolio_seat_utilization(summary)) == {(Decimal("41.67"), 2, 1)}
    assert rows_of(reports.portfolio_seat_utilization(summary.limit(0))) == {(None, 0, 0)}
    assert rows_of(reports.underutilized_accounts(summary)) == {("A1", "Acme", 9, 3, 1, Decimal("33.33"), 6)}
