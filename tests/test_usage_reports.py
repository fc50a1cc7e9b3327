"""Reports over meetings and subscriptions, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from acctpulse.plans import reports


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rows_of(table):
    rows = [tuple(r) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([("A1",), ("A2",), ("A3",)], "account_id string")


@pytest.fixture(scope="module")
def arrivals(spark):
    rows = [
        ("A1", "Meeting", "2024-07-01", Decimal(30), "2024-07-02 23:59:59"),  # one day later: on time
        ("A1", "Meeting", "2024-07-01", None, "2024-07-03 00:00:00"),  # two days
        ("A1", "Webinar", "2024-07-01", Decimal(5), "2024-07-08 23:59:59"),  # the last moment before the day closes
        ("A1", "Meeting", "2024-07-01", Decimal(9), "2024-07-09 00:00:00"),  # too late for the day
        ("A2", "Meeting", "2024-07-01", Decimal("1.5"), "2024-06-30 12:00:00"),  # before its own day
        ("A1", "Meeting", None, Decimal(7), "2024-09-01 00:00:00"),
        ("A9", None, "2024-07-02", None, "2024-07-20 00:00:00"),
        ("A9", None, "2024-07-03", None, "2024-07-03 00:00:00"),
    ]
    return spark.createDataFrame(rows, "account_id string, event_type string, day string, duration_mins decimal(18,6), at string").selectExpr(
        "account_id", "event_type", "date(day) as event_date", "duration_mins", "timestamp(at || '+00:00') as arrived_at")


def test_late_event_arrivals(known, arrivals):
    assert rows_of(reports.late_event_arrivals(known, arrivals)) == {("A1", 3, 8, 4)}


def test_daily_usage(arrivals):
    assert rows_of(reports.daily_usage(arrivals)) == {
        (day("2024-07-01"), "Meeting", 3, Decimal("31.5"), 2), (day("2024-07-01"), "Webinar", 1, Decimal(5), 1),
        (day("2024-07-03"), None, 1, None, 1),
    }


@pytest.fixture(scope="module")
def hosted(spark):
    rows = [
        ("A1", "U1", "2024-01-05", "Webinar", 80, True), ("A1", "U1", "2024-01-06", "Meeting", 19, False), ("A1", "U2", "2024-01-07", "Meeting", None, False),
        ("A1", "U2", "2024-02-01", "Meeting", 50, False), ("A1", "U3", "2024-02-02", "Meeting", 50, False), ("A1", "U2", "2024-04-01", "Meeting", None, None),
        ("A1", None, "2024-03-01", "Meeting", 2, False), ("A2", "U1", "2024-01-01", "Meeting", 2, False), ("A2", "U1", None, "Meeting", 2, False),
        ("A9", "U1", "2024-01-01", "Meeting", 2, False),
    ]
    return spark.createDataFrame(
        rows, "account_id string, user_id string, day string, event_type string, participants_count int, used_recording boolean"
    ).selectExpr("*", "date(day) as event_date").drop("day").cache()


def test_host_concentration(known, hosted):
    # U2 hosted 3 of the 6 meetings that have a host.
    assert rows_of(reports.host_concentration(known, hosted)) == {
        ("A1", 3, 6, "U2", 3, Decimal(50)), ("A2", 1, 1, "U1", 1, Decimal(100)),
    }


def test_equal_hosts_are_ranked_by_id(spark, known):
    events = spark.createDataFrame([("A1", u, day("2024-01-01")) for u in ("U3", "U2", "U4")], "account_id string, user_id string, event_date date")
    assert rows_of(reports.host_concentration(known, events)) == {("A1", 3, 3, "U2", 1, Decimal("33.33"))}


def test_host_retention(known, hosted):
    # Nobody hosted in March, so April follows no month with hosts.
    assert rows_of(reports.host_retention(known, hosted)) == {
        ("A1", day("2024-01-01"), 2, 0, 0, None), ("A1", day("2024-02-01"), 2, 2, 1, Decimal(50)),
        ("A1", day("2024-04-01"), 1, 0, 0, None), ("A2", day("2024-01-01"), 1, 0, 0, None),
    }


def test_addon_usage_trend(spark, known, hosted):
    active = spark.createDataFrame(
        [("A1", "Pro", None, None, True, False, False), ("A1", "Pro", None, None, False, True, False), ("A3", "Pro", None, None, True, True, True)],
        "account_id string, plan_type string, monthly_cost decimal(18,6), start_date date, "
        "has_webinar_addon boolean, has_large_meeting_addon boolean, has_cloud_recording_addon boolean")
    got = {(r.addon, r.month.month): tuple(r)[3:] for r in reports.addon_usage_trend(known, active, hosted).collect() if r.account_id == "A1"}
    assert got == {
        ("webinar", 1): (3, 1, Decimal("33.33"), Decimal("49.50"), False), ("large_meeting", 1): (3, 1, Decimal("33.33"), Decimal("49.50"), True),
        ("webinar", 2): (2, 0, Decimal(0), Decimal(50), True), ("large_meeting", 2): (2, 2, Decimal(100), Decimal(50), False),
        ("webinar", 3): (1, 0, Decimal(0), Decimal(2), True), ("large_meeting", 3): (1, 0, Decimal(0), Decimal(2), True),
        ("webinar", 4): (1, 0, Decimal(0), None, True), ("large_meeting", 4): (1, 0, Decimal(0), None, True),
    }


def test_user_activation_cohorts(spark, known, hosted):
    # U3 hosted for A1, not for A2; A9 is no known account.
    users = spark.createDataFrame(
        [("A1", "U1", day("2024-01-31"), False), ("A1", "U4", day("2024-01-01"), True), ("A2", "U3", day("2024-01-02"), False),
         ("A1", "U2", None, False), ("A9", "U1", day("2024-01-03"), False)],
        "account_id string, user_id string, created_at date, is_ghost_user boolean")
    assert rows_of(reports.user_activation_cohorts(known, users, hosted)) == {
        (day("2024-01-01"), 3, 2, 1, 1, Decimal("66.67"), Decimal("33.33")), (None, 1, 1, 0, 1, Decimal(100), Decimal(100)),
    }


def test_subscription_starts_by_month(spark):
    subscriptions = spark.createDataFrame(
        [("A1", "Pro", "Active", day("2024-01-31")), ("A1", "Pro", "Active", day("2024-01-01")), (None, "Pro", "Active", day("2024-01-15")),
         ("A2", None, None, day("2024-02-01")), ("A2", "Pro", "Active", None)],
        "account_id string, plan_type string, status string, start_date date")
    assert rows_of(reports.subscription_starts_by_month(subscriptions)) == {
        (day("2024-01-01"), "Pro", "Active", 3, 1), (day("2024-02-01"), None, None, 1, 1),
    }
