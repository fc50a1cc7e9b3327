"""Record and health history on made-up version logs, and against one scorecard per month end."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from acctpulse import jobs
from acctpulse.operators import rollups, scoring
from acctpulse.plans import history, staging, summaries
from acctpulse.sources.raw import read_raw
from acctpulse.sources.schemas import raw_schema
from tests.conftest import data_root


def at(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)


def log(spark, rows):
    return spark.createDataFrame(rows, raw_schema("raw_account_versions"))


# Made-up versions: a changed spelling, a change and its return, a repeated time with two rows, unusable ids.
FIRST = [
    ("A1", "acme", "tech", "2024-01-01", "10", at(1)),
    (" A1 ", "ACME ", "tech", "2024-01-01", "10", at(2)),
    ("A1", "acme", "tech", "2024-01-01", "20", at(3)),
    ("A2", "bolt", None, None, "5", at(1)),
    ("A2", "bolt", None, None, "7", at(1)),
    ("N/A", "none", None, None, "5", at(1)),
]
LATER = [("A1", "acme", "tech", "2024-01-01", "10", at(4)), ("A3", "core", None, None, None, at(4))]
WANTED = {
    ("A1", 1, 3, "Acme", 10), ("A1", 3, 4, "Acme", 20), ("A1", 4, None, "Acme", 10),
    ("A2", 1, None, "Bolt", 7), ("A3", 4, None, "Core", None),
}


def found(periods) -> set:
    month = lambda c: F.month(c).alias(c)
    rows = periods.select("account_id", month("valid_from"), month("valid_to"), "account_name", "account_size").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_periods_of_a_log_read_in_one_or_two_runs(spark):
    folder = lambda: os.path.join(tempfile.mkdtemp(prefix="history-"), "periods")
    assert found(history.update_record_history(spark, folder(), log(spark, FIRST + LATER + FIRST))) == WANTED
    grown = folder()
    history.update_record_history(spark, grown, log(spark, FIRST))
    assert found(history.update_record_history(spark, grown, log(spark, LATER))) == WANTED
    assert found(history.update_record_history(spark, grown, log(spark, FIRST + LATER))) == WANTED
    assert found(history.update_record_history(spark, grown, log(spark, []))) == WANTED
    # The later runs had no news of A2, so none wrote it again.
    stored = spark.read.parquet(grown).groupBy("account_id").count().collect()
    assert {r.account_id: r["count"] for r in stored} == {"A1": 4, "A2": 1, "A3": 1}
    assert history.update_record_history(spark, folder(), log(spark, [])).count() == 0


def known_then(log, key: str, end) -> "DataFrame":
    """Rows with the latest recording time before ``end`` of their trimmed id."""
    rows = log.where(F.col("recorded_at") < F.lit(end)).withColumn("_id", F.trim(key))
    latest = rows.groupBy("_id").agg(F.max("recorded_at").alias("recorded_at"))
    return rows.join(latest, ["_id", "recorded_at"], "left_semi").drop("_id", "recorded_at")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_health_history_equals_one_scorecard_per_month_end(spark, folder):
    source = os.path.join(data_root(), folder)
    accounts, users, events = (read_raw(spark, source, n) for n in ("raw_account_versions", "raw_user_versions", "raw_events"))
    first, last = events.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    got = history.account_health_history(accounts, users, events).cache()
    ends, month = [], dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
    while (month.year, month.month) <= (last.year, last.month):
        month = (month + dt.timedelta(days=32)).replace(day=1)
        ends.append(month)
    assert {r[0] for r in got.select("month_end").distinct().collect()} == {(e - dt.timedelta(days=1)).date() for e in ends}
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        profile = summaries.account_profile_from_rollups(
            staging.clean_accounts(known_then(accounts, "account_id", end)),
            rollups.user_rollup(staging.clean_users(known_then(users, "user_id", end))),
            rollups.subscription_rollup(staging.clean_subscriptions(spark.createDataFrame([], raw_schema("raw_subscriptions")))),
            rollups.event_totals(rollups.dated_events(staging.clean_events(events.where(F.col("ingested_at") < F.lit(end))))),
        )
        want = profile.select("account_id", scoring.health_status(), "seat_utilization_pct", "basic_meeting_pct")
        mine = got.where(F.col("month_end") == F.lit((end - dt.timedelta(days=1)).date())).drop("month_end")
        assert sorted(map(tuple, mine.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_no_months_without_meetings(spark):
    users = spark.createDataFrame([], raw_schema("raw_user_versions"))
    events = spark.createDataFrame([], raw_schema("raw_events"))
    assert history.account_health_history(log(spark, FIRST), users, events).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_seats_of_each_meeting_equal_a_lookup(spark, folder):
    folder = os.path.join(data_root(), folder)
    periods = defaultdict(list)
    for r in history.update_record_history(spark, tempfile.mkdtemp(prefix="history-"), read_raw(spark, folder, "raw_account_versions")).collect():
        periods[r.account_id].append((r.valid_from, r.account_size))
    want = Counter()
    for r in jobs.clean_events(spark, folder).where("event_date is not null").collect():
        end = dt.datetime.combine(r.event_date + dt.timedelta(1), dt.time())
        since, seats = max((p for p in periods[r.account_id] if p[0] < end), key=lambda p: p[0], default=(None, None))
        want[r.event_id, r.account_id, r.user_id, r.event_date, r.participants_count, seats, since] += 1
    assert Counter(tuple(r) for r in jobs.seats_when_held(spark, folder).collect()) == want


def test_meetings_of_a_large_account_are_spread_by_day(spark):
    """No task gets an account's meetings: they are grouped and joined by account and day."""
    days = spark.range(1000).selectExpr(
        "'E' || id as event_id", "'A' || id % 2 as account_id", "'U' as user_id", "date_add(date'2024-01-01', cast(id % 100 as int)) as event_date", "1 as participants_count")
    plan = history.seats_when_held(log(spark, FIRST), days)._jdf.queryExecution().optimizedPlan().toString()
    (join,) = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "account_id" in join and "event_date" in join
