"""Lasting changes, staying users and combined features against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from acctpulse import jobs
from acctpulse.plans import trends
from tests.conftest import data_root

MONDAY = dt.date(2024, 7, 1)


def rounded(value: Fraction) -> Decimal:
    return (Decimal(value.numerator) / value.denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)


def held(spark, folder):
    """(account_id, event_date, features_used) of known accounts' dated meetings."""
    known = {r.account_id for r in jobs.clean_accounts(spark, folder).collect()}
    events = jobs.clean_events(spark, folder).select("account_id", "event_date", "features_used")
    return [r for r in events.collect() if r.account_id in known and r.event_date]


def best_splits(meetings):
    """The best-fitting change of every account, by trying every split with exact fractions."""
    dates = [d for _, d in meetings]
    first = min(dates) + dt.timedelta(-min(dates).weekday() % 7)
    weeks = ((max(dates) + dt.timedelta(1) - first).days) // 7
    counts = defaultdict(lambda: [0] * weeks)
    for account, day in meetings:
        week = (day - first).days // 7
        if 0 <= week < weeks:
            counts[account][week] += 1
    found = {}
    for account, by_week in counts.items() if weeks >= 8 else ():
        splits = []
        for a in range(4, weeks - 3):
            b, before, after = weeks - a, sum(by_week[:a]), sum(by_week[a:])
            score = Fraction((before * b - after * a) ** 2, a * b * (before + after))
            splits.append((score, -a, Fraction(before, a), Fraction(after, b)))
        score, a, before, after = max(splits)
        change = "Steady" if score < 15 else "Rose" if after >= 2 * before else "Fell" if 2 * after <= before else "Steady"
        found[account] = (change, first - a * dt.timedelta(7), rounded(before), rounded(after), float(score))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_level_changes_equal_all_splits(spark, folder):
    folder = os.path.join(data_root(), folder)
    want = best_splits([(r.account_id, r.event_date) for r in held(spark, folder)])
    got = {r.account_id: tuple(r)[1:] for r in jobs.usage_level_changes(spark, folder).collect()}
    assert got.keys() == want.keys()
    for account, row in want.items():
        assert got[account][:4] == row[:4] and got[account][4] == pytest.approx(row[4])


def meetings(spark, per_week: dict[str, list[int]]):
    rows = [(a, MONDAY + dt.timedelta(7 * w)) for a, counts in per_week.items() for w, n in enumerate(counts) for _ in range(n)]
    # One account marks the first and the last day of the weeks.
    rows += [("span", MONDAY), ("span", MONDAY + dt.timedelta(7 * max(map(len, per_week.values())) - 1))]
    events = spark.createDataFrame(rows, "account_id string, event_date date")
    return events.select("account_id").distinct(), events


def test_planted_changes_are_found_and_steady_accounts_are_not(spark):
    accounts, events = meetings(spark, {"up": [1] * 6 + [9] * 6, "down": [8] * 7 + [1] * 5, "same": [3] * 12, "tie": [1] * 4 + [0] * 4 + [1] * 4})
    got = {r.account_id: r for r in trends.usage_level_changes(accounts, events).collect()}
    assert (got["up"].change, got["up"].change_week) == ("Rose", MONDAY + dt.timedelta(42))
    assert (got["down"].change, got["down"].change_week) == ("Fell", MONDAY + dt.timedelta(49))
    assert got["same"].change == "Steady" and got["same"].score == 0
    assert got["tie"].change_week == MONDAY + dt.timedelta(28)


def test_fewer_than_eight_weeks_tell_nothing(spark):
    accounts, events = meetings(spark, {"a": [5] * 7})
    assert trends.usage_level_changes(accounts, events).collect() == []
    assert trends.usage_level_changes(accounts, events.limit(0)).collect() == []


def test_dormancy_curve_by_hand(spark):
    day = lambda n: None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [
        ("ends", 0, 200), ("quick", 0, 10), ("slow", 0, 95), ("late", 170, 190), ("late", 180, 195),
        ("twice", None, 40), ("twice", 5, 20), ("backwards", 50, 40), ("never", 3, None),
    ]
    users = spark.createDataFrame([(u, day(a), day(b)) for u, a, b in rows], "user_id string, created_at date, last_active_date date")
    got = [tuple(r) for r in trends.user_dormancy_curve(users).collect()]
    # Months: quick 0 and twice 1 and slow 3 went dormant; late 0 and ends 6 are still active.
    shares = [4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3 / 2]
    want = [(0, 5, 1, 1), (1, 3, 1, 0), (2, 2, 0, 0), (3, 2, 1, 0), (4, 1, 0, 0), (5, 1, 0, 0), (6, 1, 0, 1)]
    assert [r[:4] for r in got] == want
    assert [r[4] for r in got] == pytest.approx([*shares, *shares[-1:] * 3])
    assert trends.user_dormancy_curve(users.limit(0)).collect() == []


def test_feature_combinations_equal_counting_all_subsets(spark):
    folder = os.path.join(data_root(), "odd")
    paid = {
        r.account_id: [item for flag, item in trends.ADDON_ITEMS.items() if r[flag]]
        for r in jobs.account_subscription_features(spark, folder).collect()
    }
    counts, total = Counter(), 0
    for r in held(spark, folder):
        entries = [re.sub("[ _-]+", "_", x).strip("_") for x in re.split("[,;|]", r.features_used or "")]
        items = sorted({x for x in entries if x not in ("", "n/a", "null")} | set(paid[r.account_id]))
        total += 1
        counts.update(s for n in range(2, len(items) + 1) for s in combinations(items, n))
    want = {(",".join(s), len(s), n, rounded(Fraction(100 * n, total))) for s, n in counts.items() if 100 * n >= total}
    assert want and {tuple(r) for r in jobs.feature_combinations(spark, folder).collect()} == want


def test_equal_meetings_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(trends, "MEETINGS_PER_TASK", 5_000)
    counted = spark.createDataFrame([(["chat", "polling"], 25_000), ([], 3)], "items array<string>, n bigint").coalesce(1)
    rows = trends._one_row_each(counted, 25_003)
    assert {(tuple(r["items"]), r["count"]) for r in rows.groupBy("items").count().collect()} == {(("chat", "polling"), 25_000), ((), 3)}
    assert max(rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) <= 10_000
