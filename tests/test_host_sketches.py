"""Hosts of two periods against exact sets."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from acctpulse import jobs
from acctpulse.plans import host_sketches
from tests.conftest import data_root

PERIODS = [
    ((dt.date(2024, 7, 1), dt.date(2024, 8, 31)), (dt.date(2024, 9, 1), dt.date(2024, 10, 31))),
    ((dt.date(2024, 7, 5), dt.date(2024, 9, 3)), (dt.date(2024, 8, 1), dt.date(2024, 8, 1))),
    ((dt.date(2020, 1, 1), dt.date(2020, 2, 1)), (dt.date(2024, 10, 1), dt.date(2024, 10, 9))),
]


def exact(events, earlier, later):
    sets = defaultdict(lambda: (set(), set()))
    for kind, day, host in events:
        for i, (first, last) in enumerate((earlier, later)):
            if first <= day <= last:
                sets[kind][i].add(host)
    return {kind: (len(a), len(b), len(b - a), len(a - b), len(a | b)) for kind, (a, b) in sets.items()}


def check(got, want):
    assert {r.event_type for r in got} == want.keys()
    for r in got:
        *counts, union = want[r.event_type]
        allowed = 0 if union < 1000 else 0.05 * union
        assert all(abs(a - b) <= allowed for a, b in zip(tuple(r)[1:], counts)), (r, counts)


def test_any_periods_are_answered_from_stored_sketches(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    rows = jobs.clean_events(spark, folder).where("event_date is not null and user_id is not null")
    events = [tuple(r) for r in rows.select("event_type", "event_date", "user_id").collect()]
    out = str(tmp_path / "sketches")
    for earlier, later in PERIODS:
        check(jobs.hosts_between_dates(spark, folder, earlier, later, out).collect(), exact(events, earlier, later))
        folder = "/no/such/delivery"  # the next answers need none


def test_many_hosts_stay_within_the_allowed_error(spark):
    events = spark.range(120_000).selectExpr(
        "'Meeting' as event_type", "date_add(date'2024-07-01', cast(id % 100 as int)) as event_date", "concat('U', id % 70001) as user_id")
    days = [dt.date(2024, 7, 1) + dt.timedelta(n) for n in (0, 59, 40, 99)]
    want = exact([tuple(r) for r in events.collect()], days[:2], days[2:])
    check(host_sketches.hosts_between_dates(host_sketches.daily_host_sketches(events), days[:2], days[2:]).collect(), want)


@pytest.mark.parametrize("host", ["", "N/A"])
def test_odd_host_ids_count(spark, host):
    events = spark.createDataFrame([(None, dt.date(2024, 7, 1), host)], "event_type string, event_date date, user_id string")
    got = host_sketches.hosts_between_dates(host_sketches.daily_host_sketches(events), *PERIODS[0]).collect()
    assert [tuple(r) for r in got] == [(None, 1, 0, 0, 1)]
