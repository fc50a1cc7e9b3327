"""Revenue movements against one summary per month end."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from collections import defaultdict

import pytest

from acctpulse import jobs
from acctpulse.plans import staging
from acctpulse.sources.raw import read_raw
from tests.conftest import data_root


def month_ends(first: dt.datetime, last: dt.datetime):
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        yield dt.date(year, month, calendar.monthrange(year, month)[1])
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_movements_equal_a_replay_of_the_log(spark, folder):
    folder = os.path.join(data_root(), folder)
    log = read_raw(spark, folder, "raw_subscription_versions")
    known = {r.account_id for r in jobs.clean_accounts(spark, folder).collect()}
    versions = defaultdict(lambda: defaultdict(list))
    usable = log.where("subscription_id is not null").select(*staging.clean_subscription_columns(), "recorded_at").collect()
    for r in usable:
        if r.subscription_id not in ("", "NULL", "N/A"):
            versions[r.subscription_id][r.recorded_at].append(r)
    times = [r.recorded_at for r in log.collect()]
    want, before, ever = [], {}, set()
    for end in month_ends(min(times), max(times)):
        begins = dt.datetime.combine(end + dt.timedelta(1), dt.time())
        now = {}
        for by_time in versions.values():
            latest = max((t for t in by_time if t < begins), default=None)
            for r in by_time[latest] if latest else ():
                if r.status == "Active" and r.account_id in known and r.monthly_cost:
                    now[r.account_id] = max(now.get(r.account_id, 0), r.monthly_cost)
        both = now.keys() & before.keys()
        want.append((
            end, sum(v for a, v in now.items() if a not in ever), sum(v for a, v in now.items() if a in ever and a not in before),
            sum(max(now[a] - before[a], 0) for a in both), sum(max(before[a] - now[a], 0) for a in both),
            sum(v for a, v in before.items() if a not in now), sum(now.values()), len(now), len(before.keys() - now.keys()),
        ))
        before, ever = now, ever | now.keys()
    got = sorted(tuple(r) for r in jobs.recurring_revenue_movements(spark, folder).collect())
    assert got == want
    closing = 0
    for _, new, returned, up, down, lost, now, *_ in got:
        closing += new + returned + up - down - lost
        assert closing == now


def test_an_empty_log_has_no_months(spark):
    from acctpulse.plans import revenue

    folder = os.path.join(data_root(), "odd")
    log = read_raw(spark, folder, "raw_subscription_versions").limit(0)
    assert revenue.recurring_revenue_movements(jobs.clean_accounts(spark, folder), log).collect() == []


def test_accounts_are_dealt_over_tasks_before_their_periods_become_months(spark, monkeypatch):
    from acctpulse.plans import revenue

    monkeypatch.setattr(revenue, "MONTHS_PER_TASK", 12)
    accounts = spark.createDataFrame([(f"A{i}",) for i in range(20)], "account_id string")
    log = spark.createDataFrame(
        [(f"S{i}", f"A{i}", "Pro", None, "2024-01-01", "10", "Active", dt.datetime(2024, 1 + i % 2 * 11, 5)) for i in range(20)],
        "subscription_id string, account_id string, plan_type string, add_ons string, start_date string, monthly_cost string, status string, recorded_at timestamp",
    )
    paid = revenue.monthly_revenue(accounts, log, dt.date(2024, 12, 1), 10)
    per_task = paid.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(per_task) == 10 and sum(per_task) == 130 and max(per_task) < 100
    last = max(revenue.recurring_revenue_movements(accounts, log).collect())
    assert (last.closing_revenue, last.new_revenue, last.paying_accounts) == (200, 100, 20)
