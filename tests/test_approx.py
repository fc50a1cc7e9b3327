"""Approximate jobs checked against exact brute-force answers."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from acctpulse import jobs
from acctpulse.operators.rollups import dated_events
from tests.conftest import data_root

FOLDERS = ("sf0.01", "odd")


def _within_rank(values, v, target) -> bool:
    """v is one of the values and its cumulative share is within 0.01 of target, or it is the exact rank value."""
    values = sorted(values)
    if v not in values:
        return False
    share = sum(1 for x in values if x <= v) / len(values)
    exact = values[max(0, min(len(values) - 1, int(-(-target * len(values) // 1)) - 1))]
    return abs(share - target) <= 0.01 or v == exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_unique_hosts(spark, folder):
    source = os.path.join(data_root(), folder)
    exact = {r.account_id: r.unique_hosts for r in jobs.unique_hosts(spark, source).collect()}
    approx = {r.account_id: r.approx_unique_hosts for r in jobs.approx_unique_hosts(spark, source).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        if n < 10:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_duration_quantiles(spark, folder):
    source = os.path.join(data_root(), folder)
    accounts = {r.account_id for r in jobs.clean_accounts(spark, source).select("account_id").collect()}
    values = defaultdict(list)
    events = dated_events(jobs.clean_events(spark, source)).where(F.col("duration_mins").isNotNull())
    for r in events.select("account_id", "duration_mins").collect():
        if r.account_id in accounts:
            values[r.account_id].append(float(r.duration_mins))
    got = jobs.approx_duration_quantiles(spark, source).collect()
    assert {r.account_id for r in got} == set(values)
    for r in got:
        vals = values[r.account_id]
        assert r.n == len(vals)
        assert _within_rank(vals, r.p50_duration_mins, 0.5), r
        assert _within_rank(vals, r.p90_duration_mins, 0.9), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_utilization_quantiles(spark, folder):
    source = os.path.join(data_root(), folder)
    utils = [
        r.seat_utilization_pct
        for r in jobs.account_user_summary(spark, source).select("seat_utilization_pct").collect()
        if r.seat_utilization_pct is not None
    ]
    row = jobs.approx_utilization_quantiles(spark, source).collect()[0]
    assert row.accounts_measured == len(utils)
    for name, target in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
        assert _within_rank(utils, row[name], target), (name, row[name])
