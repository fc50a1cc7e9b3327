"""Cutoff-based jobs agree with two separate rebuilds and keep the stored table whole."""

from __future__ import annotations

import os
import tempfile

import pytest

from acctpulse import jobs
from acctpulse.plans import late_arrivals, staging
from acctpulse.plans import scorecard as sc
from acctpulse.sources.raw import read_raw
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_health_status_transitions(spark, folder):
    src = os.path.join(data_root(), folder)
    cleaned = [jobs.clean_accounts(spark, src), jobs.clean_users(spark, src), jobs.clean_subscriptions(spark, src)]
    early = read_raw(spark, src, "raw_events").where("ingested_at < timestamp'2024-10-01 00:00:00+00:00'")
    status = lambda events: {
        r.account_id: (r.account_health_status, r.total_events) for r in sc.scorecard_from_clean(*cleaned, events).collect()
    }
    before, after = status(staging.clean_events(early)), status(jobs.clean_events(spark, src))
    want = {(a, before[a][0], after[a][0], before[a][1], after[a][1]) for a in after if before[a][0] != after[a][0]}
    got = [tuple(r) for r in jobs.health_status_transitions(spark, src).collect()]
    assert want and set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_monthly_late_arrival_rebuild(spark, folder):
    src = os.path.join(data_root(), folder)
    table = os.path.join(tempfile.mkdtemp(prefix="monthly-"), "usage")
    changes = late_arrivals.monthly_late_arrival_rebuild(spark, src, table_dir=table)
    stored = late_arrivals.stored_monthly_usage(spark, table)
    full = jobs.monthly_account_usage(spark, src)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    assert changes.where("events_after > events_before").count() > 0
    assert changes.where("events_after < events_before").count() == 0
