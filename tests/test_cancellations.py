"""Usage before cancelling against a replay of the logs, account by account."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from acctpulse import jobs
from acctpulse.plans import staging
from acctpulse.sources.raw import read_raw
from tests.conftest import data_root

SOON = dt.timedelta(30)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rows_equal_a_replay(spark, folder):
    folder = os.path.join(data_root(), folder)
    log = read_raw(spark, folder, "raw_subscription_versions")
    log_ends = max(r.recorded_at for r in log.collect())
    versions = defaultdict(lambda: defaultdict(set))
    for r in log.where("subscription_id is not null").select(*staging.clean_subscription_columns(), "recorded_at").collect():
        if r.subscription_id not in ("", "NULL", "N/A"):
            versions[r.subscription_id][r.recorded_at] |= {r.account_id} if r.status == "Active" else set()
    of_account = defaultdict(list)
    for by_time in versions.values():
        for account in set().union(*by_time.values()):
            of_account[account].append(by_time)

    def subscribed(account, at):
        return any(account in v[max((t for t in v if t < at), default=None)] for v in of_account[account] if min(v) < at)

    meetings = defaultdict(list)
    events = staging.clean_events_with_arrival(read_raw(spark, folder, "raw_events")).where("event_date is not null")
    for r in events.select("account_id", "event_date", "user_id", "arrived_at").collect():
        meetings[r.account_id].append(r)
    want = set()
    for r in jobs.account_health_history(spark, folder).collect():
        begins = dt.datetime.combine(r.month_end + dt.timedelta(1), dt.time())
        if not subscribed(r.account_id, begins):
            continue
        known = [(m, (r.month_end - m.event_date).days) for m in meetings[r.account_id] if m.arrived_at < begins]
        now = [m for m, ago in known if 0 <= ago < 30]
        # Whether an account is subscribed changes only just after a recording.
        changes = [t + dt.timedelta(microseconds=1) for v in of_account[r.account_id] for t in v if begins <= t < begins + SOON]
        cancelled = None if log_ends < begins + SOON else not all(subscribed(r.account_id, t) for t in changes)
        want.add((
            r.month_end, r.account_id, r.seat_utilization_pct, r.basic_meeting_pct, len(now), sum(30 <= ago < 60 for _, ago in known),
            len({m.user_id for m in now} - {None}), cancelled,
        ))
    got = [tuple(r) for r in jobs.usage_before_cancelling(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and {r[-1] for r in got} >= {True, False}
