"""The refreshed scorecard on made-up deliveries: equal to a rebuild, and small batches read little."""

from __future__ import annotations

import os

import pytest

from acctpulse.plans import incremental, staging
from acctpulse.plans import scorecard as sc
from acctpulse.sources.schemas import raw_schema

TABLES = ("raw_accounts", "raw_users", "raw_subscriptions", "raw_events")


def _delivery(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), raw_schema(t)) for t in TABLES}


def _meeting(n: int, account: str, minutes: str):
    return (f"E{n}", account, "U1", "Meeting", "2024-07-01", minutes, "4", "chat", None)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    state = str(tmp_path_factory.mktemp("refresh"))
    accounts = [(f"A{i}", f"name {i}", "Retail", "10", "2024-01-01") for i in range(40)]
    deliveries = [
        _delivery(spark, raw_accounts=accounts, raw_events=[_meeting(i, f"A{i}", "30") for i in range(40)]),
        # A resent meeting, a new one, and one whose length is unusable.
        _delivery(spark, raw_events=[_meeting(3, "A3", "30"), _meeting(90, "A3", "50"), _meeting(91, "A3", "soon")]),
        _delivery(spark),
    ]
    for i, raw in enumerate(deliveries):
        assert incremental.refresh_scorecard(spark, state, i, raw, snapshot_every=2)
        assert not incremental.refresh_scorecard(spark, state, i, raw, snapshot_every=2)
    return state, deliveries


def test_equals_a_rebuild(spark, refreshed):
    state, deliveries = refreshed
    whole = {t: deliveries[0][t].union(deliveries[1][t]) for t in TABLES}
    full = sc.scorecard_from_clean(
        staging.clean_accounts(whole["raw_accounts"]), staging.clean_users(whole["raw_users"]),
        staging.clean_subscriptions(whole["raw_subscriptions"]), staging.clean_events(whole["raw_events"]))
    kept = incremental.current_scorecard(spark, state)
    assert sorted(map(str, kept.collect())) == sorted(map(str, full.collect()))
    row = kept.where("account_id = 'A3'").first()
    assert (row.total_events, row.total_duration_mins, row.avg_duration_mins) == (3, 80, 40)


def test_a_batch_on_one_account_writes_only_its_bucket_and_row(spark, refreshed):
    state, _ = refreshed
    changed = spark.read.parquet(os.path.join(state, "scorecard", "batch_id=1"))
    assert [r.account_id for r in changed.collect()] == ["A3"]
    assert len([d for d in os.listdir(os.path.join(state, "partials", "batch_id=1")) if d.startswith("bucket=")]) == 1
    assert not os.path.exists(os.path.join(state, "scorecard", "batch_id=2"))


def test_batches_come_in_order(spark, refreshed):
    with pytest.raises(ValueError):
        incremental.refresh_scorecard(spark, refreshed[0], 7, refreshed[1][0])
