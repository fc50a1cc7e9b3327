"""Copies of a meeting are gathered before they are combined, so reading a large split takes no memory."""

from __future__ import annotations

import pytest

from acctpulse.plans import staging
from acctpulse.sources.schemas import raw_schema


@pytest.mark.parametrize("clean", [staging.clean_events, staging.clean_events_with_arrival])
def test_meetings_are_combined_after_the_only_shuffle(spark, clean, tmp_path):
    row = ("E1", "A1", "U1", "Meeting", "2024-07-01", "30", "4", "chat", None)
    padded = (" E1 ", *row[1:])
    spark.createDataFrame([row, padded, row, ("E2", *row[1:])], raw_schema("raw_events")).write.parquet(str(tmp_path / "m"))
    meetings = clean(spark.read.schema(raw_schema("raw_events")).parquet(str(tmp_path / "m")))
    steps = meetings._jdf.queryExecution().executedPlan().toString()
    assert steps.count("Exchange") == 1
    assert "Aggregate" not in steps[steps.index("Exchange"):]
    assert sorted(r.event_id for r in meetings.collect()) == ["E1", "E2"]
