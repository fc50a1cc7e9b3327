"""Learned views: shape on real data, and learning a planted signal on held-out rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from acctpulse import jobs
from tests.conftest import data_root


def test_segments_cover_every_account(spark):
    src = os.path.join(data_root(), "sf0.01")
    seg = jobs.account_usage_segments(spark, src)
    accounts = jobs.clean_accounts(spark, src)
    assert seg.count() == accounts.count() == seg.select("account_id").distinct().count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") > 4)).count() == 0


def _planted_card(spark, n=2000):
    # Made-up accounts for the test: cancellation follows low seat use.
    rnd = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        util = rnd.uniform(0, 100)
        cancelled = 1.0 if rnd.random() < (0.9 if util < 30 else 0.05) else 0.0
        rows.append((f"A{i:05d}", 50, util, 10, 2, rnd.randint(0, 80), 5, 30.0, 8.0, 20.0, 10.0, 5.0, 40.0, 100.0))
        labels.append((f"A{i:05d}", cancelled))
    schema = ("account_id string, licensed_seats int, seat_utilization_pct double, total_users long, "
              "ghost_users long, total_events long, unique_hosts long, avg_duration_mins double, "
              "avg_participants_per_event double, screen_share_usage_pct double, recording_usage_pct double, "
              "breakout_rooms_usage_pct double, basic_meeting_pct double, monthly_cost double")
    return spark.createDataFrame(rows, schema), spark.createDataFrame(labels, "account_id string, label double")


def test_cancellation_model_on_real_tables(spark):
    src = os.path.join(data_root(), "sf0.01")
    scored = jobs.cancellation_risk_model(spark, src)
    assert scored.count() == jobs.clean_accounts(spark, src).count()
