"""Stored outputs: a rebuild replaces its tables; quarantine keeps rejected rows unchanged."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from acctpulse import jobs
from acctpulse.functions.text import is_valid_key
from acctpulse.sources import sinks
from acctpulse.sources.raw import read_raw
from tests.conftest import data_root


def test_rebuild_replaces_outputs(spark):
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="card-")
    at = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    first = jobs.build_account_scorecard(spark, src, output_dir=out, loaded_at=at).collect()
    second = jobs.build_account_scorecard(spark, src, output_dir=out, loaded_at=at)
    assert sorted(first) == sorted(second.collect())
    assert second.count() == jobs.clean_accounts(spark, src).count()
    for name in ("int_account_user_summary", "int_account_subscription_features", "int_account_event_usage"):
        stored = spark.read.parquet(os.path.join(out, name))
        assert stored.count() == second.count() == stored.select("account_id").distinct().count()
    stamps = spark.table("stg_events").select("loaded_at").distinct().collect()
    assert len(stamps) == 1


def test_quarantine_keeps_rejected_rows(spark):
    src = os.path.join(data_root(), "odd")
    out = tempfile.mkdtemp(prefix="quarantine-")
    counts = jobs.quarantine_invalid_keys(spark, src, quarantine_dir=out)
    for table, key in (("raw_accounts", "account_id"), ("raw_events", "event_id")):
        raw = read_raw(spark, src, table)
        rejected = raw.where(~is_valid_key(F.col(key)))
        stored = spark.read.parquet(os.path.join(out, table))
        assert stored.drop("source_table").exceptAll(rejected).count() == 0
        assert rejected.exceptAll(stored.drop("source_table")).count() == 0
        total = counts.where(F.col("source_table") == table).agg(F.sum("rows")).first()[0]
        assert total == rejected.count()


def test_a_cleaning_job_publishes_its_stamped_view(spark, sf0001):
    from acctpulse import jobs
    from acctpulse.plans.staging import LOAD_TIME_COLUMN

    spark.catalog.dropTempView("stg_users")
    users = jobs.clean_users(spark, sf0001)
    view = spark.table("stg_users")
    assert LOAD_TIME_COLUMN not in users.columns and view.count() == users.count()
    assert view.select(LOAD_TIME_COLUMN).distinct().count() == 1


def test_raw_tables_are_read_without_an_extra_shuffle(spark, sf0001):
    from acctpulse import jobs

    assert "RoundRobin" not in jobs.scorecard(spark, sf0001)._jdf.queryExecution().toString()


def test_reports_leave_published_views_alone(spark):
    jobs.clean_accounts(spark, os.path.join(data_root(), "sf0.01"))
    before = spark.table("stg_accounts").count()
    jobs.action_plan(spark, os.path.join(data_root(), "sf0.001")).collect()
    jobs.account_user_summary(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert spark.table("stg_accounts").count() == before


def test_a_delivery_on_shared_storage_has_one_workspace(spark, monkeypatch, tmp_path):
    at_home = sinks.workspace(spark, "scorecard", "hdfs://store/delivery")
    monkeypatch.chdir(tmp_path)
    assert sinks.workspace(spark, "scorecard", "hdfs://store/delivery") == at_home
