"""Jobs about meeting records that arrive after a cutoff.

A cleaned meeting row exists in a table cut at instant T exactly when one of
its raw copies arrived before T, that is when its first arrival is before T.
So one cleaning pass with first-arrival times serves both views.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctpulse.operators import rollups
from acctpulse.plans import reports, staging, summaries
from acctpulse.plans import scorecard as sc
from acctpulse.sources import sinks
from acctpulse.sources.raw import read_raw

DEFAULT_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _cutoff_lit(cutoff: dt.datetime):
    """The cutoff instant as a timestamp literal, independent of the session time zone."""
    utc = cutoff.astimezone(dt.timezone.utc)
    micros = int(utc.timestamp()) * 1000000 + utc.microsecond
    return F.timestamp_micros(F.lit(micros))


def arrived_before(events_with_arrival: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Cleaned rows that existed at ``cutoff`` (first arrival strictly before it)."""
    return events_with_arrival.where(F.col("arrived_at") < _cutoff_lit(cutoff))


def health_status_transitions(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Accounts whose health differs between the scorecard as of ``cutoff`` and the current one.

    Every raw table is read once.  A meeting known before the cutoff counts in both versions of an
    account, a later one only in the second, and both versions are scored in one plan.
    """
    versions = F.array(F.lit("before"), F.lit("after"))
    accounts = staging.clean_accounts(read_raw(spark, source_dir, "raw_accounts"))
    users = staging.clean_users(read_raw(spark, source_dir, "raw_users"))
    subscriptions = staging.clean_subscriptions(read_raw(spark, source_dir, "raw_subscriptions"))
    events = rollups.dated_events(staging.clean_events_with_arrival(read_raw(spark, source_dir, "raw_events")))
    known = F.when(F.col("arrived_at") < _cutoff_lit(cutoff), versions).otherwise(F.array(F.lit("after")))
    profile = summaries.account_profile_from_rollups(
        accounts.withColumn("version", F.explode(versions)),
        rollups.user_rollup(users),
        rollups.subscription_rollup(rollups.active_subscriptions(subscriptions)),
        rollups.event_totals(events.withColumn("version", F.explode(known)), "version"),
        "version",
    )
    value = lambda version, c: F.max(F.when(F.col("version") == version, F.col(c)))
    both = sc.score_accounts(profile).groupBy("account_id").agg(
        value("before", "account_health_status").alias("status_before"),
        value("after", "account_health_status").alias("status_after"),
        value("before", "total_events").alias("events_before"),
        value("after", "total_events").alias("events_after"),
    )
    return both.where(~F.col("status_before").eqNullSafe(F.col("status_after")))


MONTH_KEYS = ("account_id", "month")


def _monthly_schema(spark: SparkSession):
    from acctpulse.sources.schemas import raw_schema

    empty = spark.createDataFrame([], raw_schema("raw_accounts"))
    ev = staging.clean_events(spark.createDataFrame([], raw_schema("raw_events")))
    return reports.monthly_account_usage(staging.clean_accounts(empty), ev).schema


def stored_monthly_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current stored monthly usage: the latest row of every (account, month)."""
    log = sinks.read_batches_before(spark, table_dir, _monthly_schema(spark), None)
    return sinks.latest_per_key(log, MONTH_KEYS)


def merge_monthly_usage(
    spark: SparkSession, table_dir: str, version: int, accounts: DataFrame, events: DataFrame,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Recompute monthly usage for the touched (account, month) keys and merge changed rows by key.

    ``touched`` lists the keys that new rows may have changed (all keys when
    None).  Rows equal to the stored ones are not written again.  Returns the
    changes as (account_id, month, events_before, events_after).
    """
    if touched is not None:
        events = (
            events.withColumn("month", F.trunc("event_date", "month"))
            .join(touched, ["account_id", "month"], "left_semi")
            .drop("month")
        )
    fresh = reports.monthly_account_usage(accounts, events)
    stored = stored_monthly_usage(spark, table_dir)
    changed = fresh.subtract(stored)
    sinks.write_batch_partition(changed, table_dir, version)
    written = sinks.read_batches_before(spark, table_dir, _monthly_schema(spark), version + 1).where(
        F.col("batch_id") == version).drop("batch_id")
    previous = stored.select(*MONTH_KEYS, F.col("total_events").alias("events_before"))
    return written.join(previous, list(MONTH_KEYS), "left").select(
        *MONTH_KEYS,
        F.coalesce(F.col("events_before"), F.lit(0)).cast("bigint").alias("events_before"),
        F.col("total_events").alias("events_after"),
    )


def monthly_late_arrival_rebuild(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, table_dir: str | None = None
) -> DataFrame:
    """Build monthly usage from rows that arrived before ``cutoff``, then fold in the later arrivals.

    The second run recomputes only the (account, month) keys of rows first
    arriving at or after the cutoff and merges changed rows into the stored
    table by key.  Returns the (account, month) rows the second run changed.
    """
    import uuid

    out = table_dir or os.path.join(sinks.workspace(spark, "monthly", source_dir), uuid.uuid4().hex)
    # Both runs read these, so clean the raw tables once.
    accounts = sinks.stored(
        staging.clean_accounts(read_raw(spark, source_dir, "raw_accounts")).select("account_id"), "accounts")
    events = sinks.stored(staging.clean_events_with_arrival(read_raw(spark, source_dir, "raw_events")), "meetings")
    merge_monthly_usage(spark, out, 0, accounts, arrived_before(events, cutoff).drop("arrived_at"))
    late = rollups.dated_events(events.where(F.col("arrived_at") >= _cutoff_lit(cutoff)))
    touched = late.select("account_id", F.trunc("event_date", "month").alias("month")).distinct()
    return merge_monthly_usage(spark, out, 1, accounts, events.drop("arrived_at"), touched)
