"""Account and health history from the logs of recorded versions.

Rows of one trimmed id and one recording time form a version: what the source system held about
that record from then until its next version.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctpulse.functions.arith import rounded_ratio, utc_date
from acctpulse.functions.text import trim_spaces
from acctpulse.operators import rollups, scoring
from acctpulse.operators.keys import best_row_per_key, distinct_rows, drop_invalid_keys, gather_copies
from acctpulse.plans import staging, summaries

ACCOUNT_STATE = tuple(c for c in staging.CLEAN_ACCOUNT_COLUMNS if c != "account_id")
PERIODS = f"""account_id string, valid_from timestamp, valid_to timestamp, account_name string, industry string,
    created_at date, account_size int"""


def account_versions(log: DataFrame) -> DataFrame:
    """One cleaned account row per (account_id, recorded_at)."""
    valid = drop_invalid_keys(log, "account_id")
    version = F.struct(trim_spaces(F.col("account_id")).alias("account_id"), F.col("recorded_at"))
    kept = best_row_per_key(valid, version, staging.account_ranking())
    return kept.select("_key.account_id", "_key.recorded_at", *staging.clean_account_columns())


# ---------------------------------------------------------------- periods of account records

def _periods(versions: DataFrame) -> DataFrame:
    """Join successive versions with equal values into periods."""
    in_order = Window.partitionBy("account_id").orderBy("recorded_at")
    state = F.struct(*ACCOUNT_STATE)
    starts = versions.withColumn("_before", F.lag(state).over(in_order)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)
    )
    return starts.select(
        "account_id", F.col("recorded_at").alias("valid_from"),
        F.lead("recorded_at").over(in_order).alias("valid_to"), *ACCOUNT_STATE,
    )


def seats_when_held(accounts_log: DataFrame, events: DataFrame) -> DataFrame:
    """Every dated meeting with the seats that its account's record held on that day.

    Days are looked up instead of meetings: an account has few of them, however many meetings it held.
    Records and days of an account are read in order of time, and each day takes the record before it.
    The meetings then fetch their day's answer, spread over (account, day).
    """
    dated = rollups.dated_events(events)
    days = dated.where("account_id is not null").select("account_id", "event_date").distinct()
    records = _periods(account_versions(accounts_log)).select(
        "account_id", utc_date("valid_from").alias("day"),
        F.struct(F.col("account_size").alias("licensed_seats"), F.col("valid_from").alias("record_valid_from")).alias("record"),
    )
    both = records.unionByName(days.withColumn("day", F.col("event_date")), allowMissingColumns=True)
    in_order = Window.partitionBy("account_id").orderBy("day", F.col("record.record_valid_from").asc_nulls_last())
    held = both.withColumn("record", F.last("record", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    held = held.where("event_date is not null").select("account_id", "event_date", "record.*")
    return dated.join(held, ["account_id", "event_date"], "left").select(
        "event_id", "account_id", "user_id", "event_date", "participants_count", "licensed_seats", "record_valid_from"
    )


def _stored_periods(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows that runs wrote, with their run and whether the period was open after it."""
    schema = f"{PERIODS}, run int, is_open boolean"
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _open_periods(rows: DataFrame) -> DataFrame:
    """Each account's open period: the one written by the last run that had news of the account."""
    period = F.max_by(F.struct("valid_from", "valid_to", *ACCOUNT_STATE), "run")
    return rows.where("is_open").groupBy("account_id").agg(period.alias("period")).select("account_id", "period.*")


def record_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored periods of every account: those closed by any run, and the one that is still open."""
    rows = _stored_periods(spark, table_dir)
    return rows.where(~F.col("is_open")).drop("run", "is_open").unionByName(_open_periods(rows))


def update_record_history(spark: SparkSession, table_dir: str, log: DataFrame) -> DataFrame:
    """Add newly recorded versions to the stored history and return it.

    ``log`` may hold new rows only or the whole log again: versions up to the start of an account's
    open period are skipped.  In one commit, a run writes the periods that it closed and the open ones of
    the accounts it has news of; closed periods are never read or written again.
    """
    before = _stored_periods(spark, table_dir)
    last = before.agg(F.max("run")).first()[0]
    still_open = _open_periods(before).withColumnRenamed("valid_from", "recorded_at").drop("valid_to")
    since = still_open.select("account_id", F.col("recorded_at").alias("_since"))
    fresh = account_versions(log).join(since, "account_id", "left").where("_since is null or recorded_at > _since").drop("_since")
    both = still_open.withColumn("_new", F.lit(False)).unionByName(fresh.withColumn("_new", F.lit(True)))
    news = both.withColumn("_new", F.bool_or("_new").over(Window.partitionBy("account_id"))).where("_new")
    periods = _periods(news).withColumn("is_open", F.col("valid_to").isNull())
    run = 0 if last is None else last + 1
    periods.write.mode("overwrite").partitionBy("is_open").parquet(os.path.join(table_dir, f"run={run}"))
    return record_history(spark, table_dir)


# ---------------------------------------------------------------- health at month ends

def month_of(c: str) -> Column:
    """First day of a timestamp's month in UTC."""
    return F.trunc(utc_date(c), "month")


def with_months(versions: DataFrame, key: str) -> DataFrame:
    """Add ``since`` and ``until``: a version is the latest at the ends of the months from since to before until."""
    times = versions.select(key, "recorded_at").distinct()
    following = F.lead("recorded_at").over(Window.partitionBy(key).orderBy("recorded_at"))
    times = times.withColumn("_next", following).select(
        key, "recorded_at", month_of("recorded_at").alias("since"), month_of("_next").alias("until")
    )
    return versions.join(times.where("until is null or since < until"), [key, "recorded_at"])


def account_health_history(accounts_log: DataFrame, users_log: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Health of every account at each month end, from the rows known then.

    Months run from the first to the last arrival of a meeting record.  Users and meetings enter as
    changes per account and month, which are added up over an account's months, so no row is repeated
    for every month it counts in.
    """
    span = raw_events.agg(F.min("ingested_at").alias("a"), F.max("ingested_at").alias("b"))
    first, last = span.select(month_of("a"), month_of("b")).first()
    from_first = lambda c: F.greatest(F.col(c), F.lit(first).cast("date"))
    last_month = F.lit(last).cast("date")

    accounts = with_months(account_versions(accounts_log), "account_id")
    end = F.least(F.date_sub("until", 1), last_month)
    seats = accounts.where((end >= from_first("since")) & F.lit(first is not None)).select(
        "account_id",
        F.explode(F.sequence(from_first("since"), end, F.expr("interval 1 month"))).alias("month"),
        F.struct("account_size").alias("account"),
    )

    valid = drop_invalid_keys(users_log, "user_id")
    versions = gather_copies(valid.select(*staging.clean_user_columns(), "recorded_at"), "user_id")
    users = with_months(distinct_rows(versions), "user_id")
    steps = F.array(F.struct(from_first("since").alias("month"), F.lit(1).alias("active_users")),
                    F.struct(from_first("until").alias("month"), F.lit(-1).alias("active_users")))
    active = users.where(~F.col("is_ghost_user")).withColumn(
        "until", F.coalesce("until", F.add_months(last_month, 1))).select("account_id", F.inline(steps))
    active = active.groupBy("account_id", "month").agg(F.sum("active_users").alias("active_users"))

    meetings = rollups.dated_events(staging.clean_events_with_arrival(raw_events))
    held = meetings.groupBy("account_id", month_of("arrived_at").alias("month")).agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if("is_basic_meeting").alias("basic_meeting_count")
    )

    changes = ("active_users", "total_events", "basic_meeting_count")
    rows = seats.unionByName(active, allowMissingColumns=True).unionByName(held, allowMissingColumns=True)
    months = rows.groupBy("account_id", "month").agg(F.max("account").alias("account"), *[F.sum(c).alias(c) for c in changes])
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = months.select("account_id", "month", "account", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in changes])
    seat_use = summaries.user_columns()
    measured = known.where("account is not null").withColumn("account_size", F.col("account.account_size")).select(
        F.last_day("month").alias("month_end"),
        "account_id",
        *[seat_use[c].alias(c) for c in ("seat_utilization_pct", "is_underutilized_seats")],
        F.coalesce(rounded_ratio("basic_meeting_count", "total_events", 100), F.lit(0).cast("decimal(18,2)")).alias("basic_meeting_pct"),
    ).withColumn("is_basic_usage_only", F.col("basic_meeting_pct") >= 90)
    return measured.select(
        "month_end", "account_id", scoring.health_status().alias("account_health_status"),
        "seat_utilization_pct", "basic_meeting_pct",
    )
