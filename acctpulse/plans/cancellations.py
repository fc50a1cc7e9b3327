"""What accounts did before they cancelled: usage known at each month end, and whether they left soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.operators.keys import drop_invalid_keys
from acctpulse.operators.rollups import active_subscriptions, dated_events
from acctpulse.plans import staging
from acctpulse.plans.history import month_of

DAYS = 30


def subscribed_periods(subscriptions_log: DataFrame) -> DataFrame:
    """(account_id, since, until): the longest periods in which an account had an active subscription.

    A version holds from after its recording up to the next one's; a period without ``until`` is still running.
    """
    valid = drop_invalid_keys(subscriptions_log, "subscription_id").select(*staging.clean_subscription_columns(), "recorded_at")
    times = valid.select("subscription_id", "recorded_at").distinct()
    following = F.lead("recorded_at").over(Window.partitionBy("subscription_id").orderBy("recorded_at"))
    held = active_subscriptions(valid).select("subscription_id", "recorded_at", "account_id").distinct()
    held = held.join(times.withColumn("until", following), ["subscription_id", "recorded_at"])
    # A period starts where everything before it has ended.
    never = F.lit("9999-12-31").cast("timestamp")
    held = held.select("account_id", F.col("recorded_at").alias("since"), F.coalesce("until", never).alias("until"))
    in_order = Window.partitionBy("account_id").orderBy("since", "until")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = held.withColumn("starts", F.coalesce(F.col("since") > before, F.lit(True)).cast("int"))
    periods = starts.withColumn("period", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return periods.groupBy("account_id", "period").agg(F.min("since").alias("since"), F.max("until").alias("until")).select(
        "account_id", "since", F.when(F.col("until") < never, F.col("until")).alias("until"))


def recent_usage(raw_events: DataFrame) -> DataFrame:
    """Per account and month end, from the rows that had arrived: meetings of the last 30 days and the 30 before, and hosts.

    A meeting counts in at most three month ends, and is added up per host before it is repeated for them.
    """
    events = dated_events(staging.clean_events_with_arrival(raw_events))
    daily = events.groupBy("account_id", "user_id", "event_date", month_of("arrived_at").alias("arrived")).agg(F.count(F.lit(1)).alias("n"))
    ends = F.array(*[F.last_day(F.add_months(F.trunc("event_date", "month"), i)) for i in range(3)])
    ago = F.datediff("month_end", "event_date")
    counted = daily.withColumn("month_end", F.explode(ends)).where((ago < 2 * DAYS) & (F.col("arrived") <= F.col("month_end")))
    hosts = counted.groupBy("account_id", "month_end", "user_id").agg(
        F.sum(F.when(ago < DAYS, F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(ago >= DAYS, F.col("n")).otherwise(0)).alias("before")
    )
    return hosts.groupBy("account_id", "month_end").agg(
        F.sum("now").alias("meetings_30d"), F.sum("before").alias("meetings_prior_30d"),
        F.count_if((F.col("now") > 0) & F.col("user_id").isNotNull()).alias("hosts_30d"),
    )


def usage_before_cancelling(health: DataFrame, subscriptions_log: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Month ends of ``health`` (the accounts' health history) at which the account paid, with its usage then.

    ``cancelled`` tells whether the account was without an active subscription at any time in the 30 days
    after; it is unknown if the log ends before they do.  Nothing else depends on what was recorded later.
    """
    next_month = F.timestamp_seconds(F.unix_date(F.date_add("month_end", 1)).cast("long") * 86400)
    soon = F.timestamp_seconds(F.unix_date(F.date_add("month_end", 1 + DAYS)).cast("long") * 86400)
    last = subscriptions_log.agg(F.max("recorded_at").alias("log_ends"))
    periods = subscribed_periods(subscriptions_log)
    paying = health.join(periods, "account_id").where((F.col("since") < next_month) & (F.col("until").isNull() | (F.col("until") >= next_month)))
    cancelled = F.when(F.col("log_ends") >= soon, F.coalesce(F.col("until") < soon, F.lit(False)))
    counts = ("meetings_30d", "meetings_prior_30d", "hosts_30d")
    return paying.join(recent_usage(raw_events), ["account_id", "month_end"], "left").join(F.broadcast(last)).select(  # one row
        "month_end", "account_id", "seat_utilization_pct", "basic_meeting_pct",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], cancelled.alias("cancelled"),
    )
