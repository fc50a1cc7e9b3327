"""Per-account aggregations of users, subscriptions and meeting events.

Each rollup is one aggregation per child table, grouped by account_id
(NULL included as its own group); the summaries join them to accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctpulse.functions import rules
from acctpulse.functions.arith import rounded_ratio

ADDON_FLAGS = tuple(rules.ADDON_PATTERNS)


def user_rollup(users: DataFrame) -> DataFrame:
    """Total, active and ghost user rows and the latest activity per account id."""
    return users.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(~F.col("is_ghost_user")).alias("active_users"),
        F.count_if(F.col("is_ghost_user")).alias("ghost_users"),
        F.max("last_active_date").alias("most_recent_user_activity"),
    )


def active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose cleaned status is exactly Active."""
    return subscriptions.where(F.col("status") == rules.ACTIVE_STATUS)


def subscription_rollup(active: DataFrame) -> DataFrame:
    """Independent maxima of plan, cost and start date, plus add-on ownership per account id.

    The plan maximum is in code-point order, so Pro beats Enterprise beats Basic.
    """
    owned = [F.bool_or(f).alias(f) for f in ADDON_FLAGS]
    rolled = active.groupBy("account_id").agg(
        F.max("plan_type").alias("plan_type"),
        F.max("monthly_cost").alias("monthly_cost"),
        F.max("start_date").alias("subscription_start_date"),
        *owned,
    )
    total = sum((F.col(f).cast("int") for f in ADDON_FLAGS), F.lit(0))
    return rolled.withColumn("total_addons", total.cast("int"))


def dated_events(events: DataFrame) -> DataFrame:
    """Events with a parsed date; only these enter usage metrics."""
    return events.where(F.col("event_date").isNotNull())


def _event_partials() -> dict:
    """Per-(account, host) partial aggregates of the event metrics."""
    return {
        "total_events": F.count(F.lit(1)),
        "meeting_count": F.count_if(F.col("event_type") == "Meeting"),
        "webinar_count": F.count_if(F.col("event_type") == "Webinar"),
        "total_duration_mins": F.sum("duration_mins"),
        "_duration_n": F.count("duration_mins"),
        "total_participants": F.sum("participants_count"),
        "_participants_n": F.count("participants_count"),
        "screen_share_usage_count": F.count_if("used_screen_share"),
        "recording_usage_count": F.count_if("used_recording"),
        "breakout_rooms_usage_count": F.count_if("used_breakout_rooms"),
        "polling_usage_count": F.count_if("used_polling"),
        "basic_meeting_count": F.count_if("is_basic_meeting"),
        "first_event_date": F.min("event_date"),
        "last_event_date": F.max("event_date"),
    }


_FINAL_MERGE = {
    "first_event_date": F.min,
    "last_event_date": F.max,
}

PCT_COLUMNS = {
    "screen_share_usage_pct": "screen_share_usage_count",
    "recording_usage_pct": "recording_usage_count",
    "breakout_rooms_usage_pct": "breakout_rooms_usage_count",
    "basic_meeting_pct": "basic_meeting_count",
}


def host_partials(dated: DataFrame) -> DataFrame:
    """Event metric partials per (account_id, user_id); they add up across batches."""
    partials = _event_partials()
    return dated.groupBy("account_id", "user_id").agg(*[e.alias(name) for name, e in partials.items()])


def fold_host_partials(partials: DataFrame) -> DataFrame:
    """Sum partials that share an (account_id, user_id) into one row, keeping their types."""
    types = {f.name: f.dataType for f in partials.schema.fields}
    return partials.groupBy("account_id", "user_id").agg(
        *[_FINAL_MERGE.get(n, F.sum)(n).cast(types[n]).alias(n) for n in _event_partials()]
    )


def merge_host_partials(partials: DataFrame, regroup: bool = False) -> DataFrame:
    """Per-account event metrics from per-host partials.

    With ``regroup`` the partials may hold several rows per (account, host),
    as when they come from several batches; they are summed first.
    """
    names = list(_event_partials())
    if regroup:
        partials = fold_host_partials(partials)
    merged = partials.groupBy("account_id").agg(
        F.count("user_id").alias("unique_hosts"),
        *[_FINAL_MERGE.get(n, F.sum)(n).alias(n) for n in names],
    )
    return _event_metrics(merged, "account_id", "total_events", "unique_hosts")


def _event_metrics(sums: DataFrame, *first: str) -> DataFrame:
    """The columns ``first`` and the metrics that follow from summed partials."""
    return sums.select(
        *first,
        "meeting_count",
        "webinar_count",
        F.col("total_duration_mins").cast("decimal(28,6)").alias("total_duration_mins"),
        rounded_ratio("total_duration_mins", "_duration_n").alias("avg_duration_mins"),
        "total_participants",
        rounded_ratio("total_participants", "_participants_n").alias("avg_participants_per_event"),
        "screen_share_usage_count",
        "recording_usage_count",
        "breakout_rooms_usage_count",
        "polling_usage_count",
        "basic_meeting_count",
        *[rounded_ratio(n, "total_events", 100).alias(p) for p, n in PCT_COLUMNS.items()],
        "first_event_date",
        "last_event_date",
    )


def event_totals(dated: DataFrame, *by: str) -> DataFrame:
    """Event metrics per account id without distinct hosts, in a single aggregation.

    ``by`` names columns that divide an account's meetings further.
    """
    sums = dated.groupBy("account_id", *by).agg(*[e.alias(n) for n, e in _event_partials().items()])
    return _event_metrics(sums, "account_id", *by, "total_events")


def event_rollup(dated: DataFrame) -> DataFrame:
    """All event metrics per account id, in two aggregations.

    The first groups by (account_id, user_id) and so also yields the distinct
    hosts; the second merges those partials per account.  Both aggregate
    map-side before shuffling, so a very large account costs one partial row
    per host and partition instead of a skewed count-distinct.
    """
    return merge_host_partials(host_partials(dated))
