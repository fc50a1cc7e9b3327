"""Per-account summaries: users and seats, subscriptions and add-ons, meeting usage.

Each summary joins clean accounts (left) to child rollups on account_id.
Both sides are unique on the key, so every summary has exactly one row per
clean account; child rows whose account_id matches no account drop out here.
No side is forced to broadcast: both grow with the number of accounts, and
AQE switches to a broadcast join at run time when a side turns out small.

The column rules are kept as expression lists over the joined rows, so the
scorecard can join accounts once to all three rollups and reuse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.functions import rules
from acctpulse.functions.arith import rounded_ratio
from acctpulse.operators import rollups

USER_SUMMARY_COLUMNS = (
    "account_id", "account_name", "industry", "account_created_at", "licensed_seats",
    "total_users", "active_users", "ghost_users", "most_recent_user_activity",
    "seat_utilization_pct", "is_underutilized_seats",
)
SUBSCRIPTION_FEATURE_COLUMNS = (
    "account_id", "account_name", "industry", "licensed_seats", "plan_type", "monthly_cost",
    "subscription_start_date", "has_webinar_addon", "has_large_meeting_addon",
    "has_cloud_recording_addon", "total_addons", "has_premium_features",
)

EVENT_ZERO_DEFAULTS = {
    "total_events": "bigint",
    "unique_hosts": "bigint",
    "meeting_count": "bigint",
    "webinar_count": "bigint",
    "total_duration_mins": "decimal(28,6)",
    "avg_duration_mins": "decimal(18,2)",
    "total_participants": "bigint",
    "avg_participants_per_event": "decimal(18,2)",
    "screen_share_usage_count": "bigint",
    "recording_usage_count": "bigint",
    "breakout_rooms_usage_count": "bigint",
    "polling_usage_count": "bigint",
    "basic_meeting_count": "bigint",
    "screen_share_usage_pct": "decimal(18,2)",
    "recording_usage_pct": "decimal(18,2)",
    "breakout_rooms_usage_pct": "decimal(18,2)",
    "basic_meeting_pct": "decimal(18,2)",
}
EVENT_USAGE_COLUMNS = (
    "account_id", "account_name", "industry", "licensed_seats", *EVENT_ZERO_DEFAULTS,
    "first_event_date", "last_event_date", "is_basic_usage_only",
)


def account_columns() -> dict[str, Column]:
    """Columns taken from the clean account row."""
    return {
        "account_id": F.col("account_id"),
        "account_name": F.col("account_name"),
        "industry": F.col("industry"),
        "account_created_at": F.col("created_at"),
        "licensed_seats": F.col("account_size"),
    }


def user_columns() -> dict[str, Column]:
    """Seat and user columns over accounts joined to ``rollups.user_rollup``."""
    active = "coalesce(active_users, 0)"
    return {
        "total_users": F.coalesce("total_users", F.lit(0)).alias("total_users"),
        "active_users": F.expr(active),
        "ghost_users": F.coalesce("ghost_users", F.lit(0)),
        "most_recent_user_activity": F.col("most_recent_user_activity"),
        "seat_utilization_pct": rounded_ratio(active, "account_size", 100),
        "is_underutilized_seats": F.coalesce(
            (F.col("account_size") > 0) & (F.expr(active) * 2 < F.col("account_size")), F.lit(False)
        ),
    }


def subscription_columns() -> dict[str, Column]:
    """Plan and add-on columns over accounts joined to ``rollups.subscription_rollup``."""
    plan = F.coalesce("plan_type", F.lit(rules.NO_PLAN_LABEL))
    total = F.coalesce("total_addons", F.lit(0)).cast("int")
    cols = {
        "plan_type": plan,
        "monthly_cost": F.col("monthly_cost"),
        "subscription_start_date": F.col("subscription_start_date"),
    }
    cols.update({f: F.coalesce(f, F.lit(False)) for f in rollups.ADDON_FLAGS})
    cols["total_addons"] = total
    cols["has_premium_features"] = (plan == "Enterprise") | (total > 0)
    return cols


def event_columns() -> dict[str, Column]:
    """Usage columns over accounts joined to ``rollups.event_rollup``.

    Accounts without dated meetings get 0, as do sums and means over meetings without a usable value.
    """
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast(t) for c, t in EVENT_ZERO_DEFAULTS.items()}
    cols["first_event_date"] = F.col("first_event_date")
    cols["last_event_date"] = F.col("last_event_date")
    cols["is_basic_usage_only"] = F.coalesce(F.col("basic_meeting_pct"), F.lit(0)) >= 90
    return cols


def _project(joined: DataFrame, names, *groups: dict[str, Column]) -> DataFrame:
    """The named columns of the groups; ``unique_hosts`` only if the event metrics have it."""
    available: dict[str, Column] = {}
    for group in groups:
        available.update(group)
    return joined.select(*[available[n].alias(n) for n in names if n != "unique_hosts" or n in joined.columns])


def account_user_summary(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Users, active and ghost users, latest activity, seat utilization and the underuse flag."""
    joined = accounts.join(rollups.user_rollup(users), "account_id", "left")
    return _project(joined, USER_SUMMARY_COLUMNS, account_columns(), user_columns())


def account_subscription_features(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Plan, cost, start date and add-ons from active subscriptions, and the premium flag."""
    rolled = rollups.subscription_rollup(rollups.active_subscriptions(subscriptions))
    joined = accounts.join(rolled, "account_id", "left")
    return _project(joined, SUBSCRIPTION_FEATURE_COLUMNS, account_columns(), subscription_columns())


def attach_event_usage(accounts: DataFrame, event_metrics: DataFrame) -> DataFrame:
    """Join per-account event metrics to accounts; those without meetings get 0 and no dates."""
    joined = accounts.join(event_metrics, "account_id", "left")
    return _project(joined, EVENT_USAGE_COLUMNS, account_columns(), event_columns())


def account_event_usage(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Meeting counts, hosts, volumes, feature shares, date span and the basic-only flag."""
    return attach_event_usage(accounts, rollups.event_rollup(rollups.dated_events(events)))


PROFILE_COLUMNS = tuple(
    dict.fromkeys(USER_SUMMARY_COLUMNS + SUBSCRIPTION_FEATURE_COLUMNS + EVENT_USAGE_COLUMNS)
)


def account_profile_from_rollups(
    accounts: DataFrame, user_rollup: DataFrame, subscription_rollup: DataFrame, event_metrics: DataFrame, *by: str
) -> DataFrame:
    """Every summary column in one row per account, from one join of accounts to the three rollups.

    All inputs are unique on account_id, so the chain of left joins keeps one
    row per account and shares a single partitioning of the accounts.  ``by``
    names further key columns that accounts and event metrics share; they are kept.
    """
    joined = (
        accounts.join(user_rollup, "account_id", "left")
        .join(subscription_rollup, "account_id", "left")
        .join(event_metrics, ["account_id", *by], "left")
    )
    keys = {c: F.col(c) for c in by}
    return _project(
        joined, (*PROFILE_COLUMNS, *by), account_columns(), user_columns(), subscription_columns(), event_columns(), keys
    )


def account_profile(
    accounts: DataFrame, users: DataFrame, subscriptions: DataFrame, events: DataFrame, hosts: bool = True
) -> DataFrame:
    """All summary columns per clean account, from the four cleaned tables.

    Without ``hosts`` the column unique_hosts is left out, which saves grouping meetings by host.
    """
    dated = rollups.dated_events(events)
    return account_profile_from_rollups(
        accounts,
        rollups.user_rollup(users),
        rollups.subscription_rollup(rollups.active_subscriptions(subscriptions)),
        rollups.event_rollup(dated) if hosts else rollups.event_totals(dated),
    )
