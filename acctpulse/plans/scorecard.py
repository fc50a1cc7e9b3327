"""The per-account utilization scorecard: 40 columns from the three summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctpulse.operators.scoring import SCORE_COLUMNS

IDENTITY = ("account_id", "account_name", "industry", "account_created_at")
SEATS = (
    "licensed_seats", "total_users", "active_users", "ghost_users", "seat_utilization_pct",
    "is_underutilized_seats", "most_recent_user_activity",
)
SUBSCRIPTION = (
    "plan_type", "monthly_cost", "subscription_start_date", "has_webinar_addon",
    "has_large_meeting_addon", "has_cloud_recording_addon", "total_addons", "has_premium_features",
)
USAGE = (
    "total_events", "unique_hosts", "meeting_count", "webinar_count", "total_duration_mins",
    "avg_duration_mins", "avg_participants_per_event",
)
FEATURES = (
    "screen_share_usage_pct", "recording_usage_pct", "breakout_rooms_usage_pct",
    "basic_meeting_pct", "is_basic_usage_only", "first_event_date", "last_event_date",
)
SCORECARD_COLUMNS = IDENTITY + SEATS + SUBSCRIPTION + USAGE + FEATURES + tuple(SCORE_COLUMNS)


def account_profile(user_summary: DataFrame, subscription_features: DataFrame, event_usage: DataFrame) -> DataFrame:
    """Combine the three summaries, all unique on account_id, into one row per account."""
    subs = subscription_features.select("account_id", *SUBSCRIPTION)
    usage = event_usage.select("account_id", *USAGE, *FEATURES)
    joined = user_summary.join(subs, "account_id", "left").join(usage, "account_id", "left")
    return joined.select(*IDENTITY, *SEATS, *SUBSCRIPTION, *USAGE, *FEATURES)


def score_accounts(profile: DataFrame) -> DataFrame:
    """Add the seven computed columns to an account profile."""
    return profile.select("*", *[make().alias(name) for name, make in SCORE_COLUMNS.items()])


def account_scorecard(user_summary: DataFrame, subscription_features: DataFrame, event_usage: DataFrame) -> DataFrame:
    """The 40-column scorecard."""
    return score_accounts(account_profile(user_summary, subscription_features, event_usage))


def scorecard_from_profile(profile: DataFrame) -> DataFrame:
    """Scorecard from a wide account profile holding the summary columns (all, or all but unique_hosts)."""
    names = (*IDENTITY, *SEATS, *SUBSCRIPTION, *USAGE, *FEATURES)
    return score_accounts(profile.select(*[n for n in names if n != "unique_hosts" or n in profile.columns]))


def scorecard_from_clean(accounts, users, subscriptions, events, hosts: bool = True) -> DataFrame:
    """Scorecard straight from the four cleaned tables, as one lazy plan.

    Accounts are joined once to the three rollups.  Without ``hosts`` the column unique_hosts is left out.
    """
    from acctpulse.plans import summaries

    return scorecard_from_profile(summaries.account_profile(accounts, users, subscriptions, events, hosts))


def select_score(scorecard: DataFrame, column: str) -> DataFrame:
    """account_id plus one computed column."""
    return scorecard.select("account_id", F.col(column))
