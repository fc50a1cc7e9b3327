"""Staging: turn each raw export into a typed, cleaned table.

Every cleaned column is computed in one ``select`` from the raw columns, so
rules that read raw text (ranking, ghost flag, list flags) never see a value
another rule has already rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.functions import rules
from acctpulse.functions.lists import addon_columns, feature_columns
from acctpulse.functions.parse import bounded_decimal, bounded_int, parse_date, positive_int_rank
from acctpulse.functions.text import canonical_label, clean_email, clean_name, ghost_flag, trim_spaces
from acctpulse.operators.keys import best_row_per_key, distinct_rows, drop_invalid_keys, gather_copies

LOAD_TIME_COLUMN = "loaded_at"

CLEAN_ACCOUNT_COLUMNS = ("account_id", "account_name", "industry", "created_at", "account_size")
CLEAN_USER_COLUMNS = (
    "user_id", "account_id", "email", "role", "created_at", "last_active_date", "is_ghost_user",
)
CLEAN_SUBSCRIPTION_COLUMNS = (
    "subscription_id", "account_id", "plan_type", "add_ons", "has_webinar_addon",
    "has_large_meeting_addon", "has_cloud_recording_addon", "start_date", "monthly_cost", "status",
)
CLEAN_EVENT_COLUMNS = (
    "event_id", "account_id", "user_id", "event_type", "event_date", "duration_mins",
    "participants_count", "features_used", "used_screen_share", "used_recording",
    "used_breakout_rooms", "used_polling", "is_basic_meeting",
)


def account_ranking() -> list[Column]:
    """Order that picks the surviving record of an account id, on raw values.

    Largest positive size first (other text ranks as 0), then the latest
    created_at text, then name, industry and size ascending for a full tie-break.
    """
    return [
        positive_int_rank(F.col("account_size")).desc(),
        F.col("created_at").desc_nulls_last(),
        F.col("account_name").asc_nulls_last(),
        F.col("industry").asc_nulls_last(),
        F.col("account_size").asc_nulls_last(),
    ]


def winning_account_records(raw_accounts: DataFrame) -> DataFrame:
    """The raw record kept for each trimmed valid account id, with the id as ``_key``."""
    valid = drop_invalid_keys(raw_accounts, "account_id")
    return best_row_per_key(valid, trim_spaces(F.col("account_id")), account_ranking())


def clean_account_columns() -> list[Column]:
    """Cleaned account columns other than the id, computed from the raw ones."""
    return [
        clean_name(F.col("account_name")).alias("account_name"),
        canonical_label(
            F.col("industry"), rules.INDUSTRY_SYNONYMS, rules.INDUSTRY_PLACEHOLDERS
        ).alias("industry"),
        parse_date(F.col("created_at")).alias("created_at"),
        bounded_int(F.col("account_size"), rules.MAX_ACCOUNT_SEATS).alias("account_size"),
    ]


def clean_accounts(raw_accounts: DataFrame) -> DataFrame:
    """One typed row per trimmed valid account id."""
    return winning_account_records(raw_accounts).select(F.col("_key").alias("account_id"), *clean_account_columns())


def clean_user_columns() -> list[Column]:
    """Cleaned user columns, computed from the raw ones."""
    return [
        trim_spaces(F.col("user_id")).alias("user_id"),
        trim_spaces(F.col("account_id")).alias("account_id"),
        clean_email(F.col("email")).alias("email"),
        canonical_label(F.col("role"), rules.ROLE_SYNONYMS).alias("role"),
        parse_date(F.col("created_at")).alias("created_at"),
        parse_date(F.col("last_active_date")).alias("last_active_date"),
        ghost_flag(F.col("last_active_date")).alias("is_ghost_user"),
    ]


def clean_users(raw_users: DataFrame) -> DataFrame:
    """Typed user rows; rows identical after cleaning collapse to one."""
    valid = drop_invalid_keys(raw_users, "user_id")
    return distinct_rows(gather_copies(valid.select(*clean_user_columns()), "user_id"))


def clean_subscription_columns() -> list[Column]:
    """Cleaned subscription columns, computed from the raw ones."""
    addons = addon_columns(F.col("add_ons"))
    return [
        trim_spaces(F.col("subscription_id")).alias("subscription_id"),
        trim_spaces(F.col("account_id")).alias("account_id"),
        canonical_label(F.col("plan_type"), rules.PLAN_SYNONYMS).alias("plan_type"),
        *[addons[c].alias(c) for c in ("add_ons", *rules.ADDON_PATTERNS)],
        parse_date(F.col("start_date")).alias("start_date"),
        bounded_decimal(F.col("monthly_cost")).alias("monthly_cost"),
        canonical_label(F.col("status"), rules.STATUS_SYNONYMS).alias("status"),
    ]


def clean_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    """Typed subscription rows with add-on flags; identical rows collapse."""
    valid = drop_invalid_keys(raw_subscriptions, "subscription_id")
    return distinct_rows(valid.select(*clean_subscription_columns()))


def clean_event_columns() -> list[Column]:
    """Cleaned meeting columns, computed from the raw ones."""
    features = feature_columns(F.col("features_used"))
    return [
        trim_spaces(F.col("event_id")).alias("event_id"),
        trim_spaces(F.col("account_id")).alias("account_id"),
        trim_spaces(F.col("user_id")).alias("user_id"),
        canonical_label(F.col("event_type"), rules.EVENT_TYPE_SYNONYMS).alias("event_type"),
        parse_date(F.col("event_date")).alias("event_date"),
        bounded_decimal(F.col("duration_mins")).alias("duration_mins"),
        bounded_int(F.col("participants_count"), rules.MAX_PARTICIPANTS).alias("participants_count"),
        *[features[c].alias(c) for c in ("features_used", *rules.FEATURE_PATTERNS, "is_basic_meeting")],
    ]


def clean_event_rows(raw_events: DataFrame, *more: Column) -> DataFrame:
    """Typed meeting rows, resent ones included, with ``more`` columns worked out from the raw ones."""
    return drop_invalid_keys(raw_events, "event_id").select(*clean_event_columns(), *more)


def clean_events(raw_events: DataFrame, gather: bool = True) -> DataFrame:
    """Typed meeting rows with feature flags; identical rows collapse, so resends count once.

    Without ``gather`` rows are combined where they are read, which is cheaper for reports that only ask who
    met when: Spark then combines the few columns they use.
    """
    rows = clean_event_rows(raw_events)
    return distinct_rows(gather_copies(rows, "event_id") if gather else rows)


def clean_events_with_arrival(raw_events: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """``clean_events`` plus ``arrived_at``: the earliest arrival among the raw rows of each cleaned row.

    Rows are gathered once cleaned, so a plan that uses them twice cleans them once.
    """
    cleaned = clean_event_rows(raw_events, F.col(arrival).alias("_arrival"))
    return gather_copies(cleaned, "event_id").groupBy(*CLEAN_EVENT_COLUMNS).agg(F.min("_arrival").alias("arrived_at"))


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add one load timestamp to every row (the current time unless ``at`` is given)."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(LOAD_TIME_COLUMN, stamp)


STAGING_VIEWS = {
    "stg_accounts": ("raw_accounts", clean_accounts),
    "stg_users": ("raw_users", clean_users),
    "stg_subscriptions": ("raw_subscriptions", clean_subscriptions),
    "stg_events": ("raw_events", clean_events),
}
