"""Explicit schemas of the four raw exports.

Every business column is text exactly as delivered; types are never inferred.
Only the times when records arrived or were recorded are timestamps.
"""

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

RAW_COLUMNS = {
    "raw_accounts": ("account_id", "account_name", "industry", "created_at", "account_size"),
    "raw_users": ("user_id", "account_id", "email", "role", "created_at", "last_active_date"),
    "raw_subscriptions": (
        "subscription_id",
        "account_id",
        "plan_type",
        "add_ons",
        "start_date",
        "monthly_cost",
        "status",
    ),
    "raw_events": (
        "event_id",
        "account_id",
        "user_id",
        "event_type",
        "event_date",
        "duration_mins",
        "participants_count",
        "features_used",
    ),
}

# Logs of every recorded version of a raw table's records, with the time of recording.
VERSION_LOGS = {
    "raw_account_versions": "raw_accounts",
    "raw_user_versions": "raw_users",
    "raw_subscription_versions": "raw_subscriptions",
}

# The own id of each raw table is its first column.
RAW_KEYS = {name: cols[0] for name, cols in RAW_COLUMNS.items()}

ARRIVAL_COLUMN = "ingested_at"
RECORDED_COLUMN = "recorded_at"


def text_schema(columns) -> StructType:
    """All-text schema for the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def raw_schema(name: str) -> StructType:
    """Schema of a raw table; raw_events and version logs also carry a timestamp."""
    schema = text_schema(RAW_COLUMNS[VERSION_LOGS.get(name, name)])
    if name in VERSION_LOGS:
        schema = schema.add(StructField(RECORDED_COLUMN, TimestampType(), True))
    if name == "raw_events":
        schema = schema.add(StructField(ARRIVAL_COLUMN, TimestampType(), True))
    return schema
