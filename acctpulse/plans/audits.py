"""Data-quality audits of the raw deliveries and of staging.

Each audit is an aggregation; child tables are reduced per key before they
meet a reference table, so a key held by many rows costs one row per
partition in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.functions import rules
from acctpulse.functions.text import is_placeholder, is_valid_key, trim_spaces
from acctpulse.operators.keys import invalid_key_rows
from acctpulse.plans.staging import winning_account_records
from acctpulse.sources.schemas import RAW_COLUMNS, RAW_KEYS


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Placeholder test per raw column whose cleaning turns placeholders into NULL.
def _placeholder_tests() -> dict[str, dict[str, Column]]:
    def folded(c: str, texts) -> Column:
        return is_placeholder(F.col(c), texts, folded=True)

    def exact(c: str, texts) -> Column:
        return is_placeholder(F.col(c), texts, folded=False)

    return {
        "raw_accounts": {
            "industry": folded("industry", rules.INDUSTRY_PLACEHOLDERS),
            "created_at": exact("created_at", rules.DATE_PLACEHOLDERS),
            "account_size": exact("account_size", rules.NUMBER_PLACEHOLDERS),
        },
        "raw_users": {
            "email": folded("email", rules.EMAIL_PLACEHOLDERS),
            "role": folded("role", rules.LABEL_PLACEHOLDERS),
            "created_at": exact("created_at", rules.DATE_PLACEHOLDERS),
            "last_active_date": folded("last_active_date", rules.GHOST_TEXTS),
        },
        "raw_subscriptions": {
            "plan_type": folded("plan_type", rules.LABEL_PLACEHOLDERS),
            "add_ons": exact("add_ons", rules.LIST_PLACEHOLDERS),
            "start_date": exact("start_date", rules.DATE_PLACEHOLDERS),
            "monthly_cost": exact("monthly_cost", rules.NUMBER_PLACEHOLDERS),
            "status": folded("status", rules.LABEL_PLACEHOLDERS),
        },
        "raw_events": {
            "event_type": folded("event_type", rules.LABEL_PLACEHOLDERS),
            "event_date": exact("event_date", rules.DATE_PLACEHOLDERS),
            "duration_mins": exact("duration_mins", rules.NUMBER_PLACEHOLDERS),
            "participants_count": exact("participants_count", rules.NUMBER_PLACEHOLDERS),
            "features_used": exact("features_used", rules.LIST_PLACEHOLDERS),
        },
    }


def sentinel_nulls(raw: dict[str, DataFrame]) -> DataFrame:
    """Placeholder texts that cleaning turns into NULL, counted per table, column and raw value."""
    frames = []
    for table, tests in _placeholder_tests().items():
        hits = F.array(
            *[
                F.when(F.col(c).isNotNull() & test, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
                for c, test in tests.items()
            ]
        )
        found = raw[table].select(F.explode(hits).alias("hit")).where(F.col("hit").isNotNull())
        frames.append(
            found.groupBy(F.col("hit.column_name").alias("column_name"), F.col("hit.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "rows")
        )
    return _union(frames)


def cleaned_duplicate_rows(
    raw: DataFrame, cleaned_columns: list[Column], names, id_column: str, table: str
) -> DataFrame:
    """Rows that collapse after cleaning, and ids still on several cleaned rows, in one pass.

    Valid raw rows are grouped by their cleaned value (one row per cleaned row,
    with its number of raw copies), then per id, then globally.
    """
    key = RAW_KEYS[table]
    copies = (
        raw.where(is_valid_key(F.col(key)))
        .select(*cleaned_columns)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_id = copies.groupBy(id_column).agg(
        F.sum("_copies").alias("_valid"), F.count(F.lit(1)).alias("_clean")
    )
    totals = per_id.agg(
        F.coalesce(F.sum("_valid"), F.lit(0)).cast("bigint").alias("valid_id_rows"),
        F.coalesce(F.sum("_clean"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.count_if(F.col("_clean") > 1).alias("repeated_ids"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        "valid_id_rows",
        "clean_rows",
        (F.col("valid_id_rows") - F.col("clean_rows")).alias("collapsed_rows"),
        "repeated_ids",
    )


PADDED_KEY_COLUMNS = (
    ("raw_users", "account_id", "account"),
    ("raw_subscriptions", "account_id", "account"),
    ("raw_events", "account_id", "account"),
    ("raw_events", "user_id", "user"),
)


def padded_key_repairs(raw: dict[str, DataFrame], account_ids: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Padded reference values, how many trimming repairs, and how many match nothing.

    ``account_ids`` and ``user_ids`` hold the distinct clean ids (column ``_ref``).
    """
    frames = []
    for table, column, target in PADDED_KEY_COLUMNS:
        value = F.col(column)
        per_key = (
            raw[table]
            .select(
                trim_spaces(value).alias("_ref"),
                (value.isNotNull() & (value != trim_spaces(value))).alias("_padded"),
            )
            .groupBy("_ref")
            .agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_padded").alias("_padded_rows"))
        )
        refs = (account_ids if target == "account" else user_ids).withColumn("_known", F.lit(True))
        matched = per_key.join(refs, "_ref", "left")
        known = F.coalesce(F.col("_known"), F.lit(False))
        frames.append(
            matched.agg(
                F.coalesce(F.sum("_padded_rows"), F.lit(0)).cast("bigint").alias("padded_rows"),
                F.coalesce(F.sum(F.when(known, F.col("_padded_rows"))), F.lit(0)).cast("bigint").alias("repaired_rows"),
                F.coalesce(F.sum(F.when(~known, F.col("_rows"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        )
    return _union(frames)


def ghost_user_list(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Ghost users of known accounts, with the account name and the cleaned email."""
    ghosts = users.where("is_ghost_user").select("account_id", "user_id", "email").distinct()
    return ghosts.join(accounts.select("account_id", "account_name"), "account_id", "inner").select(
        "account_id", "account_name", "user_id", "email"
    )


def event_resend_audit(raw_events: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """Exact copies and resends (same record, later arrival) among raw meeting rows."""
    content = list(RAW_COLUMNS["raw_events"])
    exact = raw_events.groupBy(*content, arrival).agg(F.count(F.lit(1)).alias("_copies"))
    per_event = exact.groupBy(*content).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    totals = per_event.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("distinct_events"),
    )
    return totals.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("_distinct_rows")).alias("exact_copy_rows"),
        (F.col("_distinct_rows") - F.col("distinct_events")).alias("resent_rows"),
        "distinct_events",
    )


def account_duplicate_resolution(raw_accounts: DataFrame) -> DataFrame:
    """For ids on several raw records: how many, how many distinct, which won, and whether they conflict."""
    cols = list(RAW_COLUMNS["raw_accounts"])
    body = [c for c in cols if c != "account_id"]
    valid = raw_accounts.where(is_valid_key(F.col("account_id"))).withColumn(
        "_key", trim_spaces(F.col("account_id"))
    )
    exact = valid.groupBy("_key", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    stats = exact.groupBy("_key").agg(
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_raw_rows"),
        F.count_distinct(F.struct(*body)).alias("_trimmed_versions"),
    ).where(F.col("raw_rows") >= 2)
    winners = winning_account_records(raw_accounts).select(
        "_key", *[F.col(c).alias(f"winning_{c}") for c in body]
    )
    return stats.join(winners, "_key", "inner").select(
        F.col("_key").alias("account_id"),
        "raw_rows",
        "distinct_raw_rows",
        *[f"winning_{c}" for c in body],
        (F.col("_trimmed_versions") > 1).alias("conflicting"),
    )


def quarantined_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw rows whose own id is missing or a placeholder, unchanged, labeled with their table."""
    return {
        table: invalid_key_rows(df, RAW_KEYS[table]).withColumn("source_table", F.lit(table))
        for table, df in raw.items()
    }


def quarantine_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per table and offending raw id text."""
    return _union(
        df.groupBy("source_table", F.col(RAW_KEYS[table]).alias("raw_key")).agg(F.count(F.lit(1)).alias("rows"))
        for table, df in quarantined.items()
    )


def orphan_references(account_ids: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Rows of each cleaned child table whose account_id matches no clean account.

    ``account_ids`` holds the clean account ids in column ``account_id``.
    """
    known = account_ids.select("account_id", F.lit(True).alias("_known"))
    frames = []
    for name, child in children.items():
        per_id = child.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
        matched = per_id.join(known, "account_id", "left")
        orphan = ~F.coalesce(F.col("_known"), F.lit(False))
        frames.append(
            matched.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count_if(orphan & F.col("account_id").isNotNull()).alias("orphan_account_ids"),
            ).select(F.lit(name).alias("child_table"), "*")
        )
    return _union(frames)


PROFILE_PLACEHOLDERS = ("null", "n/a", "unknown", "never")


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, blanks, placeholders, padded and distinct values of every raw text column.

    Each table is unpivoted to (column, value) pairs and counted per pair
    first, so repeated values combine map-side before the shuffle.
    """
    frames = []
    for table, df in raw.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        pairs = df.select(*text_cols).unpivot([], text_cols, "column_name", "value")
        per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        v = F.col("value")
        frames.append(
            per_value.groupBy("column_name").agg(
                F.sum("_n").cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(v.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_values"),
                F.coalesce(F.sum(F.when(v.isNotNull() & (F.trim(v) == ""), F.col("_n"))), F.lit(0))
                .cast("bigint").alias("blank_values"),
                F.coalesce(
                    F.sum(F.when(F.lower(F.trim(v)).isin(*PROFILE_PLACEHOLDERS), F.col("_n"))), F.lit(0)
                ).cast("bigint").alias("placeholder_values"),
                F.coalesce(F.sum(F.when(v.isNotNull() & (v != F.trim(v)), F.col("_n"))), F.lit(0))
                .cast("bigint").alias("padded_values"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(frames)


def staging_row_audit(raw: dict[str, DataFrame], identity: dict[str, list[Column]]) -> DataFrame:
    """Rows read, rejected for an invalid key, removed as duplicates, and kept, per raw table.

    ``identity`` lists, per table, the columns on which staging keeps one row each.  Every table is
    read once: its rows are counted per identity, with all rejected rows under NULL.
    """
    frames = []
    for table, df in raw.items():
        row = F.when(is_valid_key(F.col(RAW_KEYS[table])), F.struct(*identity[table]))
        copies = df.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        rejected = F.when(F.col("_row").isNull(), F.col("_n"))
        totals = copies.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce(F.sum(rejected), F.lit(0)).cast("bigint").alias("invalid_key_rows"),
            F.count("_row").alias("staged_rows"),
        )
        frames.append(
            totals.select(
                F.lit(table).alias("source_table"),
                "raw_rows",
                "invalid_key_rows",
                (F.col("raw_rows") - F.col("invalid_key_rows") - F.col("staged_rows")).alias("duplicate_rows_removed"),
                "staged_rows",
            )
        )
    return _union(frames)


# ---------------------------------------------------------------- per-value rule tables

def value_mapping(df: DataFrame, column: str, raw_name: str, outputs: dict[str, Column], with_rows: bool) -> DataFrame:
    """Apply cleaning rules once per distinct raw value of ``column``.

    ``outputs`` maps output names to expressions over ``column``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")] if with_rows else [F.count(F.lit(1)).alias("_n")]
    distinct = df.groupBy(column).agg(*aggs)
    cols = [F.col(column).alias(raw_name), *[e.alias(n) for n, e in outputs.items()]]
    if with_rows:
        cols.append(F.col("rows"))
    return distinct.select(*cols)


def multi_column_values(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct (source_column, raw_value) over several raw columns; names read 'table.column'."""
    frames = [
        df.select(F.lit(f"{table}.{column}").alias("source_column"), F.col(column).alias("raw_value"))
        .groupBy("source_column", "raw_value").agg(F.count(F.lit(1)).alias("_n"))
        for table, df, column in sources
    ]
    return _union(frames).select("source_column", "raw_value")
