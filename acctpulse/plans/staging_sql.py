"""DuckDB SQL that restates the staging rules, used to check the Spark jobs.

The raw tables are expected as views named ``raw_accounts``, ``raw_users``,
``raw_subscriptions`` and ``raw_events``.  ``STAGING_CTES`` defines the four
cleaned tables as common table expressions; each query constant selects from
them.  Fragments are rendered by small helpers so every rule reads once.
"""

from __future__ import annotations

from acctpulse.functions import rules


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def trim_sql(x: str) -> str:
    """Trim spaces only."""
    return f"trim({x}, ' ')"


def title_sql(x: str) -> str:
    """Title case: upper-case each character that starts a letter/digit run, lower-case the rest."""
    return (
        f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substr({x}, i - 1, 1), '[\\p{{L}}\\p{{N}}]') "
        f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), '')"
    )


def valid_key_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND {trim_sql(x)} NOT IN ({_quoted(rules.INVALID_KEY_TEXTS)}))"


def label_sql(x: str, synonyms: dict, placeholders=rules.LABEL_PLACEHOLDERS) -> str:
    p = f"lower({trim_sql(x)})"
    branches = [f"WHEN {x} IS NULL OR {p} IN ({_quoted(placeholders)}) THEN NULL"]
    by_label: dict[str, list[str]] = {}
    for spelling, label in synonyms.items():
        by_label.setdefault(label, []).append(spelling)
    for label, spellings in by_label.items():
        branches.append(f"WHEN {p} IN ({_quoted(spellings)}) THEN '{label}'")
    return "CASE " + " ".join(branches) + f" ELSE {title_sql(trim_sql(x))} END"


DATE_SHAPES = (
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
    ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
)


def date_sql(x: str) -> str:
    branches = " ".join(
        f"WHEN regexp_full_match({x}, '{shape}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE)"
        for shape, fmt in DATE_SHAPES
    )
    no_year_zero = f"NOT (regexp_matches({x}, '^0000[-/]') OR regexp_matches({x}, '[-/]0000$'))"
    return f"CASE WHEN {no_year_zero} THEN CASE {branches} END END"


def _digits(x: str) -> str:
    return f"ltrim({x}, '0')"


def bounded_int_sql(x: str, upper: int) -> str:
    d = _digits(x)
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]+') AND length({d}) BETWEEN 1 AND {len(str(upper))} "
        f"AND TRY_CAST({d} AS INTEGER) BETWEEN 1 AND {upper} THEN TRY_CAST({d} AS INTEGER) END"
    )


def size_rank_sql(x: str) -> str:
    d = _digits(x)
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]+') AND length({d}) BETWEEN 1 AND 10 "
        f"AND TRY_CAST({d} AS BIGINT) <= 2147483647 THEN TRY_CAST({d} AS BIGINT) ELSE 0 END"
    )


def bounded_decimal_sql(x: str, upper: int = rules.MAX_DECIMAL) -> str:
    v = f"TRY_CAST({x} AS DECIMAL(18,6))"
    return (
        f"CASE WHEN regexp_full_match({x}, '-?[0-9]+([.][0-9]*)?') AND {v} > 0 AND {v} <= {upper} "
        f"THEN {v} END"
    )


def email_sql(x: str) -> str:
    p = f"lower({trim_sql(x)})"
    return (
        f"CASE WHEN {x} IS NOT NULL AND {p} NOT IN ({_quoted(rules.EMAIL_PLACEHOLDERS)}) "
        f"AND {x} LIKE '%@%.%' THEN {p} END"
    )


def ghost_sql(x: str) -> str:
    return f"coalesce(lower({trim_sql(x)}) IN ({_quoted(rules.GHOST_TEXTS)}), false)"


def list_placeholder_sql(x: str) -> str:
    return f"({x} IS NULL OR {trim_sql(x)} IN ({_quoted(rules.LIST_PLACEHOLDERS)}))"


def list_sql(x: str, spaces_to_underscores: bool) -> str:
    t = f"lower({trim_sql(x)})"
    parts = [
        f"CASE WHEN {list_placeholder_sql(x)} THEN NULL",
        f"WHEN contains({x}, ';') THEN replace({t}, ';', ',')",
        f"WHEN contains({x}, '|') THEN replace(replace({t}, ' | ', ','), '|', ',')",
    ]
    if spaces_to_underscores:
        parts.append(f"WHEN contains({x}, ' ') THEN replace({t}, ' ', '_')")
    return " ".join(parts) + f" ELSE {t} END"


def like_flag_sql(x: str, pattern: str) -> str:
    return f"coalesce(lower({x}) LIKE '{pattern}', false)"


STG_ACCOUNTS = f"""
stg_accounts AS (
    SELECT
        k AS account_id,
        {title_sql(trim_sql('account_name'))} AS account_name,
        {label_sql('industry', rules.INDUSTRY_SYNONYMS, rules.INDUSTRY_PLACEHOLDERS)} AS industry,
        {date_sql('created_at')} AS created_at,
        {bounded_int_sql('account_size', rules.MAX_ACCOUNT_SEATS)} AS account_size
    FROM (
        SELECT *, {trim_sql('account_id')} AS k,
            row_number() OVER (
                PARTITION BY {trim_sql('account_id')}
                ORDER BY {size_rank_sql('account_size')} DESC, created_at DESC NULLS LAST,
                    account_name ASC NULLS LAST, industry ASC NULLS LAST, account_size ASC NULLS LAST
            ) AS rn
        FROM raw_accounts
        WHERE {valid_key_sql('account_id')}
    ) ranked
    WHERE rn = 1
)"""

STG_USERS = f"""
stg_users AS (
    SELECT DISTINCT
        {trim_sql('user_id')} AS user_id,
        {trim_sql('account_id')} AS account_id,
        {email_sql('email')} AS email,
        {label_sql('role', rules.ROLE_SYNONYMS)} AS role,
        {date_sql('created_at')} AS created_at,
        {date_sql('last_active_date')} AS last_active_date,
        {ghost_sql('last_active_date')} AS is_ghost_user
    FROM raw_users
    WHERE {valid_key_sql('user_id')}
)"""

STG_SUBSCRIPTIONS = f"""
stg_subscriptions AS (
    SELECT DISTINCT
        {trim_sql('subscription_id')} AS subscription_id,
        {trim_sql('account_id')} AS account_id,
        {label_sql('plan_type', rules.PLAN_SYNONYMS)} AS plan_type,
        {list_sql('add_ons', False)} AS add_ons,
        {like_flag_sql('add_ons', rules.ADDON_PATTERNS['has_webinar_addon'])} AS has_webinar_addon,
        {like_flag_sql('add_ons', rules.ADDON_PATTERNS['has_large_meeting_addon'])} AS has_large_meeting_addon,
        {like_flag_sql('add_ons', rules.ADDON_PATTERNS['has_cloud_recording_addon'])} AS has_cloud_recording_addon,
        {date_sql('start_date')} AS start_date,
        {bounded_decimal_sql('monthly_cost')} AS monthly_cost,
        {label_sql('status', rules.STATUS_SYNONYMS)} AS status
    FROM raw_subscriptions
    WHERE {valid_key_sql('subscription_id')}
)"""

EVENT_CLEAN_SELECT = f"""
        {trim_sql('event_id')} AS event_id,
        {trim_sql('account_id')} AS account_id,
        {trim_sql('user_id')} AS user_id,
        {label_sql('event_type', rules.EVENT_TYPE_SYNONYMS)} AS event_type,
        {date_sql('event_date')} AS event_date,
        {bounded_decimal_sql('duration_mins')} AS duration_mins,
        {bounded_int_sql('participants_count', rules.MAX_PARTICIPANTS)} AS participants_count,
        {list_sql('features_used', True)} AS features_used,
        {like_flag_sql('features_used', rules.FEATURE_PATTERNS['used_screen_share'])} AS used_screen_share,
        {like_flag_sql('features_used', rules.FEATURE_PATTERNS['used_recording'])} AS used_recording,
        {like_flag_sql('features_used', rules.FEATURE_PATTERNS['used_breakout_rooms'])} AS used_breakout_rooms,
        {like_flag_sql('features_used', rules.FEATURE_PATTERNS['used_polling'])} AS used_polling,
        {list_placeholder_sql('features_used')} AS is_basic_meeting"""

STG_EVENTS = f"""
stg_events AS (
    SELECT DISTINCT {EVENT_CLEAN_SELECT}
    FROM raw_events
    WHERE {valid_key_sql('event_id')}
)"""

STAGING_CTES = ",".join([STG_ACCOUNTS, STG_USERS, STG_SUBSCRIPTIONS, STG_EVENTS])


def with_staging(select: str) -> str:
    """A full query: the staging CTEs followed by ``select``."""
    return f"WITH {STAGING_CTES}\n{select}"


CLEAN_ACCOUNTS_SQL = with_staging("SELECT * FROM stg_accounts")
CLEAN_USERS_SQL = with_staging("SELECT * FROM stg_users")
CLEAN_SUBSCRIPTIONS_SQL = with_staging("SELECT * FROM stg_subscriptions")
CLEAN_EVENTS_SQL = with_staging("SELECT * FROM stg_events")
ACTIVE_SUBSCRIPTIONS_SQL = with_staging("SELECT * FROM stg_subscriptions WHERE status = 'Active'")
