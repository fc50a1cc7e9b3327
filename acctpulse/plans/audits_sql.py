"""DuckDB SQL for the data-quality audits and per-value rule tables, used to check the Spark jobs."""

from __future__ import annotations

from acctpulse.functions import rules
from acctpulse.plans import staging_sql as s
from acctpulse.plans.summaries_sql import with_summaries
from acctpulse.sources.schemas import RAW_COLUMNS, RAW_KEYS

# Placeholder sets per raw column: (column, texts, compared lower-cased).
PLACEHOLDER_COLUMNS = {
    "raw_accounts": [
        ("industry", rules.INDUSTRY_PLACEHOLDERS, True),
        ("created_at", rules.DATE_PLACEHOLDERS, False),
        ("account_size", rules.NUMBER_PLACEHOLDERS, False),
    ],
    "raw_users": [
        ("email", rules.EMAIL_PLACEHOLDERS, True),
        ("role", rules.LABEL_PLACEHOLDERS, True),
        ("created_at", rules.DATE_PLACEHOLDERS, False),
        ("last_active_date", rules.GHOST_TEXTS, True),
    ],
    "raw_subscriptions": [
        ("plan_type", rules.LABEL_PLACEHOLDERS, True),
        ("add_ons", rules.LIST_PLACEHOLDERS, False),
        ("start_date", rules.DATE_PLACEHOLDERS, False),
        ("monthly_cost", rules.NUMBER_PLACEHOLDERS, False),
        ("status", rules.LABEL_PLACEHOLDERS, True),
    ],
    "raw_events": [
        ("event_type", rules.LABEL_PLACEHOLDERS, True),
        ("event_date", rules.DATE_PLACEHOLDERS, False),
        ("duration_mins", rules.NUMBER_PLACEHOLDERS, False),
        ("participants_count", rules.NUMBER_PLACEHOLDERS, False),
        ("features_used", rules.LIST_PLACEHOLDERS, False),
    ],
}


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _placeholder_sql(col: str, texts, folded: bool) -> str:
    probe = f"lower({s.trim_sql(col)})" if folded else s.trim_sql(col)
    return f"{col} IS NOT NULL AND {probe} IN ({_quoted(texts)})"


SENTINEL_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw_value, count(*) AS rows "
    f"FROM {table} WHERE {_placeholder_sql(col, texts, folded)} GROUP BY {col}"
    for table, cols in PLACEHOLDER_COLUMNS.items()
    for col, texts, folded in cols
)

_CHILDREN = (("raw_users", "stg_users", "user_id"), ("raw_subscriptions", "stg_subscriptions", "subscription_id"),
             ("raw_events", "stg_events", "event_id"))

CLEANED_DUPLICATE_ROWS_SQL = with_summaries(
    "\nUNION ALL\n".join(
        f"""SELECT '{raw}' AS table_name, v.n AS valid_id_rows, c.n AS clean_rows, v.n - c.n AS collapsed_rows,
    r.n AS repeated_ids
FROM (SELECT count(*) AS n FROM {raw} WHERE {s.valid_key_sql(key)}) v,
    (SELECT count(*) AS n FROM {stg}) c,
    (SELECT count(*) AS n FROM (SELECT {key} FROM {stg} GROUP BY {key} HAVING count(*) > 1) rep) r"""
        for raw, stg, key in _CHILDREN
    )
)

_PADDED = (("raw_users", "account_id", "stg_accounts", "account_id"),
           ("raw_subscriptions", "account_id", "stg_accounts", "account_id"),
           ("raw_events", "account_id", "stg_accounts", "account_id"),
           ("raw_events", "user_id", "stg_users", "user_id"))


def _padded_sql(table: str, col: str, ref: str, ref_col: str) -> str:
    t = s.trim_sql(col)
    known = f"{t} IN (SELECT {ref_col} FROM {ref})"
    padded = f"({col} IS NOT NULL AND {col} <> {t})"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"count(*) FILTER (WHERE {padded}) AS padded_rows, "
        f"count(*) FILTER (WHERE {padded} AND {known}) AS repaired_rows, "
        f"count(*) FILTER (WHERE {t} IS NULL OR NOT {known}) AS unmatched_rows FROM {table}"
    )


PADDED_KEY_REPAIRS_SQL = with_summaries("\nUNION ALL\n".join(_padded_sql(*p) for p in _PADDED))

GHOST_USER_LIST_SQL = with_summaries(
    """SELECT DISTINCT u.account_id, a.account_name, u.user_id, u.email
FROM stg_users u JOIN stg_accounts a ON u.account_id = a.account_id
WHERE u.is_ghost_user"""
)

EVENT_RESEND_AUDIT_SQL = f"""SELECT r.n AS raw_rows, r.n - d10.n AS exact_copy_rows, d10.n - d9.n AS resent_rows,
    d9.n AS distinct_events
FROM (SELECT count(*) AS n FROM raw_events) r,
    (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM raw_events) x) d10,
    (SELECT count(*) AS n FROM (SELECT DISTINCT {', '.join(RAW_COLUMNS['raw_events'])} FROM raw_events) y) d9"""

_ACC = RAW_COLUMNS["raw_accounts"]
_BODY = [c for c in _ACC if c != "account_id"]

ACCOUNT_DUPLICATE_RESOLUTION_SQL = f"""WITH valid AS (
    SELECT *, {s.trim_sql('account_id')} AS k FROM raw_accounts WHERE {s.valid_key_sql('account_id')}
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY k ORDER BY {s.size_rank_sql('account_size')} DESC, created_at DESC NULLS LAST,
            account_name ASC NULLS LAST, industry ASC NULLS LAST, account_size ASC NULLS LAST) AS rn
    FROM valid
),
counts AS (SELECT k, count(*) AS raw_rows FROM valid GROUP BY k HAVING count(*) >= 2),
full_versions AS (SELECT k, count(*) AS n FROM (SELECT DISTINCT {', '.join(_ACC)}, k FROM valid) x GROUP BY k),
trimmed_versions AS (SELECT k, count(*) AS n FROM (SELECT DISTINCT {', '.join(_BODY)}, k FROM valid) y GROUP BY k)
SELECT c.k AS account_id, c.raw_rows, f.n AS distinct_raw_rows,
    {', '.join(f'w.{c} AS winning_{c}' for c in _BODY)},
    t.n > 1 AS conflicting
FROM counts c
JOIN full_versions f ON c.k = f.k
JOIN trimmed_versions t ON c.k = t.k
JOIN ranked w ON c.k = w.k AND w.rn = 1"""

QUARANTINE_INVALID_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source_table, {key} AS raw_key, count(*) AS rows FROM {table} "
    f"WHERE NOT {s.valid_key_sql(key)} GROUP BY {key}"
    for table, key in RAW_KEYS.items()
)

ORPHAN_REFERENCES_SQL = with_summaries(
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS child_table, count(*) AS total_rows,
    count(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM stg_accounts))
        AS orphan_rows,
    count(DISTINCT account_id) FILTER (WHERE account_id NOT IN (SELECT account_id FROM stg_accounts))
        AS orphan_account_ids
FROM {stg}"""
        for name, stg in (("clean_users", "stg_users"), ("clean_subscriptions", "stg_subscriptions"),
                          ("clean_events", "stg_events"))
    )
)


def _profile_sql(table: str, col: str) -> str:
    t = s.trim_sql(col)
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {col} IS NULL) AS null_values, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND {t} = '') AS blank_values, "
        f"count(*) FILTER (WHERE lower({t}) IN ('null', 'n/a', 'unknown', 'never')) AS placeholder_values, "
        f"count(*) FILTER (WHERE {col} <> {t}) AS padded_values, "
        f"count(DISTINCT {col}) AS distinct_values FROM {table}"
    )


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, col) for table, cols in RAW_COLUMNS.items() for col in cols
)

STAGING_ROW_AUDIT_SQL = with_summaries(
    "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS source_table, r.n AS raw_rows, i.n AS invalid_key_rows,
    r.n - i.n - c.n AS duplicate_rows_removed, c.n AS staged_rows
FROM (SELECT count(*) AS n FROM {table}) r,
    (SELECT count(*) AS n FROM {table} WHERE NOT {s.valid_key_sql(RAW_KEYS[table])}) i,
    (SELECT count(*) AS n FROM {stg}) c"""
        for table, stg in (("raw_accounts", "stg_accounts"), ("raw_users", "stg_users"),
                           ("raw_subscriptions", "stg_subscriptions"), ("raw_events", "stg_events"))
    )
)

DEDUP_FUNNEL_SQL = f"""SELECT count(*) AS raw_rows,
    count(*) FILTER (WHERE {s.valid_key_sql('account_id')}) AS valid_id_rows,
    count(DISTINCT CASE WHEN {s.valid_key_sql('account_id')} THEN {s.trim_sql('account_id')} END)
        AS distinct_accounts
FROM raw_accounts"""

CLEAN_ACCOUNT_NAMES_SQL = f"""SELECT account_name AS raw_account_name,
    {s.title_sql(s.trim_sql('account_name'))} AS account_name
FROM (SELECT DISTINCT account_name FROM raw_accounts) names"""


def _label_table_sql(table: str, col: str, synonyms, placeholders=rules.LABEL_PLACEHOLDERS) -> str:
    return (
        f"SELECT {col} AS raw_{col}, {s.label_sql(col, synonyms, placeholders)} AS {col}, count(*) AS rows "
        f"FROM {table} GROUP BY {col}"
    )


CANONICAL_INDUSTRY_SQL = _label_table_sql(
    "raw_accounts", "industry", rules.INDUSTRY_SYNONYMS, rules.INDUSTRY_PLACEHOLDERS
)
CANONICAL_ROLE_SQL = _label_table_sql("raw_users", "role", rules.ROLE_SYNONYMS)
CANONICAL_PLAN_SQL = _label_table_sql("raw_subscriptions", "plan_type", rules.PLAN_SYNONYMS)
CANONICAL_STATUS_SQL = _label_table_sql("raw_subscriptions", "status", rules.STATUS_SYNONYMS)
CANONICAL_EVENT_TYPE_SQL = _label_table_sql("raw_events", "event_type", rules.EVENT_TYPE_SYNONYMS)


def _values_sql(columns) -> str:
    return "\nUNION\n".join(
        f"SELECT '{table}.{col}' AS source_column, {col} AS raw_value FROM {table}" for table, col in columns
    )


NORMALIZE_DATES_SQL = f"""SELECT source_column, raw_value, {s.date_sql('raw_value')} AS parsed_date
FROM ({_values_sql([('raw_accounts', 'created_at'), ('raw_users', 'created_at'),
                    ('raw_users', 'last_active_date'), ('raw_subscriptions', 'start_date'),
                    ('raw_events', 'event_date')])}) v"""

BOUNDED_INTEGERS_SQL = f"""SELECT source_column, raw_value,
    CASE WHEN source_column = 'raw_accounts.account_size'
        THEN {s.bounded_int_sql('raw_value', rules.MAX_ACCOUNT_SEATS)}
        ELSE {s.bounded_int_sql('raw_value', rules.MAX_PARTICIPANTS)} END AS value
FROM ({_values_sql([('raw_accounts', 'account_size'), ('raw_events', 'participants_count')])}) v"""

BOUNDED_DECIMALS_SQL = f"""SELECT source_column, raw_value, {s.bounded_decimal_sql('raw_value')} AS value
FROM ({_values_sql([('raw_subscriptions', 'monthly_cost'), ('raw_events', 'duration_mins')])}) v"""

CLEAN_EMAILS_SQL = f"""SELECT email AS raw_email, {s.email_sql('email')} AS email
FROM (SELECT DISTINCT email FROM raw_users) e"""

FLAG_GHOST_USERS_SQL = f"""SELECT last_active_date AS raw_last_active_date,
    {s.ghost_sql('last_active_date')} AS is_ghost_user
FROM (SELECT DISTINCT last_active_date FROM raw_users) g"""

NORMALIZE_ADDONS_SQL = f"""SELECT add_ons AS raw_add_ons, {s.list_sql('add_ons', False)} AS add_ons,
    {', '.join(f"{s.like_flag_sql('add_ons', p)} AS {n}" for n, p in rules.ADDON_PATTERNS.items())}
FROM (SELECT DISTINCT add_ons FROM raw_subscriptions) a"""

NORMALIZE_FEATURES_SQL = f"""SELECT features_used AS raw_features_used,
    {s.list_sql('features_used', True)} AS features_used,
    {', '.join(f"{s.like_flag_sql('features_used', p)} AS {n}" for n, p in rules.FEATURE_PATTERNS.items())},
    {s.list_placeholder_sql('features_used')} AS is_basic_meeting
FROM (SELECT DISTINCT features_used FROM raw_events) f"""
