"""DuckDB SQL for the per-account rollups and summaries, used to check the Spark jobs.

Means and percentages are rounded half away from zero with one exact integer
division, as the Spark jobs do: DuckDB's decimal division returns a double.
"""

from __future__ import annotations

from acctpulse.plans.staging_sql import STAGING_CTES


def ratio_sql(numer: str, denom: str, multiplier: int = 1) -> str:
    """round(multiplier * numer / denom, 2) for integer operands; NULL unless denom > 0."""
    return (
        f"CASE WHEN ({denom}) > 0 THEN CAST(CAST((({numer}) * {200 * multiplier} + ({denom})) "
        f"// (2 * ({denom})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END"
    )


USER_ROLLUP_CTE = """
user_rollup AS (
    SELECT account_id,
        count(*) AS total_users,
        count(*) FILTER (WHERE NOT is_ghost_user) AS active_users,
        count(*) FILTER (WHERE is_ghost_user) AS ghost_users,
        max(last_active_date) AS most_recent_user_activity
    FROM stg_users
    GROUP BY account_id
)"""

SUBSCRIPTION_ROLLUP_CTE = """
subscription_rollup AS (
    SELECT account_id,
        max(plan_type) AS plan_type,
        max(monthly_cost) AS monthly_cost,
        max(start_date) AS subscription_start_date,
        bool_or(has_webinar_addon) AS has_webinar_addon,
        bool_or(has_large_meeting_addon) AS has_large_meeting_addon,
        bool_or(has_cloud_recording_addon) AS has_cloud_recording_addon,
        CAST(CAST(bool_or(has_webinar_addon) AS INTEGER) + CAST(bool_or(has_large_meeting_addon) AS INTEGER)
            + CAST(bool_or(has_cloud_recording_addon) AS INTEGER) AS INTEGER) AS total_addons
    FROM stg_subscriptions
    WHERE status = 'Active'
    GROUP BY account_id
)"""

EVENT_ROLLUP_CTE = f"""
event_partials AS (
    SELECT account_id,
        count(*) AS total_events,
        count(DISTINCT user_id) AS unique_hosts,
        count(*) FILTER (WHERE event_type = 'Meeting') AS meeting_count,
        count(*) FILTER (WHERE event_type = 'Webinar') AS webinar_count,
        CAST(sum(duration_mins) AS DECIMAL(28,6)) AS total_duration_mins,
        CAST(sum(duration_mins) * 1000000 AS HUGEINT) AS duration_micros,
        count(duration_mins) AS duration_n,
        CAST(sum(participants_count) AS BIGINT) AS total_participants,
        count(participants_count) AS participants_n,
        count(*) FILTER (WHERE used_screen_share) AS screen_share_usage_count,
        count(*) FILTER (WHERE used_recording) AS recording_usage_count,
        count(*) FILTER (WHERE used_breakout_rooms) AS breakout_rooms_usage_count,
        count(*) FILTER (WHERE used_polling) AS polling_usage_count,
        count(*) FILTER (WHERE is_basic_meeting) AS basic_meeting_count,
        min(event_date) AS first_event_date,
        max(event_date) AS last_event_date
    FROM stg_events
    WHERE event_date IS NOT NULL
    GROUP BY account_id
),
event_rollup AS (
    SELECT account_id, total_events, unique_hosts, meeting_count, webinar_count,
        total_duration_mins,
        {ratio_sql('duration_micros', 'duration_n * 1000000')} AS avg_duration_mins,
        total_participants,
        {ratio_sql('total_participants', 'participants_n')} AS avg_participants_per_event,
        screen_share_usage_count, recording_usage_count, breakout_rooms_usage_count,
        polling_usage_count, basic_meeting_count,
        {ratio_sql('screen_share_usage_count', 'total_events', 100)} AS screen_share_usage_pct,
        {ratio_sql('recording_usage_count', 'total_events', 100)} AS recording_usage_pct,
        {ratio_sql('breakout_rooms_usage_count', 'total_events', 100)} AS breakout_rooms_usage_pct,
        {ratio_sql('basic_meeting_count', 'total_events', 100)} AS basic_meeting_pct,
        first_event_date, last_event_date
    FROM event_partials
)"""

USER_SUMMARY_CTE = f"""
user_summary AS (
    SELECT a.account_id, a.account_name, a.industry,
        a.created_at AS account_created_at,
        a.account_size AS licensed_seats,
        coalesce(u.total_users, 0) AS total_users,
        coalesce(u.active_users, 0) AS active_users,
        coalesce(u.ghost_users, 0) AS ghost_users,
        u.most_recent_user_activity,
        {ratio_sql('coalesce(u.active_users, 0)', 'a.account_size', 100)} AS seat_utilization_pct,
        coalesce(a.account_size > 0 AND 2 * coalesce(u.active_users, 0) < a.account_size, false)
            AS is_underutilized_seats
    FROM stg_accounts a LEFT JOIN user_rollup u ON a.account_id = u.account_id
)"""

SUBSCRIPTION_FEATURES_CTE = """
subscription_features AS (
    SELECT a.account_id, a.account_name, a.industry,
        a.account_size AS licensed_seats,
        coalesce(s.plan_type, 'No Active Plan') AS plan_type,
        s.monthly_cost,
        s.subscription_start_date,
        coalesce(s.has_webinar_addon, false) AS has_webinar_addon,
        coalesce(s.has_large_meeting_addon, false) AS has_large_meeting_addon,
        coalesce(s.has_cloud_recording_addon, false) AS has_cloud_recording_addon,
        CAST(coalesce(s.total_addons, 0) AS INTEGER) AS total_addons,
        (coalesce(s.plan_type, 'No Active Plan') = 'Enterprise' OR coalesce(s.total_addons, 0) > 0)
            AS has_premium_features
    FROM stg_accounts a LEFT JOIN subscription_rollup s ON a.account_id = s.account_id
)"""

EVENT_USAGE_CTE = """
event_usage AS (
    SELECT a.account_id, a.account_name, a.industry,
        a.account_size AS licensed_seats,
        coalesce(e.total_events, 0) AS total_events,
        coalesce(e.unique_hosts, 0) AS unique_hosts,
        coalesce(e.meeting_count, 0) AS meeting_count,
        coalesce(e.webinar_count, 0) AS webinar_count,
        coalesce(e.total_duration_mins, 0)::DECIMAL(28,6) AS total_duration_mins,
        coalesce(e.avg_duration_mins, 0)::DECIMAL(18,2) AS avg_duration_mins,
        coalesce(e.total_participants, 0) AS total_participants,
        coalesce(e.avg_participants_per_event, 0)::DECIMAL(18,2) AS avg_participants_per_event,
        coalesce(e.screen_share_usage_count, 0) AS screen_share_usage_count,
        coalesce(e.recording_usage_count, 0) AS recording_usage_count,
        coalesce(e.breakout_rooms_usage_count, 0) AS breakout_rooms_usage_count,
        coalesce(e.polling_usage_count, 0) AS polling_usage_count,
        coalesce(e.basic_meeting_count, 0) AS basic_meeting_count,
        coalesce(e.screen_share_usage_pct, 0)::DECIMAL(18,2) AS screen_share_usage_pct,
        coalesce(e.recording_usage_pct, 0)::DECIMAL(18,2) AS recording_usage_pct,
        coalesce(e.breakout_rooms_usage_pct, 0)::DECIMAL(18,2) AS breakout_rooms_usage_pct,
        coalesce(e.basic_meeting_pct, 0)::DECIMAL(18,2) AS basic_meeting_pct,
        e.first_event_date, e.last_event_date,
        coalesce(e.basic_meeting_pct, 0) >= 90 AS is_basic_usage_only
    FROM stg_accounts a LEFT JOIN event_rollup e ON a.account_id = e.account_id
)"""

SUMMARY_CTES = ",".join(
    [
        STAGING_CTES,
        USER_ROLLUP_CTE,
        SUBSCRIPTION_ROLLUP_CTE,
        EVENT_ROLLUP_CTE,
        USER_SUMMARY_CTE,
        SUBSCRIPTION_FEATURES_CTE,
        EVENT_USAGE_CTE,
    ]
)


def with_summaries(select: str) -> str:
    """A full query: staging and summary CTEs followed by ``select``."""
    return f"WITH {SUMMARY_CTES}\n{select}"


USER_ROLLUP_SQL = with_summaries("SELECT * FROM user_rollup")
SUBSCRIPTION_ROLLUP_SQL = with_summaries("SELECT * FROM subscription_rollup")
EVENT_COUNTS_SQL = with_summaries(
    "SELECT account_id, total_events, meeting_count, webinar_count FROM event_rollup"
)
UNIQUE_HOSTS_SQL = with_summaries("SELECT account_id, unique_hosts FROM event_rollup")
USAGE_VOLUME_SQL = with_summaries(
    "SELECT account_id, total_duration_mins, avg_duration_mins, total_participants, "
    "avg_participants_per_event FROM event_rollup"
)
FEATURE_USAGE_COUNTS_SQL = with_summaries(
    "SELECT account_id, screen_share_usage_count, recording_usage_count, breakout_rooms_usage_count, "
    "polling_usage_count, basic_meeting_count FROM event_rollup"
)
FEATURE_USAGE_PCTS_SQL = with_summaries(
    "SELECT account_id, screen_share_usage_pct, recording_usage_pct, breakout_rooms_usage_pct, "
    "basic_meeting_pct FROM event_rollup"
)
ACTIVITY_SPAN_SQL = with_summaries("SELECT account_id, first_event_date, last_event_date FROM event_rollup")
ACCOUNT_USER_SUMMARY_SQL = with_summaries("SELECT * FROM user_summary")
ACCOUNT_SUBSCRIPTION_FEATURES_SQL = with_summaries("SELECT * FROM subscription_features")
ACCOUNT_EVENT_USAGE_SQL = with_summaries("SELECT * FROM event_usage")
SEAT_UTILIZATION_SQL = with_summaries(
    "SELECT account_id, licensed_seats, active_users, seat_utilization_pct, is_underutilized_seats "
    "FROM user_summary"
)
PREMIUM_ACCOUNTS_SQL = with_summaries(
    "SELECT account_id, plan_type, total_addons FROM subscription_features WHERE has_premium_features"
)
BASIC_USAGE_ONLY_SQL = with_summaries(
    "SELECT account_id, total_events, basic_meeting_pct FROM event_usage WHERE is_basic_usage_only"
)
ENGAGEMENT_LEVEL_SQL = with_summaries(
    "SELECT account_id, CASE WHEN total_events = 0 THEN 'Inactive' WHEN total_events < 10 THEN 'Low' "
    "WHEN total_events < 50 THEN 'Medium' ELSE 'High' END AS engagement_level FROM event_usage"
)
