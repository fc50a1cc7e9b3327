"""DuckDB SQL for the portfolio and operational reports, used to check the Spark jobs."""

from __future__ import annotations

from acctpulse.plans.staging_sql import EVENT_CLEAN_SELECT, valid_key_sql
from acctpulse.plans.summaries_sql import ratio_sql, with_summaries


def mean2_sql(x: str) -> str:
    """Exact mean of a two-place decimal column, rounded to two places."""
    return ratio_sql(f"CAST(sum({x}) * 100 AS HUGEINT)", f"count({x}) * 100")


PORTFOLIO_SEAT_UTILIZATION_SQL = with_summaries(
    f"""SELECT {mean2_sql('seat_utilization_pct')} AS avg_seat_utilization_pct,
    count(seat_utilization_pct) AS accounts_measured,
    count(*) FILTER (WHERE seat_utilization_pct IS NULL) AS accounts_without_seats
FROM user_summary"""
)

UNDERUTILIZED_ACCOUNTS_SQL = with_summaries(
    """SELECT account_id, account_name, licensed_seats, active_users, ghost_users, seat_utilization_pct,
    CAST(licensed_seats - active_users AS BIGINT) AS unused_seats
FROM user_summary WHERE is_underutilized_seats"""
)


MONTHLY_ACCOUNT_USAGE_SQL = with_summaries(
    f"""SELECT account_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_hosts,
    CAST(sum(duration_mins) AS DECIMAL(28,6)) AS total_duration_mins,
    {ratio_sql("count(*) FILTER (WHERE is_basic_meeting)", "count(*)", 100)} AS basic_meeting_pct
FROM stg_events
WHERE event_date IS NOT NULL AND account_id IN (SELECT account_id FROM stg_accounts)
GROUP BY account_id, CAST(date_trunc('month', event_date) AS DATE)"""
)

SUBSCRIPTION_STARTS_BY_MONTH_SQL = with_summaries(
    """SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, plan_type, status,
    count(*) AS subscriptions, count(DISTINCT account_id) AS distinct_accounts
FROM stg_subscriptions WHERE start_date IS NOT NULL
GROUP BY CAST(date_trunc('month', start_date) AS DATE), plan_type, status"""
)

TOP_HOSTS_PER_ACCOUNT_SQL = with_summaries(
    """SELECT account_id, rank_no, user_id, events FROM (
    SELECT account_id, user_id, events,
        CAST(row_number() OVER (PARTITION BY account_id ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank_no
    FROM (
        SELECT account_id, user_id, count(*) AS events FROM stg_events
        WHERE event_date IS NOT NULL AND user_id IS NOT NULL
            AND account_id IN (SELECT account_id FROM stg_accounts)
        GROUP BY account_id, user_id
    ) per_host
) ranked WHERE rank_no <= 3"""
)

LATE_EVENT_ARRIVALS_SQL = with_summaries(
    f"""SELECT account_id,
    count(*) FILTER (WHERE delay_days > 1) AS late_events,
    CAST(max(delay_days) AS INTEGER) AS max_delay_days,
    count(*) AS dated_events
FROM (
    SELECT account_id, date_diff('day', event_date, CAST(timezone('UTC', arrived_at) AS DATE)) AS delay_days
    FROM (
        SELECT * EXCLUDE (ingested_at), min(ingested_at) AS arrived_at FROM (
            SELECT {EVENT_CLEAN_SELECT}, ingested_at FROM raw_events WHERE {valid_key_sql('event_id')}
        ) cleaned
        GROUP BY ALL
    ) arrivals
    WHERE event_date IS NOT NULL AND account_id IN (SELECT account_id FROM stg_accounts)
) delays
GROUP BY account_id
HAVING count(*) FILTER (WHERE delay_days > 1) > 0"""
)

UNDATED_EVENTS_SQL = with_summaries(
    """SELECT account_id, count(*) FILTER (WHERE event_date IS NULL) AS undated_events,
    count(*) AS total_clean_events
FROM stg_events WHERE account_id IN (SELECT account_id FROM stg_accounts)
GROUP BY account_id HAVING count(*) FILTER (WHERE event_date IS NULL) > 0"""
)

DAILY_USAGE_SQL = f"""SELECT event_date, event_type, count(*) AS events,
    CAST(sum(duration_mins) AS DECIMAL(28,6)) AS total_duration_mins,
    count(DISTINCT account_id) AS accounts
FROM (
    SELECT * EXCLUDE (ingested_at), min(ingested_at) AS arrived_at FROM (
        SELECT {EVENT_CLEAN_SELECT}, ingested_at FROM raw_events WHERE {valid_key_sql('event_id')}
    ) cleaned
    GROUP BY ALL
) arrivals
WHERE event_date IS NOT NULL
    AND CAST(timezone('UTC', arrived_at) AS DATE) < event_date + INTERVAL 8 DAY
GROUP BY event_date, event_type"""


HOST_CONCENTRATION_SQL = with_summaries(
    f"""SELECT account_id, count(*) AS hosts, CAST(sum(events) AS BIGINT) AS hosted_events,
    max(user_id) FILTER (WHERE rn = 1) AS top_host,
    max(events) AS top_host_events,
    {ratio_sql("max(events)", "sum(events)", 100)} AS top_host_share_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY events DESC, user_id ASC) AS rn
    FROM (
        SELECT account_id, user_id, count(*) AS events FROM stg_events
        WHERE event_date IS NOT NULL AND user_id IS NOT NULL
            AND account_id IN (SELECT account_id FROM stg_accounts)
        GROUP BY account_id, user_id
    ) per_host
) ranked
GROUP BY account_id"""
)

ADDON_USAGE_TREND_SQL = with_summaries(
    f"""SELECT account_id, addon, month, events, addon_events,
    {ratio_sql("addon_events", "events", 100)} AS addon_event_pct,
    avg_participants_per_event,
    coalesce(CASE addon WHEN 'webinar' THEN addon_events = 0
        WHEN 'large_meeting' THEN avg_participants_per_event < 50
        ELSE {ratio_sql("addon_events", "events", 100)} < 10 END, true) AS below_bar
FROM (
    SELECT m.account_id, o.addon, m.month, m.events,
        CASE o.addon WHEN 'webinar' THEN m.webinars WHEN 'large_meeting' THEN m.large_meetings
            ELSE m.recorded END AS addon_events,
        m.avg_participants_per_event
    FROM (
        SELECT account_id, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS events,
            count(*) FILTER (WHERE event_type = 'Webinar') AS webinars,
            count(*) FILTER (WHERE participants_count >= 50) AS large_meetings,
            count(*) FILTER (WHERE used_recording) AS recorded,
            {ratio_sql("sum(participants_count)", "count(participants_count)")} AS avg_participants_per_event
        FROM stg_events
        WHERE event_date IS NOT NULL AND account_id IN (SELECT account_id FROM stg_accounts)
        GROUP BY account_id, CAST(date_trunc('month', event_date) AS DATE)
    ) m
    JOIN (
        SELECT account_id, 'webinar' AS addon FROM subscription_rollup WHERE has_webinar_addon
        UNION ALL SELECT account_id, 'large_meeting' FROM subscription_rollup WHERE has_large_meeting_addon
        UNION ALL SELECT account_id, 'cloud_recording' FROM subscription_rollup WHERE has_cloud_recording_addon
    ) o ON o.account_id = m.account_id
) t"""
)

USER_ACTIVATION_COHORTS_SQL = with_summaries(
    f"""SELECT signup_month, count(*) AS users,
    count(*) FILTER (WHERE NOT is_ghost_user) AS active_users,
    count(*) FILTER (WHERE is_ghost_user) AS ghost_users,
    count(*) FILTER (WHERE hosted) AS hosting_users,
    {ratio_sql("count(*) FILTER (WHERE NOT is_ghost_user)", "count(*)", 100)} AS active_pct,
    {ratio_sql("count(*) FILTER (WHERE hosted)", "count(*)", 100)} AS hosting_pct
FROM (
    SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS signup_month, u.is_ghost_user,
        EXISTS (SELECT 1 FROM stg_events e WHERE e.event_date IS NOT NULL
            AND e.account_id = u.account_id AND e.user_id = u.user_id) AS hosted
    FROM stg_users u
    WHERE u.account_id IN (SELECT account_id FROM stg_accounts)
) flagged
GROUP BY signup_month"""
)


ROLE_USAGE_SQL = with_summaries(
    f"""SELECT u.role, count(*) AS users, count(h.events) AS hosting_users,
    {ratio_sql("count(h.events)", "count(*)", 100)} AS hosting_pct,
    CAST(coalesce(sum(h.events), 0) AS BIGINT) AS hosted_events,
    sum(h.minutes) AS hosted_minutes,
    {ratio_sql("coalesce(sum(h.recorded), 0)", "coalesce(sum(h.events), 0)", 100)} AS recording_pct,
    {ratio_sql("coalesce(sum(h.shared), 0)", "coalesce(sum(h.events), 0)", 100)} AS screen_share_pct
FROM (SELECT DISTINCT account_id, user_id, role FROM stg_users) u
LEFT JOIN (
    SELECT account_id, user_id, count(*) AS events, sum(duration_mins) AS minutes,
        count(*) FILTER (WHERE used_recording) AS recorded,
        count(*) FILTER (WHERE used_screen_share) AS shared
    FROM stg_events WHERE event_date IS NOT NULL AND user_id IS NOT NULL
    GROUP BY account_id, user_id
) h ON u.account_id = h.account_id AND u.user_id = h.user_id
WHERE u.account_id IN (SELECT account_id FROM stg_accounts)
GROUP BY u.role"""
)

_HOST_MONTHS = """(
    SELECT DISTINCT account_id, user_id, CAST(date_trunc('month', event_date) AS DATE) AS month
    FROM stg_events WHERE event_date IS NOT NULL AND user_id IS NOT NULL
)"""

HOST_RETENTION_SQL = with_summaries(
    f"""SELECT m.account_id, m.month, m.hosts, coalesce(p.hosts, 0) AS prev_month_hosts, m.retained_hosts,
    {ratio_sql("m.retained_hosts", "coalesce(p.hosts, 0)", 100)} AS retention_pct
FROM (
    SELECT c.account_id, c.month, count(*) AS hosts, count(b.user_id) AS retained_hosts
    FROM {_HOST_MONTHS} c
    LEFT JOIN {_HOST_MONTHS} b ON b.account_id = c.account_id AND b.user_id = c.user_id
        AND b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
    GROUP BY c.account_id, c.month
) m
LEFT JOIN (SELECT account_id, month, count(*) AS hosts FROM {_HOST_MONTHS} h GROUP BY account_id, month) p
    ON p.account_id = m.account_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
WHERE m.account_id IN (SELECT account_id FROM stg_accounts)"""
)
