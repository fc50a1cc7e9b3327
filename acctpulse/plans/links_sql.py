"""DuckDB SQL for the email-domain account groups, used to check the Spark job."""

from __future__ import annotations

from acctpulse.plans.summaries_sql import SUMMARY_CTES

EMAIL_DOMAIN_ACCOUNT_LINKS_SQL = f"""WITH RECURSIVE {SUMMARY_CTES},
edges AS (
    SELECT DISTINCT u.account_id AS acc, split_part(u.email, '@', -1) AS dom
    FROM stg_users u JOIN stg_accounts a ON u.account_id = a.account_id
    WHERE u.email IS NOT NULL
),
links AS (SELECT DISTINCT e1.acc AS a, e2.acc AS b FROM edges e1 JOIN edges e2 ON e1.dom = e2.dom),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
groups AS (SELECT a, min(b) AS component_id, count(DISTINCT b) AS component_size FROM reach GROUP BY a)
SELECT s.account_id, coalesce(g.component_id, s.account_id) AS component_id,
    coalesce(g.component_size, 1) AS component_size
FROM stg_accounts s LEFT JOIN groups g ON s.account_id = g.a"""
