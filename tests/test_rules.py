"""Hand-worked cases of the cleaning, rollup and scoring rules.

Expected values were derived by reading the rules, independently of the SQL
restatement, so a misreading shared by both implementations shows up here.
All ids, names and email addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acctpulse.functions.lists import addon_columns, feature_columns
from acctpulse.functions.parse import bounded_decimal, bounded_int, parse_date
from acctpulse.functions import rules
from acctpulse.functions.text import canonical_label, clean_email, clean_name, ghost_flag, is_valid_key
from acctpulse.plans import scorecard as sc
from acctpulse.plans import staging, summaries
from acctpulse.sources.schemas import raw_schema


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_valid_keys(spark):
    assert _apply(spark, [" A1 ", "null", "NULL", "", None, " N/A "], is_valid_key) == [
        True, True, False, False, False, False,
    ]


def test_title_case(spark):
    got = _apply(spark, [" o'neil-SMITH llc ", "NextGen Labs", "N/A", "null", "ærøvik\tdata—aps", None], clean_name)
    assert got == ["O'Neil-Smith Llc", "Nextgen Labs", "N/A", "Null", "Ærøvik\tData—Aps", None]


def test_canonical_industry(spark):
    got = _apply(
        spark, ["fiance", "UNKNOWN", "real estate", " Health Care ", "", None, "helathcare"],
        lambda c: canonical_label(c, rules.INDUSTRY_SYNONYMS, rules.INDUSTRY_PLACEHOLDERS),
    )
    assert got == ["Finance", None, "Real Estate", "Healthcare", None, None, "Healthcare"]


def test_canonical_plan_and_role(spark):
    assert _apply(spark, ["Business", "enterprize", "free tier", "N/A"],
                  lambda c: canonical_label(c, rules.PLAN_SYNONYMS)) == ["Pro", "Enterprise", "Free Tier", None]
    assert _apply(spark, ["unknown", " HOST "], lambda c: canonical_label(c, rules.ROLE_SYNONYMS)) == [
        "Unknown", "Host",
    ]


def test_dates(spark):
    got = _apply(
        spark,
        ["06/02/2022", "11-09-2022", "2023/08/29", "2024-01-31", "2/3/2024", " 2024-01-01", "02/30/2024",
         "2024-13-01", "2024-01-01\n", "N/A", "0000-01-01", None],
        parse_date,
    )
    assert got == [
        dt.date(2022, 6, 2), dt.date(2022, 9, 11), dt.date(2023, 8, 29), dt.date(2024, 1, 31),
        None, None, None, None, None, None, None, None,
    ]


def test_bounded_integers(spark):
    got = _apply(
        spark,
        ["50000", "50001", "0", "-5", " 12", "12.0", "1,200", "4294967296", "0000012", "9" * 60, "N/A", ""],
        lambda c: bounded_int(c, rules.MAX_ACCOUNT_SEATS),
    )
    assert got == [50000, None, None, None, None, None, None, None, 12, None, None, None]


def test_bounded_decimals(spark):
    got = _apply(
        spark,
        ["10000", "12.", "10000.01", ".5", "1e3", "$450", " 250", "0", "-100", "30.5", "0.0000004", "1,250"],
        bounded_decimal,
    )
    assert got == [
        Decimal("10000"), Decimal("12"), None, None, None, None, None, None, None, Decimal("30.5"), None, None,
    ]


def test_emails(spark):
    got = _apply(spark, [" A@B.Co ", "a@b", "test@", "@.", "x@y.", "INVALID", None], clean_email)
    assert got == ["a@b.co", None, None, "@.", "x@y.", None, None]


def test_ghost_flag(spark):
    assert _apply(spark, ["Never", " never ", "", None, "soon", "2024-01-01", "N/A"], ghost_flag) == [
        True, True, True, False, False, False, True,
    ]


def test_feature_lists(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["screen share, polling", "a;b|c", "Screen-Share", "screenshare", None, "n/a", "N/A",
                        "no recording", "x | y|z", "Breakout_Rooms"]],
        "x string",
    )
    cols = feature_columns(F.col("x"))
    rows = df.select(*[e.alias(n) for n, e in cols.items()]).collect()
    assert [r.features_used for r in rows] == [
        "screen_share,_polling", "a,b|c", "screen-share", "screenshare", None, None, "n/a", "no_recording",
        "x,y,z", "breakout_rooms",
    ]
    assert [r.used_screen_share for r in rows] == [True, False, True, False, False, False, False, False, False, False]
    assert [r.used_recording for r in rows][7] is True
    assert [r.used_breakout_rooms for r in rows][9] is True
    assert [r.is_basic_meeting for r in rows] == [False, False, False, False, True, True, False, False, False, False]


def test_addon_flags(spark):
    df = spark.createDataFrame([("Webinar; Large Meeting",), ("Cloud-Recording",), ("none",), (None,)], "x string")
    cols = addon_columns(F.col("x"))
    rows = df.select(*[e.alias(n) for n, e in cols.items()]).collect()
    assert rows[0].add_ons == "webinar, large meeting"
    assert (rows[0].has_webinar_addon, rows[0].has_large_meeting_addon, rows[0].has_cloud_recording_addon) == (
        True, True, False,
    )
    assert rows[1].has_cloud_recording_addon and rows[1].add_ons == "cloud-recording"
    assert rows[3].add_ons is None and rows[3].has_webinar_addon is False


def _raw(spark, name, rows):
    schema = raw_schema(name)
    if name == "raw_events":
        stamp = dt.datetime(2024, 11, 1)
        rows = [tuple(r) + (stamp,) for r in rows]
    return spark.createDataFrame(rows, schema)


def test_account_dedup(spark):
    raw = _raw(spark, "raw_accounts", [
        ("ACC1", "big", "tech", "2020-01-01", "999999"),
        ("ACC1 ", "small", "tech", "2020-01-01", "40"),
        ("ACC2", "a", "retail", "2022/11/24", "10"),
        ("ACC2", "b", "retail", "03/02/2024", "10"),
        (" NULL", "x", "x", "x", "1"),
    ])
    got = {r.account_id: r for r in staging.clean_accounts(raw).collect()}
    assert set(got) == {"ACC1", "ACC2"}
    assert got["ACC1"].account_name == "Big" and got["ACC1"].account_size is None
    assert got["ACC2"].created_at == dt.date(2022, 11, 24)


def test_user_rows_that_differ_after_cleaning_stay(spark):
    raw = _raw(spark, "raw_users", [
        ("U1", "A", "u@x.io", "HOST", "2020-01-01", "2024-01-01"),
        ("U1", "A", "u@x.io", "host", "2020-01-01", "2024-01-01"),
        ("U1", "A", "u@x.io", "admin", "2020-01-01", "2024-01-01"),
    ])
    assert staging.clean_users(raw).count() == 2


def test_subscription_maxima_are_independent(spark):
    accounts = staging.clean_accounts(_raw(spark, "raw_accounts", [("A", "n", "tech", "2020-01-01", "10")]))
    subs = staging.clean_subscriptions(_raw(spark, "raw_subscriptions", [
        ("S1", "A", "Enterprise", None, "2021-01-01", "1414", "Active"),
        ("S2", "A", "Pro", None, "2022-01-01", "267", "active"),
        ("S3", "B", "", None, "2022-01-01", "1635", "Active"),
    ]))
    row = summaries.account_subscription_features(accounts, subs).collect()[0]
    assert (row.plan_type, row.monthly_cost) == ("Pro", Decimal("1414"))
    accounts_b = staging.clean_accounts(_raw(spark, "raw_accounts", [("B", "n", "tech", "2020-01-01", "10")]))
    row_b = summaries.account_subscription_features(accounts_b, subs).collect()[0]
    assert (row_b.plan_type, row_b.monthly_cost) == ("No Active Plan", Decimal("1635"))


def test_hosts_and_percentages(spark):
    accounts = staging.clean_accounts(_raw(spark, "raw_accounts", [("A", "n", "tech", "2020-01-01", "10")]))
    rows = [("E%d" % i, "A", "u1" if i < 2 else ("N/A" if i == 2 else None), "Meeting", "2024-07-01", "30", "5",
             "screen share" if i < 23 else None) for i in range(160)]
    events = staging.clean_events(_raw(spark, "raw_events", rows))
    row = summaries.account_event_usage(accounts, events).collect()[0]
    assert row.unique_hosts == 2
    assert row.screen_share_usage_pct == Decimal("14.38")
    assert row.basic_meeting_pct == Decimal("85.63")


def test_exact_ratio_versus_rounded_utilization(spark):
    accounts = staging.clean_accounts(_raw(spark, "raw_accounts", [("A", "n", "tech", "2020-01-01", "20001")]))
    users = staging.clean_users(_raw(spark, "raw_users", [
        ("U%d" % i, "A", None, "host", None, "2024-01-01") for i in range(10000)
    ]))
    row = summaries.account_user_summary(accounts, users).collect()[0]
    assert row.seat_utilization_pct == Decimal("50.00") and row.is_underutilized_seats is True


# (seats, active, plan, add-ons, events, basic) -> expected scorecard values.
SCORECARD_CASES = [
    ("199", 10, "Enterprise", "Webinar, Large Meeting, Cloud Recording", 9, 9,
     (Decimal(0), Decimal(80), Decimal(100), Decimal(80), "Low", "Critical", "Consolidate Seats")),
    ("10", 8, None, None, 0, 0,
     (None, Decimal(0), Decimal(0), Decimal(0), "Inactive", "Healthy", "Re-engage - No Usage")),
    ("N/A", 5, "Pro", "Webinar", 10, 0,
     (Decimal(25), Decimal(10), Decimal(0), None, "Medium", "Moderate", "Monitor")),
    ("10", 3, "Enterprise", None, 10, 9,
     (Decimal(25), Decimal(70), Decimal(100), Decimal(0), "Medium", "At Risk", "Feature Training")),
    ("10", 5, "Basic", None, 50, 0,
     (None, Decimal(0), Decimal(0), Decimal(0), "High", "Moderate", "Monitor")),
    ("10", 7, "Basic", None, 51, 0,
     (None, Decimal(0), Decimal(0), Decimal(0), "High", "Moderate", "Upgrade to Pro")),
    ("250", 100, "Pro", "Cloud Recording", 120, 0,
     (Decimal(25), Decimal(50), Decimal(50), Decimal(70), "High", "At Risk", "Upgrade to Enterprise")),
    ("100", 1, None, None, 1, 0,
     (None, Decimal(40), None, Decimal(0), "Low", "At Risk", "Consolidate Seats")),
]


def _scorecard_inputs(spark, copies: int = 1):
    accounts, users, subs, events = [], [], [], []
    for i, (seats, active, plan, addons, n_events, n_basic, _) in enumerate(SCORECARD_CASES):
        acc = f"ACC{i:08d}"
        accounts.append((acc, f"company {i}", "tech", "2020-01-01", seats))
        users += [(f"U{i}_{u}", acc, f"u{u}@c{i}.example", "host", "2021-01-01", "2024-09-01") for u in range(active)]
        if plan:
            subs.append((f"S{i}", acc, plan, addons, "2022-01-01", "100", "Active"))
        events += [
            (f"E{i}_{e}", acc, f"U{i}_0", "Meeting", "2024-07-01", "30", "5", None if e < n_basic else "screen share")
            for e in range(n_events)
        ]
    raw = {
        "raw_accounts": accounts, "raw_users": users, "raw_subscriptions": subs, "raw_events": events,
    }
    return {name: _raw(spark, name, rows * copies) for name, rows in raw.items()}


def _scorecard(raw):
    return sc.scorecard_from_clean(
        staging.clean_accounts(raw["raw_accounts"]),
        staging.clean_users(raw["raw_users"]),
        staging.clean_subscriptions(raw["raw_subscriptions"]),
        staging.clean_events(raw["raw_events"]),
    )


def test_whole_scorecard_rows(spark):
    card = _scorecard(_scorecard_inputs(spark))
    assert list(card.columns) == list(sc.SCORECARD_COLUMNS)
    got = {r.account_id: r for r in card.collect()}
    for i, case in enumerate(SCORECARD_CASES):
        r = got[f"ACC{i:08d}"]
        values = (
            r.feature_adoption_score, r.underutilization_severity_score, r.revenue_at_risk,
            r.expansion_opportunity_score, r.engagement_level, r.account_health_status, r.recommended_action,
        )
        assert values == case[-1], (i, values)
        assert r.active_users + r.ghost_users == r.total_users


def test_scorecard_ignores_copies_and_partitioning(spark):
    once = _scorecard(_scorecard_inputs(spark)).collect()
    raw = _scorecard_inputs(spark, copies=3)
    shuffled = {k: v.repartition(5) for k, v in raw.items()}
    assert sorted(once) == sorted(_scorecard(shuffled).collect())


@pytest.mark.parametrize("column", ["is_underutilized_seats", "has_premium_features", "is_basic_usage_only"])
def test_flags_never_null(spark, column):
    card = _scorecard(_scorecard_inputs(spark))
    assert card.where(F.col(column).isNull()).count() == 0


def test_title_case_keeps_characters_without_a_one_character_form(spark):
    from acctpulse.functions.text import title_case

    names = spark.createDataFrame([("\u00dfeta ABC",), ("\u0149ab",), ("\ufb01ne",), ("a\u0130B",)], "n string")
    assert [r[0] for r in names.select(title_case(names.n)).collect()] == ["\u00dfeta Abc", "\u0149ab", "\ufb01ne", "A\u0130b"]


def test_title_case_reads_letters_of_two_utf16_units_as_letters(spark):
    from acctpulse.functions.text import title_case

    names = spark.createDataFrame([("a\U00010428B c",), ("\U00010428\U00010400",), ("\U0001f600bC",)], "n string")
    assert [r[0] for r in names.select(title_case(names.n)).collect()] == ["A\U00010428b C", "\U00010400\U00010428", "\U0001f600Bc"]
