"""Reports over a small scorecard, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from acctpulse.operators import rollups
from acctpulse.plans import reports, summaries

CARD = """account_id string, industry string, account_health_status string, recommended_action string,
    revenue_at_risk decimal(18,2), monthly_cost decimal(18,2)"""


@pytest.fixture(scope="module")
def card(spark):
    # Made-up accounts.
    return spark.createDataFrame(
        [
            ("A1", "Retail", "Critical", "Call", Decimal("100.50"), Decimal(200)),
            ("A2", "Retail", "Critical", "Call", Decimal("0"), Decimal(300)),
            ("A3", "Retail", "Healthy", "None", None, None),
            ("A4", None, "At Risk", "Train", Decimal("10"), Decimal(50)),
        ],
        CARD,
    )


def test_action_plan(card):
    assert {tuple(r) for r in reports.action_plan(card).collect()} == {("Call", 2), ("None", 1), ("Train", 1)}


def test_portfolio_risk(card):
    row = reports.portfolio_risk(card).first()
    assert (row.annual_revenue_at_risk, row.total_accounts) == (Decimal(1326), 4)
    assert (row.accounts_with_revenue_at_risk, row.revenue_at_risk_share_pct) == (2, 50)
    assert (row.accounts_in_poor_health, row.poor_health_share_pct) == (3, 75)


def test_revenue_at_risk_by_industry(card):
    got = {tuple(r)[:5] for r in reports.revenue_at_risk_by_industry(card).collect()}
    assert got == {
        ("Retail", "Critical", 2, Decimal("100.5"), Decimal(500)),
        ("Retail", "Healthy", 1, None, None),
        (None, "At Risk", 1, Decimal(10), Decimal(50)),
    }


EVENT = """event_id string, account_id string, user_id string, event_type string, event_date string,
    duration_mins string, participants_count string, features_used string, ingested_at timestamp"""


def cleaned(spark, rows):
    from acctpulse.plans.staging import clean_events

    return clean_events(spark.createDataFrame([(*r, None) for r in rows], EVENT))


def test_sums_without_usable_values_are_zero(spark):
    # Made-up meetings: A1 has unusable figures, A2 usable ones, A3 none at all.
    events = cleaned(spark, [
        ("E1", "A1", "U1", "Meeting", "2024-07-01", "soon", "-1", "chat"),
        ("E2", "A2", "U2", "Meeting", "2024-07-01", "30", "4", "chat"),
        ("E3", "A2", "U2", "Meeting", "2024-07-02", "junk", "junk", "chat"),
    ])
    accounts = spark.createDataFrame(
        [(a, a, None, 10) for a in ("A1", "A2", "A3")], "account_id string, account_name string, industry string, account_size int")
    usage = {r.account_id: r for r in summaries.attach_event_usage(accounts, rollups.event_rollup(events)).collect()}
    figures = lambda a: (usage[a].total_duration_mins, usage[a].avg_duration_mins, usage[a].total_participants)
    assert figures("A1") == (0, 0, 0) and usage["A1"].total_events == 1
    assert figures("A2") == (30, 30, 4) and usage["A2"].total_events == 2
    assert figures("A3") == (0, 0, 0) and usage["A3"].total_events == 0


def test_a_user_on_two_rows_of_a_role_counts_once(spark):
    # Made-up users: U1 appears twice as a host, once as an admin.
    users = spark.createDataFrame(
        [("A1", "U1", "Host"), ("A1", "U1", "Host"), ("A1", "U1", "Admin"), ("A1", "U2", "Host")],
        "account_id string, user_id string, role string")
    events = cleaned(spark, [(f"E{i}", "A1", "U1", "Meeting", "2024-07-01", "30", "4", "chat") for i in range(3)])
    got = {r.role: (r.users, r.hosting_users, r.hosted_events) for r in reports.role_usage(users.select("account_id").distinct(), users, events).collect()}
    assert got == {"Host": (2, 1, 3), "Admin": (1, 1, 3)}


@pytest.fixture(scope="module")
def meetings(spark):
    # Made-up meetings: A1 has four hosts and one meeting without a host, A2 one host, A9 is no known account.
    hosts = ["U1"] * 3 + ["U2"] * 2 + ["U3"] * 2 + ["U4", None]
    rows = [(f"E{i}", "A1", u, "Meeting", "2024-07-01" if i % 2 else "2024-08-01", "30", "4", "recording") for i, u in enumerate(hosts)]
    rows += [("E20", "A2", "U1", "Webinar", "2024-07-05", "10", "4", None), ("E21", "A9", "U1", "Meeting", "2024-07-05", "10", "4", None)]
    rows += [("E22", "A2", "U5", "Meeting", "not a date", "10", "4", None), rows[0]]
    return cleaned(spark, rows).cache()


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([("A1",), ("A2",), ("A3",)], "account_id string")


def test_top_hosts(known, meetings):
    got = {tuple(r) for r in reports.top_hosts_per_account(known, meetings).collect()}
    assert got == {("A1", 1, "U1", 3), ("A1", 2, "U2", 2), ("A1", 3, "U3", 2), ("A2", 1, "U1", 1)}


def test_monthly_usage(known, meetings):
    got = {(r.account_id, str(r.month), r.total_events, r.unique_hosts, r.total_duration_mins, r.basic_meeting_pct)
           for r in reports.monthly_account_usage(known, meetings).collect()}
    assert got == {
        ("A1", "2024-07-01", 4, 4, 120, 0), ("A1", "2024-08-01", 5, 3, 150, 0), ("A2", "2024-07-01", 1, 1, 10, 100),
    }


def test_undated_meetings(known, meetings):
    rows = reports.undated_events(known, meetings).collect()
    assert [r.account_id for r in rows if r.undated_events] == ["A2"]


def test_staging_row_audit(spark):
    from pyspark.sql import functions as F

    from acctpulse.plans import audits

    # Made-up ids: one padded copy, one missing and one placeholder.
    raw = spark.createDataFrame([("A1",), (" A1 ",), ("A2",), (None,), ("N/A",)], "account_id string")
    got = audits.staging_row_audit({"raw_accounts": raw}, {"raw_accounts": [F.trim("account_id")]}).collect()
    assert [tuple(r) for r in got] == [("raw_accounts", 5, 2, 1, 2)]


def test_portfolio_cube(spark):
    # Made-up accounts; the missing industry is a group of its own, unlike a subtotal.
    card = spark.createDataFrame(
        [("Retail", "Pro", "Healthy", "Monitor", Decimal(10), Decimal("1.5"), Decimal("50.01")),
         ("Retail", "Basic", "Healthy", "Monitor", None, None, None),
         (None, "Pro", "Healthy", "Monitor", Decimal(5), Decimal(0), Decimal("50.02"))],
        "industry string, plan_type string, account_health_status string, recommended_action string, "
        "monthly_cost decimal(18,6), revenue_at_risk decimal(20,7), seat_utilization_pct decimal(18,2)")
    rows = reports.portfolio_cube(card).collect()
    by = lambda names: {tuple(r)[1:] for r in rows if r.dimensions == names}
    assert len({r.dimensions for r in rows}) == 16 and len({tuple(r)[:5] for r in rows}) == len(rows)
    assert all(sum(r.accounts for r in rows if r.dimensions == n) == 3 for n in {r.dimensions for r in rows})
    assert by("") == {(None, None, None, None, 3, Decimal(15), Decimal("1.5"), Decimal("50.02"))}
    assert by("industry") == {
        ("Retail", None, None, None, 2, Decimal(10), Decimal("1.5"), Decimal("50.01")),
        (None, None, None, None, 1, Decimal(5), Decimal(0), Decimal("50.02")),
    }
    assert ("Retail", "Basic", None, None, 1, None, None, None) in by("industry,plan_type")


def test_success_outreach_list(spark, meetings):
    # Made-up users: U1 hosts most but has no address, U2 and U3 tie, U4 never became active.
    card = spark.createDataFrame(
        [("A1", "Acme", "Train", "Healthy", Decimal(1)), ("A2", "Bolt", "Monitor", "Healthy", None), ("A3", "Core", "Call", "At Risk", None),
         ("A4", "Dune", "Call", "At Risk", None)],
        "account_id string, account_name string, recommended_action string, account_health_status string, revenue_at_risk decimal(20,7)")
    users = spark.createDataFrame(
        [("A1", "U1", None, False), ("A1", "U3", "c@x.example", False), ("A1", "U2", "z@x.example", False), ("A1", "U2", "b@x.example", False),
         ("A1", "U2", "b@x.example", False), ("A1", "U4", "d@x.example", True), ("A4", "U9", "e@x.example", False)],
        "account_id string, user_id string, email string, is_ghost_user boolean")
    got = {(r[0], *r[5:]) for r in reports.success_outreach_list(card, users, meetings).collect()}
    assert got == {("A1", "U2", "b@x.example", 2), ("A3", None, None, None), ("A4", "U9", "e@x.example", 0)}


def test_typed_csv_files_lose_nothing(spark, tmp_path):
    from acctpulse.sources.raw import read_typed_csv, write_typed_csv

    # Made-up names that spreadsheets and parsers trip over.
    names = ["", None, " pad ", "\ttab\t", "\\", '\\"', '"', 'say "x"', ",", ",a,", "\n", "a\nb\n", "\r", "a\r\nb", "é漢", "x\\", "#c", "null"]
    rows = [(n, i, Decimal("0"), i % 2 == 0, None if i % 3 else "last") for i, n in enumerate(names)]
    table = spark.createDataFrame(rows, "name string, n int, risk decimal(20,7), flag boolean, note string").selectExpr(
        "*", "date'2024-01-31' as day").repartition(3)
    path = str(tmp_path / "export")
    for _ in range(2):
        write_typed_csv(table, path)
    back = read_typed_csv(spark, path, table.schema)
    assert back.dtypes == table.dtypes and set(back.collect()) == set(table.collect()) and back.count() == len(rows)
    files = [p.read_text(encoding="utf-8") for p in (tmp_path / "export").glob("part-*")]
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "part-0.csv").write_text(files[0] + "only,two\n", encoding="utf-8")
    with pytest.raises(ValueError, match="malformed"):
        read_typed_csv(spark, str(tmp_path / "cut"), table.schema)
    assert all(f.startswith("name,n,risk,flag,note,day\n") for f in files) and "0.0000000" in files[0] and "2024-01-31" in files[0]
