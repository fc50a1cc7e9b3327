"""Audits of raw deliveries on made-up rows, with counts worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acctpulse.plans import audits, staging
from acctpulse.sources.schemas import raw_schema


def rows_of(table):
    rows = [tuple(r) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def raw(spark):
    rows = {
        "raw_accounts": [
            ("A1", "Acme", "Unknown", "2024-01-01", "10"), (" A1", "ACME Inc", "tech", "2024-01-02", "20"), ("A1", "Acme", "Unknown", "2024-01-01", "10"),
            ("A2", "Bolt", "retail", "N/A", "n/a"), ("A2 ", "Bolt", "retail", "N/A", "n/a"), ("A3", None, " ", "unknown", None), ("N/A", "Lost", None, "", "5"),
        ],
        "raw_users": [
            ("U1", " A1 ", "a@x.example", "Host", "2024-01-01", "never"), ("U1", "A1", "A@x.example", "host", "2024-01-01", "Never"),
            ("U2", "A7", " test@ ", None, None, "2024-02-01"), ("U2", "A2", "b@x.example", None, None, None), (None, " A9", None, None, None, None),
        ],
        "raw_subscriptions": [("S1", "A2\t", "pro", "null", "NULL", "10", "active"), ("S1", "A2\t", "Pro", "NULL", "N/A", "10.0", "Active ")],
        "raw_events": [
            ("E1", "A1", "U1 ", "meeting", "2024-01-01", "30", "4", "chat", None), ("E1", "A1", "U1 ", "meeting", "2024-01-01", "30", "4", "chat", None),
            ("E1", "A1", "U1", "Meeting", "01/01/2024", "30", "4", "chat", None), ("E2", None, " U8", None, "Unknown", None, None, None, None),
        ],
    }
    tables = {name: spark.createDataFrame(r, raw_schema(name)) for name, r in rows.items()}
    # The first meeting came twice at one time and is sent again later.
    again = tables["raw_events"].limit(1).withColumn("ingested_at", F.lit("2024-01-05").cast("timestamp"))
    return tables | {"raw_events": tables["raw_events"].unionByName(again)}


def test_sentinel_nulls(raw):
    got = {r[:3]: r[3] for r in map(tuple, audits.sentinel_nulls(raw).collect())}
    accounts = {k[1:]: n for k, n in got.items() if k[0] == "raw_accounts"}
    # 'unknown' and 'n/a' in lower case are no placeholders of dates and numbers.
    assert accounts == {("industry", "Unknown"): 2, ("industry", " "): 1, ("created_at", "N/A"): 2, ("created_at", ""): 1}
    assert {k[1:]: n for k, n in got.items() if k[0] == "raw_users"} == {
        ("email", " test@ "): 1, ("last_active_date", "never"): 1, ("last_active_date", "Never"): 1,
    }
    assert got[("raw_subscriptions", "add_ons", "null")] == 1 and got[("raw_events", "event_date", "Unknown")] == 1


def test_cleaned_duplicate_rows(raw):
    count = lambda table, columns, names, key: rows_of(audits.cleaned_duplicate_rows(raw[table], columns, names, key, table))
    assert count("raw_users", staging.clean_user_columns(), staging.CLEAN_USER_COLUMNS, "user_id") == {("raw_users", 4, 3, 1, 1)}
    assert count("raw_events", staging.clean_event_columns(), staging.CLEAN_EVENT_COLUMNS, "event_id") == {("raw_events", 5, 2, 3, 0)}


def test_padded_key_repairs(spark, raw):
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "_ref string")
    # A tab is no padding, so A2 with a tab matches nothing.
    assert rows_of(audits.padded_key_repairs(raw, ids("A1", "A2", "A3"), ids("U1", "U2"))) == {
        ("raw_users", "account_id", 2, 1, 2), ("raw_subscriptions", "account_id", 0, 0, 2),
        ("raw_events", "account_id", 0, 0, 1), ("raw_events", "user_id", 4, 3, 1),
    }


def test_ghost_user_list(spark):
    accounts = spark.createDataFrame([("A1", "Acme"), ("A2", None)], "account_id string, account_name string")
    users = spark.createDataFrame(
        [("A1", "U1", "a@x.example", True), ("A1", "U1", "a@x.example", True), ("A1", "U2", None, False), ("A2", "U3", None, True), ("A9", "U4", None, True)],
        "account_id string, user_id string, email string, is_ghost_user boolean")
    assert rows_of(audits.ghost_user_list(accounts, users)) == {("A1", "Acme", "U1", "a@x.example"), ("A2", None, "U3", None)}


def test_event_resend_audit(raw):
    # Five rows: one exact copy, one sent again, and three different records.
    assert rows_of(audits.event_resend_audit(raw["raw_events"])) == {(5, 1, 1, 3)}


def test_account_duplicate_resolution(raw):
    # The largest account wins; A2's rows differ in their padding only.
    assert rows_of(audits.account_duplicate_resolution(raw["raw_accounts"])) == {
        ("A1", 3, 2, "ACME Inc", "tech", "2024-01-02", "20", True), ("A2", 2, 2, "Bolt", "retail", "N/A", "n/a", False),
    }


def test_orphan_references(spark, raw):
    known = spark.createDataFrame([("A1",), ("A2",)], "account_id string")
    children = {"clean_users": staging.clean_users(raw["raw_users"]), "clean_events": staging.clean_events(raw["raw_events"])}
    # A missing account id is an orphan, but no id.
    assert rows_of(audits.orphan_references(known, children)) == {("clean_users", 3, 1, 1), ("clean_events", 2, 1, 0)}


def test_raw_column_profile(raw):
    got = {r[1]: r[2:] for r in map(tuple, audits.raw_column_profile({"raw_accounts": raw["raw_accounts"]}).collect())}
    assert got == {
        "account_id": (7, 0, 0, 1, 2, 6), "account_name": (7, 1, 0, 0, 0, 4), "industry": (7, 1, 1, 2, 1, 4),
        "created_at": (7, 0, 1, 3, 0, 5), "account_size": (7, 1, 0, 2, 0, 4),
    }


def test_dedup_funnel(raw, tmp_path):
    from acctpulse import jobs

    raw["raw_accounts"].write.parquet(str(tmp_path / "raw_accounts.parquet"))
    assert rows_of(jobs.dedup_funnel(raw["raw_accounts"].sparkSession, str(tmp_path))) == {(7, 6, 3)}
