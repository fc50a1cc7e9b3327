"""The meeting ledger keeps each cleaned row once, with its first arrival.

All ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from acctpulse.sources.schemas import raw_schema
from acctpulse.streaming.ledger import ledger_rows, new_clean_rows


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 9, 2, hour, 0, 0)


def _row(event_id, user_id, hour, date="2024-09-02", features="chat"):
    return (event_id, "ACC00000001", user_id, "Meeting", date, "30", "4", features, _at(hour))


def _batch(spark, rows):
    return spark.createDataFrame(rows, raw_schema("raw_events"))


def test_ledger_keeps_first_arrival_and_tells_null_from_text(spark):
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    first = _batch(spark, [
        _row("EVT00000000001", "USR000000001", 1),
        _row("EVT00000000002", "USR000000002", 1, date="NULL"),
    ])
    got0 = new_clean_rows(spark, ledger, first, 0)
    assert got0.count() == 2

    second = _batch(spark, [
        _row("EVT00000000001", "USR000000001", 5),          # resent: already stored
        _row("EVT00000000001", None, 6),                    # same meeting without a host: a new row
        _row("EVT00000000001", "USR000000001", 7, features=None),  # no features: a new row
        _row("EVT00000000002", "USR000000002", 8, date="N/A"),     # undated again: already stored
    ])
    got1 = new_clean_rows(spark, ledger, second, 1)
    new = {(r.user_id, r.features_used, r.arrived_at) for r in got1.collect()}
    assert new == {(None, "chat", _at(6)), ("USR000000001", None, _at(7))}

    # Replaying a batch after a failure stores the same rows again, not more.
    again = new_clean_rows(spark, ledger, second, 1)
    assert again.count() == 2

    stored = ledger_rows(spark, ledger, got0.select(*got0.columns[:13]).schema)
    assert stored.count() == 4
    firsts = {(r.event_id, r.user_id, r.features_used): r.arrived_at for r in stored.collect()}
    assert firsts[("EVT00000000001", "USR000000001", "chat")] == _at(1)


def test_a_batch_writes_one_folder_per_month(spark, tmp_path):
    days = [dt.date(2024, 9, 1) + dt.timedelta(n) for n in range(45)]
    rows = [_row(f"EVT{n:011}", "USR000000001", 1, date=day.isoformat()) for n, day in enumerate(days)]
    assert new_clean_rows(spark, str(tmp_path / "ledger"), _batch(spark, rows), 0).count() == 45
    for table in ("ledger/batch_id=0", "ledger-keys/rows/batch_id=0"):
        folders = {f for f in os.listdir(tmp_path / table) if "=" in f}
        assert folders == {"event_month=m2024-09", "event_month=m2024-10"}
