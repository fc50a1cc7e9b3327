"""Folded tables hold what their batches wrote, and a batch opens few folders however many came before."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acctpulse.sources.folded import FoldedTable


def add_up(rows):
    return rows.groupBy("day", "k").agg(F.sum("n").alias("n"))


def test_reads_equal_the_sum_of_all_earlier_batches(spark, tmp_path):
    table = FoldedTable(spark, str(tmp_path), StructType.fromDDL("k string, n long, day string"), "day", every=3)
    written = []
    for batch in range(11):
        rows = [(k, batch, day) for k in "ab" for day in (f"d{batch // 4}", "late")] if batch != 4 else []
        for _ in range(2 if batch in (5, 6) else 1):  # some batches are redone
            table.write(spark.createDataFrame(rows, "k string, n long, day string"), batch, add_up)
        written.append(rows)
        for parts in (["late", "d1", "never"], None):
            want = {}
            for k, n, day in sum(written, []):
                if parts is None or day in parts:
                    want[day, k] = want.get((day, k), 0) + n
            assert {(r.day, r.k): r.n for r in add_up(table.read(parts, batch + 1)).collect()} == want
    assert table.read_all().count() == sum(map(len, written))
    files = table.read(["d0"], 11).inputFiles()
    assert {os.path.relpath(f.removeprefix("file://"), tmp_path).split("/")[0] for f in files} <= {"folded", "rows"}
    assert len({os.path.dirname(f) for f in files if "/folded/" in f}) == 1
