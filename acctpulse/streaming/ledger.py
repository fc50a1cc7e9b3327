"""Ledger of cleaned meeting rows already seen, kept across batches and restarts.

Each batch appends the cleaned rows that no earlier batch produced, with
their first arrival time, under ``batch_id=<id>/event_month=<month>``.  Their keys
are also kept per month in a folded table.  A batch reads only the keys of the
months it touches and only from earlier batches, so its cost does not grow with their
number, and replaying it after a failure gives the same result.  Months keep the folders
of a batch few, also when its meetings spread over years.

Rows are compared by a stored 32-byte key, the SHA-256 of the row's JSON
form (JSON keeps NULL apart from '' and needs no delimiter), so the state
side of the comparison reads two narrow columns instead of every cleaned
column.  Two different rows would have to collide in SHA-256 to be mistaken
for each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType, TimestampType

from acctpulse.functions.parse import parse_date
from acctpulse.operators.keys import drop_invalid_keys
from acctpulse.plans.staging import CLEAN_EVENT_COLUMNS, clean_events_with_arrival
from acctpulse.sources import sinks
from acctpulse.sources.folded import FoldedTable

UNDATED = "undated"


def ledger_schema(clean_schema: StructType) -> StructType:
    """Schema of ledger rows: the cleaned columns, first arrival, row key and the month partition."""
    return StructType(
        list(clean_schema.fields)
        + [StructField("arrived_at", TimestampType()), StructField("row_key", BinaryType()),
           StructField("event_month", StringType())]
    )


def _event_month(day: Column) -> Column:
    return F.coalesce(F.concat(F.lit("m"), F.date_format(day, "yyyy-MM")), F.lit(UNDATED)).alias("event_month")


def row_key():
    """SHA-256 of the cleaned columns' JSON form, as 32 bytes."""
    return F.unhex(F.sha2(F.to_json(F.struct(*CLEAN_EVENT_COLUMNS)), 256))


def new_clean_rows(spark: SparkSession, ledger_dir: str, raw_batch: DataFrame, batch_id: int) -> DataFrame:
    """Cleaned rows of ``raw_batch`` that no earlier batch produced, stored into the ledger.

    Returns the stored new rows (read back, so later steps do not recompute them).
    """
    # One row per touched month, from one raw column: bounded by the calendar, not by the data.
    held = drop_invalid_keys(raw_batch, "event_id").select(_event_month(parse_date(F.col("event_date"))))
    months = [r.event_month for r in held.distinct().collect()]
    cleaned = clean_events_with_arrival(raw_batch).select(
        *CLEAN_EVENT_COLUMNS, "arrived_at", row_key().alias("row_key"), _event_month(F.col("event_date"))
    )
    schema = ledger_schema(StructType([cleaned.schema[c] for c in CLEAN_EVENT_COLUMNS]))
    keys = ["event_month", "row_key"]
    known = FoldedTable(spark, f"{ledger_dir}-keys", StructType([schema[c] for c in keys]), "event_month")
    fresh = cleaned.join(known.read(months, batch_id).select(*keys), keys, "left_anti")
    sinks.write_batch_partition(fresh, ledger_dir, batch_id, partition_by=("event_month",))
    stored = sinks.read_batches(spark, ledger_dir, StructType([*schema]).add("batch_id", "integer"), batch_id, batch_id + 1)
    known.write(stored.select(*keys), batch_id, lambda rows: rows)
    return stored


def ledger_rows(spark: SparkSession, ledger_dir: str, clean_schema: StructType) -> DataFrame:
    """Every cleaned row stored so far, each once."""
    return sinks.read_batches_before(spark, ledger_dir, ledger_schema(clean_schema), None)
