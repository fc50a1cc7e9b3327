"""Readers of the raw exports: Parquet drops and headered CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acctpulse.sources.schemas import RAW_COLUMNS, raw_schema, text_schema

# Token that never occurs in the data; it lets a quoted empty CSV field stay ''
# while an unquoted empty field becomes NULL.
_UNUSED_NULL_TOKEN = "\u0000__acctpulse_null__\u0000"
CORRUPT_COLUMN = "_corrupt_record"


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table inside a delivery folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema (no inference)."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(source_dir, name))


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four raw tables of a delivery, keyed by table name."""
    return {name: read_raw(spark, source_dir, name) for name in RAW_COLUMNS}


def load_raw_csv(
    spark: SparkSession,
    path: str,
    columns,
    blank_as_null: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Load a headered CSV export as text, exactly as delivered.

    Padding, case, sentinels and quoted commas, quotes and line breaks are kept.
    A quoted empty field stays '' and an unquoted empty field is NULL (or ''
    when ``blank_as_null`` is false).  Returns ``(rows, rejected)``: rows whose
    field count differs from the header are set aside in ``rejected``, with
    their raw line in ``raw_line``, instead of being padded or cut.
    """
    schema = text_schema(columns).add(CORRUPT_COLUMN, "string")
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("emptyValue", "")
    )
    reader = reader.option("nullValue", _UNUSED_NULL_TOKEN if blank_as_null else "")
    parsed = reader.csv(path)
    # Always true, but it makes Spark read a data column: it refuses plans that read the corrupt-record
    # column alone, as counting rows would.
    reads_data = F.coalesce(F.left(F.col(columns[0]), F.lit(0)), F.lit("")) == ""
    good = parsed.where(F.col(CORRUPT_COLUMN).isNull() & reads_data).select(*columns)
    if not blank_as_null:
        good = good.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    # Rejected rows keep their partly parsed fields next to the raw line.
    rejected = parsed.where(F.col(CORRUPT_COLUMN).isNotNull() & reads_data).select(
        *columns, F.col(CORRUPT_COLUMN).alias("raw_line")
    )
    return good, rejected


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a text table as headered CSV: '' quoted, NULL as an empty unquoted field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def record_text(df: DataFrame, columns, source_table: str) -> DataFrame:
    """One text record per row: fields joined by U+001F, NULL written as U+0000."""
    fields = [F.coalesce(F.col(c), F.lit("\u0000")) for c in columns]
    return df.select(
        F.lit(source_table).alias("source_table"),
        F.concat_ws("\u001f", *fields).alias("record"),
    )


def write_typed_csv(df: DataFrame, path: str) -> None:
    """Write a typed table as headered CSV files with plain decimals and ISO dates, replacing earlier ones."""
    write_raw_csv(df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]), path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what ``write_typed_csv`` wrote, each column in its type; a row that can't be read is an error."""
    rows, rejected = load_raw_csv(spark, path, schema.fieldNames())
    if not rejected.isEmpty():
        raise ValueError(f"malformed rows in {path}")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
