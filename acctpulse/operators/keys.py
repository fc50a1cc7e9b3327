"""Key validation and deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.functions.text import is_valid_key


def drop_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose own id is usable (see ``is_valid_key``)."""
    return df.where(is_valid_key(F.col(key)))


def invalid_key_rows(df: DataFrame, key: str) -> DataFrame:
    """The rows ``drop_invalid_keys`` sets aside."""
    return df.where(~is_valid_key(F.col(key)))


def best_row_per_key(df: DataFrame, key: Column, ordering: Sequence[Column], name: str = "_key") -> DataFrame:
    """Keep the first row per ``key`` under ``ordering``; the key is added as ``name``.

    ``row_number() == 1`` lets Spark apply a group limit before the shuffle,
    so a key held by many rows sends at most one row per input partition.
    """
    w = Window.partitionBy(name).orderBy(*ordering)
    return (
        df.withColumn(name, key)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def gather_copies(rows: DataFrame, key: str) -> DataFrame:
    """Cleaned rows dealt over tasks by their id, so that all copies of a row lie in one task.

    Few rows have copies.  Looking for them where rows are read would hold nearly a whole input split in
    memory, or spill it, and shuffle no less.
    """
    return rows.repartition(key)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows that are identical in every column collapse to one."""
    return df.distinct()


def with_known_key(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``known``, looked up after ``rows`` has been worked out.

    An inner join with distinct keys: Spark can move a semi-join below the aggregations of ``rows``.  All that
    they add up would then be shuffled by ``key`` first, and every step would run, and take memory, in the same tasks.
    """
    return rows.join(known.select(key).distinct(), key)
