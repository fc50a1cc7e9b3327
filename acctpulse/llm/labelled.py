"""Labelled documents for training: a fixed held-out share and a bounded sample of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns from; null ids don't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, column: str, folds: int = 5, fold: int = 0) -> DataFrame:
    """(doc_id, label) of the labelled documents outside the held-out fold.

    A document with several labels counts as the highest.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    return known.groupBy("doc_id").agg(F.max(column).alias("label"))


def sample_labels(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``training_labels``, chosen by their ids alone."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
