"""Tables that grow batch by batch, yet cost each new batch the same to read.

Every batch writes its rows under its own number and the partitions they belong to.  After every few
batches the partitions that changed are folded: all their rows so far are combined and written once more.
An index says in which fold each partition was written last.  A reader of some partitions thus opens one
folder for each and those of the few batches since, however many came before.

Folds fall due by batch number alone and look at earlier batches only, so a batch that is redone after a
failure writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acctpulse.sources import sinks

FOLD_EVERY = 8


class FoldedTable:
    """Rows of ``schema`` under ``path``, divided by the text or integer column ``part``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: str, every: int = FOLD_EVERY):
        self.spark, self.path, self.part, self.every = spark, path, part, every
        self.schema = StructType(list(schema.fields))
        if "batch_id" not in schema.fieldNames():
            self.schema = self.schema.add("batch_id", "integer")

    def write(self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Store a batch's rows and, when it is time, fold what changed; ``combine`` shrinks rows to their sum."""
        sinks.write_batch_partition(rows, f"{self.path}/rows", batch_id, (self.part,))
        end = batch_id + 1
        if end % self.every:
            return
        recent = sinks.read_batches(self.spark, f"{self.path}/rows", self.schema, end - self.every, end)
        changed = [r[0] for r in recent.select(self.part).distinct().collect()]  # partitions, not keys
        # The fold before this one holds what came before the recent batches.
        so_far = self._folded(changed, end - self.every).unionByName(recent)
        sinks.write_batch_partition(combine(so_far).drop("batch_id"), f"{self.path}/folded", batch_id, (self.part,))
        index = self._index(end - self.every) | dict.fromkeys(changed, batch_id)
        if index:
            entries = self.spark.createDataFrame(list(index.items()), StructType([self.schema[self.part]]).add("fold", "integer"))
            sinks.write_batch_partition(entries, f"{self.path}/index", batch_id)

    def read(self, parts: Iterable | None, end: int) -> DataFrame:
        """Rows of these partitions (None: of all) that batches before ``end`` wrote, folded ones combined."""
        parts = None if parts is None else list(parts)
        last = end // self.every * self.every
        recent = sinks.read_batches(self.spark, f"{self.path}/rows", self.schema, last, end) if last < end else self._none()
        if parts is not None:
            recent = recent.where(F.col(self.part).isin(parts))
        return self._folded(parts, last).unionByName(recent)

    def read_all(self) -> DataFrame:
        """Every row that any batch wrote, none combined."""
        return sinks.read_batches_before(self.spark, f"{self.path}/rows", self.schema, None)

    def _none(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def _index(self, end: int) -> dict:
        """The fold that holds each partition, as of the fold that ended before batch ``end``."""
        if end < self.every:
            return {}
        schema = StructType([self.schema[self.part]]).add("fold", "integer").add("batch_id", "integer")
        rows = sinks.read_batches(self.spark, f"{self.path}/index", schema, end - 1, end).collect()
        return {r[0]: r.fold for r in rows}

    def _folded(self, parts: list | None, end: int) -> DataFrame:
        index = self._index(end)
        held = [(part, fold) for part, fold in index.items() if parts is None or part in parts]
        if not held:
            return self._none()
        folder = f"{self.path}/folded"
        paths = [f"{folder}/batch_id={fold}/{self.part}={part}" for part, fold in held]
        return self.spark.read.schema(self.schema).option("basePath", folder).parquet(*paths)
