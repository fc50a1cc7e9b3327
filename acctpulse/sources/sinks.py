"""Publishing results: temporary views, stored Parquet tables and the job workspace."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORKSPACE_ROOT = "acctpulse"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder; a cluster must name one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not base and context is not None:
        base = context.getCheckpointDir()
    if not base:
        master = context.master if context is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="acctpulse-")
        spark.conf.set("spark.checkpoint.dir", base)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def workspace(spark: SparkSession, job: str, source_dir: str) -> str:
    """Stable output folder of a job for one delivery, so a rerun replaces its outputs."""
    delivery = source_dir if urlparse(source_dir).scheme else os.path.abspath(source_dir)
    tag = hashlib.sha1(delivery.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), _WORKSPACE_ROOT, job, tag)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table as a queryable temporary view."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store a table by full overwrite and read it back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that ``publish_table`` stored under ``path``, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        # A folder without a schema is what a job leaves that was stopped before its first commit.
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once, into a new shared folder, and go on from its files."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), _WORKSPACE_ROOT, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write the output of one batch under ``batch_id=<id>``, replacing only that batch's files.

    Rerunning a batch after a failure rewrites exactly what its first attempt
    wrote, so batch outputs are idempotent.  Rows are gathered by ``partition_by``
    first, which keeps files few; large partitions are split over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def read_batches_before(spark: SparkSession, path: str, schema, batch_id: int | None) -> DataFrame:
    """Rows written by batches before ``batch_id`` (all batches when None); empty if none yet."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    full = schema
    if "batch_id" not in schema.fieldNames():
        full = StructType(list(schema.fields) + [StructField("batch_id", IntegerType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], full)
    return df if batch_id is None else df.where(F.col("batch_id") < batch_id)


def latest_per_key(df: DataFrame, keys) -> DataFrame:
    """The row of the highest batch_id per key (a key-value table kept as an append-only change log)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def read_batches(spark: SparkSession, path: str, schema, first: int, end: int) -> DataFrame:
    """Rows written by the batches ``first`` to ``end - 1``, without listing any other batch's folder."""
    ids = ",".join(map(str, range(first, end)))
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id={{{ids}}}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], schema)
