"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctpulse.sources.sinks import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, under ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and go on from the files, so a lost executor costs no recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts, to size a job's buckets."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def mounted(path: str) -> str:
    """The path by which Python opens files of a shared folder that every worker mounts."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a shared folder mounted on every worker, not {url.scheme}://")
    return unquote(url.path) if url.scheme else path
