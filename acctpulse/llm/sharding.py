"""Consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a hash ring.  A row belongs to the next point clockwise of its key's
hash; a shard takes no more than its even share of rows, and rows that find it full continue
clockwise.  So shard sizes differ by one row at most, and adding a shard moves few rows that would
not have had to move anyway.

Only counts per ring point reach the driver: shards times points, whatever the number of rows.
Repeated rows are separate rows; null keys hash like any value; other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.llm.storage import stored

POINTS_PER_SHARD = 64


def ring(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=4).digest(), "big")
    return sorted((place(s, v), s) for s in range(shards) for v in range(points))


def spill_plan(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Stretches (arc, first rank, end rank, shard, first slot) that place every row.

    ``counts`` has the rows of each arc, ``owners`` the shard at its end.  Each round offers the
    rows still on the ring to the next point; a shard takes what its share allows.
    """
    total = sum(counts.values())
    share = [total // shards + (s < total % shards) for s in range(shards)]
    taken = [0] * shards
    plan = []
    waiting = [[(arc, 0, counts[arc])] if counts.get(arc) else [] for arc in range(len(owners))]
    while any(waiting):
        onward: list[list[tuple[int, int, int]]] = [[] for _ in owners]
        for at, rows in enumerate(waiting):
            shard = owners[at]
            for arc, lo, hi in rows:
                take = min(hi - lo, share[shard] - taken[shard])
                if take:
                    plan.append((arc, lo, lo + take, shard, taken[shard]))
                    taken[shard] += take
                if lo + take < hi:
                    onward[(at + 1) % len(owners)].append((arc, lo + take, hi))
        waiting = onward
    return plan


def shard_documents(docs: DataFrame, shards: int, points: int = POINTS_PER_SHARD) -> DataFrame:
    """doc_id, size in bytes, text_crc32, shard and gapless slot of each document."""
    nodes = ring(shards, points)
    places = np.array([p for p, _ in nodes], np.int64)

    @F.arrow_udf("int")
    def arc_of(positions: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(places, positions.to_numpy(zero_copy_only=False)) % len(places)).astype(np.int32))

    text = F.coalesce("text", F.lit(""))
    # Stored once, so that ranks counted in one job hold in the next.
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            arc_of(F.shiftrightunsigned(F.xxhash64("doc_id"), 32)).alias("arc"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shards",
    )
    # A row's rank in its arc: the rows of earlier parts, and its place among its own part's.
    sizes = rows.groupBy("arc", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("arc", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    counts = {r["arc"]: r["n"] for r in sizes.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    stretches = docs.sparkSession.createDataFrame(
        spill_plan(counts, [s for _, s in nodes], shards), "arc int, lo long, hi long, shard int, slot long"
    )
    place = F.row_number().over(Window.partitionBy("arc", "part").orderBy("row")) - 1
    ranked = rows.withColumn("place", place).join(firsts, ["arc", "part"]).withColumn("rank", F.col("first") + F.col("place"))
    return ranked.join(stretches, "arc").where("rank >= lo and rank < hi").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("lo")).alias("slot")
    )
