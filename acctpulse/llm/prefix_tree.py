"""The tree of beginnings that conversations share, with totals of every subtree.

A node stands for the first d turns of at least one conversation; its parent is the node of the first
d - 1, and the root, without turns, belongs to all.  A trainer that processes each node once saves the
words of all other conversations that pass through it.

Turns are known by hashes.  The running sums of two 64-bit hashes of (place, role, text) name a
beginning, so no text is shuffled or compared with another.

Subtree totals come from parallel tree contraction.  Each round first compresses chains of nodes with one
child: every node in a chain learns, by joins that double their reach, the chain's sum below it and
where it ends, and leaves the tree.  Then it rakes all leaves, whose totals are complete, into their
parents.  What remains has at most half of the leaves, so the number of rounds grows with the logarithm
of the tree.  Afterwards the chains' nodes are put back, last round first, and read their totals off their ends.

Rows are (conv_id, place, role, text) with places 1, 2, ... in each conversation, as ``in_places`` gives
them; a row without a place names a conversation that may have no turns.  Null roles and texts are
empty, rows with a null ``conv_id`` are left out, other columns are ignored, and an empty table has no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
EMPTY_HASH = hashlib.sha256().hexdigest()
#: Neighbouring ids whose members reach a node's hash as one row.
BLOCK_IDS = 4096
BEGINNING = ["depth", "a", "b"]


def in_places(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns numbered from 1 by ``turn``, null first, then role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and number of turns from 0 on: the beginning, the one before it, and its last text's words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    number = lambda *c: F.xxhash64(*c).cast("decimal(38,0)")
    hashed = turns.where("conv_id is not null and place is not null").select(
        "conv_id", F.col("place").cast("int").alias("depth"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        number("place", role, text).alias("x"), number(text, role, "place").alias("y"),
    )
    # Each conversation's root row comes first.
    roots = turns.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("words"),
        *[F.lit(0).cast("decimal(38,0)").alias(c) for c in "xy"],
    )
    order = Window.partitionBy("conv_id").orderBy("depth")
    a, b = (F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,0)") for c in "xy")
    rows = roots.unionByName(hashed).select(
        "conv_id", "depth", "words", "x", "y", a.alias("a"), b.alias("b"), F.lead("depth").over(order).isNull().alias("ends"),
    )
    return rows.select("conv_id", *BEGINNING, (F.col("a") - F.col("x")).alias("above_a"), (F.col("b") - F.col("y")).alias("above_b"), "words", "ends")


def _member_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end in each node, in ascending order."""
    blocks = ends.groupBy(*BEGINNING, F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for key, blocks in groupby(rows, key=lambda r: r[:3]):
            hashed, joint = hashlib.sha256(), ""
            for *_, ids in blocks:
                hashed.update(f"{joint}{ids}".encode())
                joint = ","
            found.append((*key, hashed.hexdigest()))
        if found:
            kinds = [pa.int32(), pa.decimal128(38, 0), pa.decimal128(38, 0), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [*BEGINNING, "ends_sha256"])

    ordered = blocks.repartition(*BEGINNING).sortWithinPartitions(*BEGINNING, "block")
    return ordered.select(*BEGINNING, "ids").mapInArrow(digest, "depth int, a decimal(38,0), b decimal(38,0), ends_sha256 string")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(id, values) with each node's sums over its subtree; ``tree`` is (id, parent, values), the root's parent null."""
    add = lambda names: [F.sum(c).alias(c) for c in names]
    finished, chains = [], []
    left = tree.select("id", "parent", *values)
    while True:
        children = left.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count(F.lit(1)).alias("n"), F.max("id").alias("below")
        )
        left = stored(left.join(children, "id", "left").fillna(0, ["n"]), "tree")
        # Compress: a link leads from a node with one child to where its chain ends.
        links = left.where("n = 1 and parent is not null").select("id", "below", *values)
        while True:
            onward = links.select(F.col("id").alias("below"), F.col("below").alias("next"), *[F.col(c).alias(f"_{c}") for c in values])
            links = stored(links.join(onward, "below", "left").select(
                "id", F.coalesce("next", "below").alias("below"), F.col("next").isNotNull().alias("moved"),
                *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in values],
            ), "links")
            moved = not links.where("moved").isEmpty()
            links = links.drop("moved")
            if not moved:
                break
        chains.append(links)
        # A chain's end takes the place of its top, whose parent gets the chain's sum.
        tops = links.join(left.select("id", "parent"), "id").join(
            left.where("n = 1 and parent is not null").select(F.col("id").alias("parent")), "parent", "left_anti"
        )
        inner = left.where("n <> 1 or parent is null").select("id", "parent", "n", *values).join(
            tops.select(F.col("below").alias("id"), F.col("parent").alias("above")), "id", "left"
        ).withColumn("parent", F.coalesce("above", "parent")).drop("above")
        leaves = inner.where("n = 0")
        finished.append(stored(leaves.select("id", *values), "leaves"))
        # Rake the leaves.
        gained = tops.select("parent", *values).unionByName(leaves.where("parent is not null").select("parent", *values))
        gained = gained.groupBy(F.col("parent").alias("id")).agg(*[F.sum(c).alias(f"_{c}") for c in values])
        left = stored(inner.where("n > 0").join(gained, "id", "left").select(
            "id", "parent", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in values]
        ), "tree")
        if left.isEmpty():
            break
    # A chain's end was finished in the chain's round or later, so each round reads those tables only.
    totals = None
    for links, leaves in zip(reversed(chains), reversed(finished)):
        totals = totals.unionByName(leaves) if totals else leaves
        below = totals.select(F.col("id").alias("below"), *[F.col(c).alias(f"_{c}") for c in values])
        again = links.join(below, "below").select("id", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in values])
        totals = totals.unionByName(stored(again, "totals"))
    return totals


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """Every node: its smallest member, parent, counts, the words saved in its subtree, and who ends there."""
    rows = stored(_beginnings(turns), "beginnings")
    nodes = rows.groupBy(*BEGINNING).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("above_a", "above_b", "words")],
    )
    # Numbers given while a table is written stay as they are.
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"),
        F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = nodes.join(parents, ["depth", "above_a", "above_b"], "left")
    children = nodes.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "id", "left").fillna(0, ["n_children"]), "nodes")
    tree = nodes.select(
        "id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    hashes = _member_hashes(rows.where("ends").select("conv_id", *BEGINNING))
    return nodes.join(totals, "id").join(hashes, BEGINNING, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY_HASH)).alias("ends_sha256"),
    )
