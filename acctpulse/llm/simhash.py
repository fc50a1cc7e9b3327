"""SimHash near-duplicates: a binary-trie self-join of 64-bit fingerprints.

A bit of a fingerprint is set when more than half of the text's word-shingle hashes (XXH64, seed
42) have it.  Fingerprints within ``max_bits`` differing bits are linked, and groups are the
connected components.

Two such fingerprints agree in one of ``max_bits + 1`` equal blocks, so each is dealt out once per block,
rotated so that this block leads; blocks that very many distinct fingerprints share are cut once more
by the bits that remain.  Within a task the sorted fingerprints are a binary trie.  Pairs of its nodes
are walked together from the top, adding up differing bits, and dropped once these exceed the
budget.  Budgets grow from 1, and node pairs whose leaves are all connected already are skipped, so a
dense group costs no walk over all its pairs.  A task returns a forest, never all pairs.

Null and empty texts have fingerprint zero and are linked like others; repeated rows share a group;
null ids belong to a group but never name it.  Texts are hashed whole, however long; other columns are
ignored, or kept where documents are returned; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm.components import components
from acctpulse.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Distinct fingerprints of one block value that a task joins without cutting them up further.
MAX_GROUP = 1 << 20


def fingerprint_of(text: str | None, k: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of one text."""
    from xxhash import xxh64_intdigest

    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(k)))) if len(w) >= k else [b" ".join(w)]
    n = max(1, len(w) - k + 1)
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        bits = np.unpackbits(hashes[i : i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint(text: Column, k: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text, as the signed form of its 64 bits."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(t.as_py(), k) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return hashed.asNondeterministic()(text)


def _labels(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of n entries, starting from ``label``."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (label[a], label[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def trie_links(values: np.ndarray, group_bits: int, budget: int, chunk: int = 1 << 20) -> np.ndarray:
    """Component label (an index) of each of the sorted distinct ``values``.

    Only values that agree in their first ``group_bits`` bits are compared.
    """
    n = len(values)
    label = np.arange(n)
    head = values >> np.uint64(64 - group_bits)
    first = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
    last = np.append(first[1:], n)
    first, last = first[last - first > 1], last[last - first > 1]
    for allowed in range(1, budget + 1):
        change = np.append(np.flatnonzero(label[1:] != label[:-1]) + 1, n)
        same_until = change[np.searchsorted(change, np.arange(n), side="right")]
        a, b = [], []
        zero = np.zeros(len(first), np.int64)
        stack = [(63 - group_bits, np.stack([first, last, first, last, zero]))] if len(first) else []
        while stack:
            bit, pairs = stack.pop()
            if pairs.shape[1] > chunk:
                stack += [(bit, pairs[:, i : i + chunk]) for i in range(0, pairs.shape[1], chunk)]
                continue
            lo, hi, lo2, hi2, off = pairs
            one = (same_until[lo] >= hi) & (same_until[lo2] >= hi2) & (label[lo] == label[lo2])
            leaf = (hi - lo == 1) & (hi2 - lo2 == 1) & ~one
            near = np.bitwise_count(values[lo[leaf]] ^ values[lo2[leaf]]) <= allowed
            a.append(lo[leaf][near])
            b.append(lo2[leaf][near])
            lo, hi, lo2, hi2, off = pairs[:, ~one & ~leaf]
            if not len(lo) or bit < 0:
                continue
            shift, own = np.uint64(bit), (lo == lo2) & (hi == hi2)
            cut = lambda x, y: np.clip(np.searchsorted(values, ((values[x] >> shift) | np.uint64(1)) << shift), x, y)
            mid, mid2 = cut(lo, hi), cut(lo2, hi2)
            children = np.concatenate(
                [
                    np.stack([lo, mid, lo2, mid2, off]),
                    np.stack([mid, hi, mid2, hi2, off]),
                    np.stack([lo, mid, mid2, hi2, off + 1]),
                    np.stack([mid, hi, lo2, mid2, off + 1])[:, ~own],
                ],
                axis=1,
            )
            alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= allowed)
            if alive.any():
                stack.append((bit - 1, children[:, alive]))
        if a:
            label = _labels(n, np.concatenate(a), np.concatenate(b), label)
    return label


def _cut(rows: DataFrame, fixed: int, blocks: int) -> tuple[DataFrame, int]:
    """Each row once per block of the free bits, rotated so that the block follows the fixed ones."""
    free = 64 - fixed
    width = free // blocks
    mask = (1 << free) - 1
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    low, high = F.col("value").bitwiseAND(F.lit(signed(mask))), F.col("value").bitwiseAND(F.lit(signed(~mask & (1 << 64) - 1)))
    turned = [F.col("value")] + [
        high.bitwiseOR(
            F.shiftleft(low, width * j).bitwiseOR(F.shiftrightunsigned(low, free - width * j)).bitwiseAND(F.lit(signed(mask)))
        )
        for j in range(1, blocks)
    ]
    copies = F.array(*[F.struct((F.col("way") * blocks + j).alias("way"), v.alias("value"), F.col("fp").alias("fp")) for j, v in enumerate(turned)])
    return rows.select(F.inline(copies)), fixed + width


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, max_group: int = MAX_GROUP) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` within ``max_bits`` bits of one another."""
    rows, fixed, edges = fingerprints.select(F.lit(0).alias("way"), F.col("fp").alias("value"), "fp"), 0, None
    while True:
        rows, fixed = _cut(rows, fixed, max_bits + 1)
        head = F.shiftrightunsigned("value", 64 - fixed)
        crowded = None
        if (64 - fixed) // (max_bits + 1) >= 4:
            sizes = rows.groupBy("way", head.alias("head")).agg(F.count("*").alias("n")).where(F.col("n") > max_group)
            crowded = stored(sizes.select("way", "head"), "crowded")
            if crowded.isEmpty():
                crowded = None
        keyed = rows.withColumn("head", head)
        here = keyed if crowded is None else keyed.join(crowded, ["way", "head"], "left_anti")
        found = here.repartition("way", "head").select("way", "value", "fp").mapInArrow(_forest(fixed, max_bits), "a long, b long")
        edges = found if edges is None else edges.unionByName(found)
        if crowded is None:
            return edges
        rows = keyed.join(crowded, ["way", "head"], "left_semi").select("way", "value", "fp")


def _forest(fixed: int, max_bits: int):
    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        way, value, fp = (table[c].to_numpy() for c in ("way", "value", "fp"))
        for w in np.unique(way):
            mine = np.flatnonzero(way == w)
            mine = mine[np.argsort(value[mine].view(np.uint64))]
            label = trie_links(value[mine].view(np.uint64), fixed, max_bits)
            child = np.flatnonzero(label != np.arange(len(label)))
            own = fp[mine]
            yield pa.RecordBatch.from_arrays([pa.array(own[child]), pa.array(own[label[child]])], ["a", "b"])

    return forest


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """``rows`` (doc_id, fp and others) with the component_id of their fingerprint's group."""
    named = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(links(named.select("fp"), max_bits))
    members = named.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(members.join(names, "root").select("fp", "root", "component_id"), "fp")


def near_groups(docs: DataFrame, k: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id (smallest doc_id within reach) of each document."""
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), k).alias("fp")), "simhash")
    return _grouped(rows, max_bits).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, k: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-copies, all columns: that with the smallest id (null last).

    Rows are told apart by id and text, so different texts under one id are judged each by their own group.
    Which rows go is settled on ids and hashes alone, and then each text is touched once.
    """
    digest = F.xxhash64("text")
    rows = stored(docs.select("doc_id", digest.alias("digest"), fingerprint(F.col("text"), k).alias("fp")), "simhash")
    texts = _grouped(rows, max_bits).groupBy("root", "component_id", "doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    texts = stored(texts.withColumn("leads", F.col("doc_id").eqNullSafe(F.col("component_id"))), "texts")
    # Few rows have their group's smallest id; where these differ in text, the smallest hash stays.
    leads = texts.where("leads")
    leads = leads.join(leads.groupBy("root").agg(F.min("digest").alias("first")), "root").withColumn("goes", F.col("digest") != F.col("first"))
    judged = leads.select("doc_id", "digest", "copies", "goes").unionByName(
        texts.where("not leads").select("doc_id", "digest", "copies", F.lit(True).alias("goes"))
    ).select(F.struct("doc_id", "digest").alias("_id"), "copies", "goes")
    row = F.struct(docs["doc_id"], digest.alias("digest"))
    gone = judged.where("goes").select("_id")
    rest = docs.join(gone, row == gone["_id"], "left_anti")
    repeated = stored(judged.where("not goes and copies > 1").select("_id"), "repeated")
    if repeated.isEmpty():
        return rest
    # Rows that repeat both id and text: one of them stays.
    once = rest.join(repeated, row == repeated["_id"], "left_semi").groupBy("doc_id", digest.alias("_digest")).agg(
        F.first(F.struct(*docs.columns)).alias("_row")
    )
    return rest.join(repeated, row == repeated["_id"], "left_anti").unionByName(once.select("_row.*"))
