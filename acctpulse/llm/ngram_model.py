"""Interpolated modified Kneser-Ney language model over word pairs, counted in Spark.

Three passes over the texts: count words, count pairs, score.  Tasks exchange sorted blocks of hashes
and counts, one block per bucket, so a very common word is one entry per task.  Merged buckets are
stored as sorted arrays in the shared folder, and workers memory-map them to score texts.

A pair's probability is its discounted share of what follows the first word, plus the discounts'
weight times the second word's share of all distinct pairs (Chen and Goodman, 1999).  A word that
training hasn't seen gets an even share of what the lower order leaves.

Words are white-space separated, A-Z lower-cased; each text ends with an end token, which also counts as
a token.  Null and empty texts are the end token alone.  Repeated rows count and are scored one by one; other
columns are ignored; an empty table gives an empty result.  The shared folder must be mounted on all workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm import textbytes as tb
from acctpulse.llm.hash_arrays import BLOCK, Arrays, blocks, cut, find, hash_bucket, merged_buckets, save
from acctpulse.llm.storage import new_folder, text_bytes

END = np.uint64(0x5B1D6F0B3C2A9E47)
#: Bytes of text whose words one bucket holds on average.
BUCKET_BYTES = 8 << 20
SCORES = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]


def tokens(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each token, with END after each text's words."""
    flat = tb.lower(flat)
    start, end, owner = tb.words(flat, offsets)
    n = len(offsets) - 1
    ends = np.searchsorted(owner, np.arange(n), side="right")
    return np.insert(tb.Hasher(flat)(start, end), ends, END), np.insert(owner, ends, np.arange(n))


@dataclass
class Model:
    """Where a model's arrays lie, and its few totals.  Words are numbered in order of their hashes."""

    folder: str
    buckets: int
    first_id: np.ndarray  # of each word bucket, and the number of words
    n_tokens: int
    common: np.ndarray  # ids of words whose followers are spread over all buckets, sorted
    common_stats: np.ndarray = field(default_factory=lambda: np.zeros((0, 4), np.int64))
    discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    lower_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    n_pairs: int = 0
    lower_weight: float = 1.0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "arrays"}

    @cached_property
    def arrays(self) -> "Arrays":
        return Arrays(self.folder)

    @property
    def n_words(self) -> int:
        return int(self.first_id[-1])

    def word_bucket(self, hashes: np.ndarray) -> np.ndarray:
        return hash_bucket(hashes, self.buckets)

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of each word of a sorted array; unknown words have the id after the start's."""
        ids, counts = np.full(len(hashes), self.n_words + 1), np.zeros(len(hashes), np.int64)
        bucket = self.word_bucket(hashes)
        for b in np.unique(bucket).tolist():
            lo, hi = np.searchsorted(bucket, [b, b + 1])
            words, seen = self.arrays.get(f"words-{b}", 2)
            at, known = find(words, hashes[lo:hi])
            ids[lo:hi][known] = self.first_id[b] + at[known]
            counts[lo:hi][known] = seen[at[known]]
        return ids, counts

    def pair_bucket(self, pairs: np.ndarray) -> np.ndarray:
        """Followers of a word share a bucket, unless the word is so common that its pairs are spread."""
        before = pairs >> np.uint64(32)
        spread = find(self.common, before.astype(np.int64))[1]
        return (tb.mix(np.where(spread, pairs, before)) % np.uint64(self.buckets)).astype(np.int32)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    one, two, three, four = np.maximum(counts[:4].astype(float), 1)
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _count_words(docs: DataFrame, folder: str, buckets: int) -> Model:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            np.unique(tokens(flat, offsets)[0], return_counts=True)
            for batch in batches
            for _, _, flat, offsets in tb.slices(batch.column(0))
        )
        return blocks(runs, lambda k: hash_bucket(k, buckets), np.uint32)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys, counts in merged_buckets(batches, np.uint64, np.uint32):
            save(folder, f"words-{bucket}", keys, counts)
            top = np.sort(np.argpartition(-counts, min(4 * buckets, len(counts)) - 1)[: 4 * buckets])
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([len(keys)]), pa.array([int(counts.sum())]), pa.array([top.tolist()]), pa.array([counts[top].tolist()])],
                ["bucket", "words", "tokens", "top", "top_counts"],
            )

    counted = docs.select("text").mapInArrow(count, BLOCK).repartitionById(buckets, F.col("bucket"))
    stored = counted.mapInArrow(store, "bucket int, words long, tokens long, top array<long>, top_counts array<long>").collect()
    size = np.zeros(buckets, np.int64)
    for r in stored:
        size[r.bucket] = r.words
    first = np.concatenate([[0], np.cumsum(size)])
    if first[-1] >= (1 << 32) - 2:
        raise ValueError("word ids have 32 bits: train on fewer distinct words")
    total = sum(r.tokens for r in stored)
    common = [first[r.bucket] + i for r in stored for i, n in zip(r.top, r.top_counts) if n * 4 * buckets > total]
    return Model(folder, buckets, first, total, np.array(sorted([*common, first[-1]]), np.int64))


def _pairs(flat: np.ndarray, offsets: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's text, count, id and pair with the token before it (the start, for a text's first)."""
    hashes, owner = tokens(flat, offsets)
    distinct, which = np.unique(hashes, return_inverse=True)
    ids, counts = model.ids(distinct)
    ids = ids[which]
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[np.searchsorted(owner, np.arange(len(offsets) - 1))] = model.n_words
    return owner, counts[which], ids, (before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64)


def _follower_stats(before: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each first word of sorted pairs: its tokens, and its followers seen once, twice and more often."""
    first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
    columns = [counts, counts == 1, counts == 2, counts > 2]
    return before[first], np.stack([np.add.reduceat(c.astype(np.int64), first) for c in columns], axis=1)


def _count_pairs(docs: DataFrame, model: Model) -> None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            np.unique(_pairs(flat, offsets, model)[3], return_counts=True)
            for batch in batches
            for _, _, flat, offsets in tb.slices(batch.column(0))
        )
        return blocks(runs, model.pair_bucket, np.uint32)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep each bucket's pairs and followers' totals; hand on how many pairs end in each word."""
        for bucket, keys, counts in merged_buckets(batches, np.uint64, np.uint32):
            before, stats = _follower_stats((keys >> np.uint64(32)).astype(np.int64), counts)
            shared = find(model.common, before)[1]
            own = before[~shared].astype(np.uint32), stats[~shared].astype(np.uint32)
            save(model.folder, f"pairs-{bucket}", keys, counts.astype(np.uint32), *own)
            sizes = np.array([np.sum(counts == i) for i in range(1, 5)] + [len(counts)])
            save(model.folder, f"sizes-{bucket}", sizes, np.column_stack([before[shared], stats[shared]]))
            last, n = np.unique((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), return_counts=True)
            yield cut(last, n, lambda k: np.searchsorted(model.first_id, k, side="right").astype(np.int32) - 1, np.uint32)

    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Store, for each word of a bucket, with how many different words before it it was seen."""
        for bucket, keys, counts in merged_buckets(batches, np.uint32, np.uint32):
            dense = np.zeros(model.first_id[bucket + 1] - model.first_id[bucket], np.uint32)
            dense[keys - model.first_id[bucket]] = counts
            save(model.folder, f"endings-{bucket}", dense)
            sizes = [int(np.sum(counts == i)) for i in range(1, 5)] + [len(counts)]
            yield pa.RecordBatch.from_arrays([pa.array([sizes])], ["sizes"])

    pairs = docs.select("text").mapInArrow(count, BLOCK).repartitionById(model.buckets, F.col("bucket")).mapInArrow(store, BLOCK)
    ends = pairs.repartitionById(model.buckets, F.col("bucket")).mapInArrow(endings, "sizes array<long>").collect()
    lower = np.sum([r.sizes for r in ends], axis=0)
    sizes, stats = np.zeros(5, np.int64), np.zeros((len(model.common), 4), np.int64)
    for b in range(model.buckets):  # a handful of numbers from each bucket
        own, part = Arrays(model.folder).get(f"sizes-{b}", 2)
        if len(own):
            sizes += own
            np.add.at(stats, np.searchsorted(model.common, part[:, 0]), part[:, 1:])
    model.common_stats, model.n_pairs = stats, int(sizes[4])
    model.discounts, model.lower_discounts = _discounts(sizes), _discounts(lower)
    more = lower[4] - lower[0] - lower[1]
    model.lower_weight = float(model.lower_discounts[1:] @ [lower[0], lower[1], more]) / max(model.n_pairs, 1)


def train(docs: DataFrame, buckets: int | None = None) -> Model:
    """Count all texts of ``docs`` and store the model in the shared folder."""
    buckets = buckets or max(16, text_bytes(docs) // BUCKET_BYTES)
    folder = new_folder(docs.sparkSession, "ngrams")
    model = _count_words(docs, folder, buckets)
    if model.n_tokens:
        _count_pairs(docs, model)
    return model


def _probabilities(pairs: np.ndarray, model: Model) -> np.ndarray:
    """Model probability of the second word after the first, for sorted distinct pairs."""
    after, before = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), (pairs >> np.uint64(32)).astype(np.int64)
    endings = np.zeros(len(pairs), np.int64)
    known = np.flatnonzero(after < model.n_words)
    bucket = np.searchsorted(model.first_id, after[known], side="right") - 1
    for b in np.unique(bucket).tolist():
        at = known[bucket == b]
        endings[at] = model.arrays.get(f"endings-{b}", 1)[0][after[at] - model.first_id[b]]
    lower = (endings - model.lower_discounts[np.minimum(endings, 3)]) / max(model.n_pairs, 1)
    lower += model.lower_weight / (model.n_words + 1)

    counts, stats = np.zeros(len(pairs), np.int64), np.zeros((len(pairs), 4), np.int64)
    bucket = model.pair_bucket(pairs)
    order = np.argsort(bucket, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        b = int(bucket[own[0]])
        known, times, firsts, totals = model.arrays.get(f"pairs-{b}", 4)
        at, seen = find(known, pairs[own])
        counts[own[seen]] = times[at[seen]]
        at, seen = find(firsts, before[own].astype(np.uint32))
        stats[own[seen]] = totals[at[seen]]
    at, seen = find(model.common, before)
    stats[seen] = model.common_stats[at[seen]]
    total = stats[:, 0]
    share = counts - model.discounts[np.minimum(counts, 3)] + stats[:, 1:] @ model.discounts[1:] * lower
    return np.where(total > 0, share / np.maximum(total, 1), lower)


def _score(flat: np.ndarray, offsets: np.ndarray, model: Model) -> list[np.ndarray]:
    n = len(offsets) - 1
    owner, counts, _, pairs = _pairs(flat, offsets, model)
    distinct, which = np.unique(pairs, return_inverse=True)
    by_text = lambda weights: np.bincount(owner, weights, n)
    base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
    return [np.bincount(owner, minlength=n), by_text(counts > 0).astype(np.int64), by_text(base), by_text(np.log10(_probabilities(distinct, model))[which])]


def _log_scores(text: Column, model: Model) -> Column:
    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [_score(flat, offsets, model) for _, _, flat, offsets in tb.slices(texts)]
        columns = [pa.array(np.concatenate([*(p[i] for p in parts), []]).astype(kind.to_pandas_dtype())) for i, (_, kind) in enumerate(SCORES)]
        return pa.StructArray.from_arrays(columns, [name for name, _ in SCORES])

    return scored.asNondeterministic()(text)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: tokens, known tokens, and log10 probability under single-word counts and the model."""
    return docs.select("doc_id", _log_scores(F.col("text"), model).alias("s")).select("doc_id", "s.*")
