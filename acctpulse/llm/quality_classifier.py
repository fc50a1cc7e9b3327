"""Document quality from random-indexing word vectors and a small network.

Every word has a fixed sparse random index vector.  Its word vector is the sum of the index vectors
of the words around it, over all documents of the corpus: words used alike get alike vectors.  The table
of sums has a fixed size however many words there are.  Each word adds to two of its rows, picked by
independent hashes, and is read as their sum, so two words share a vector only if both rows agree.  A
document is pooled to the mean of its word vectors, how much neighbouring vectors differ, and its
length.  A two-layer numpy network learns quality from a bounded labelled sample, and a temperature
fitted on a part it hasn't trained on turns its output into probabilities.

Words are runs of letters or of punctuation.  Null and empty texts pool to zeros; repeated rows are scored
one by one; without labels of both kinds the score is the mean label, or 0.5.  Other columns are ignored,
and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm import textbytes as tb
from acctpulse.llm.labelled import held_out, sample_labels, training_labels

WORDS = 1 << 13
SIZE = 32
REACH = 2
#: Stretches of table rows that are added up apart.
PARTS = 64
#: Rows that a word adds to; each also gives one entry of its index vector.
ROWS = 2
MOST_LABELS = 12000

_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1
_KINDS[list(tb.SPACES)] = 0


def _rows(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ROWS table rows of each word, and its text number."""
    start, end, owner = tb.words(flat, offsets, _KINDS)
    hashes = tb.Hasher(flat)(start, end)
    return np.stack([(hashes >> np.uint64(20 * i)) % np.uint64(WORDS) for i in range(ROWS)]).astype(np.int64), owner


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the index entry that each row gives its words."""
    rng = np.random.Generator(np.random.PCG64(7))
    return rng.integers(0, SIZE, (ROWS, WORDS)), rng.choice([-1.0, 1.0], (ROWS, WORDS))


def _table(parts: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    rows = [(part, sums.astype(np.float32).tobytes()) for part, sums in parts]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["part", "sums"])


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total, seen = np.zeros(WORDS * SIZE), False
    for batch in batches:
        for _, _, flat, offsets in tb.slices(batch.column(0)):
            rows, owner = _rows(flat, offsets)
            seen = seen or len(owner) > 0
            for step in range(1, REACH + 1):
                near = np.flatnonzero(owner[step:] == owner[:-step])
                for one, other in ((near, near + step), (near + step, near)):
                    for i in range(ROWS):
                        place, sign = places[i][rows[i][other]], signs[i][rows[i][other]]
                        for row in rows:
                            total += np.bincount(row[one] * SIZE + place, sign, WORDS * SIZE)
    if seen:
        yield _table(enumerate(np.split(total, PARTS)))


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = totals.setdefault(part, np.zeros(WORDS * SIZE // PARTS))
            own += np.frombuffer(sums.as_buffer(), np.float32)
    yield _table(totals.items())


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit-length vectors of all table rows, from the whole corpus.

    Each task adds up a table of fixed size and hands it on in PARTS stretches of rows, which are added
    apart, so the work of adding is spread and the driver gets one table.
    """
    parts = docs.select("text").mapInArrow(_context_sums, "part int, sums binary")
    added = parts.repartition(PARTS, "part").mapInArrow(_add, "part int, sums binary").collect()
    total = np.zeros((PARTS, WORDS * SIZE // PARTS))
    for r in added:
        total[r.part] = np.frombuffer(r.sums, np.float32)
    total = total.reshape(WORDS, SIZE)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(flat: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    rows, owner = _rows(flat, offsets)
    vectors = vectors[rows].sum(axis=0)
    n = len(offsets) - 1
    count = np.bincount(owner, minlength=n)
    pooled = np.zeros((n, SIZE + 3))
    for i in range(SIZE):
        pooled[:, i] = np.bincount(owner, vectors[:, i], n) / np.maximum(count, 1)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = np.maximum(np.bincount(owner[pair], minlength=n), 1)
    pooled[:, SIZE] = np.bincount(owner[pair], 1 - np.einsum("ij,ij->i", vectors[pair], vectors[pair + 1]), n) / pairs
    pooled[:, SIZE + 1] = np.bincount(owner[pair], (rows[:, pair] == rows[:, pair + 1]).all(axis=0), n) / pairs
    pooled[:, SIZE + 2] = np.log1p(count) / 10
    return pooled


def pool(text: Column, vectors: np.ndarray) -> Column:
    """Pooled vector of each text."""

    @F.arrow_udf("array<double>")
    def pooled(texts: pa.Array) -> pa.Array:
        parts = [_pool(flat, offsets, vectors) for _, _, flat, offsets in tb.slices(texts)]
        flat = np.concatenate([*parts, np.zeros((0, SIZE + 3))])
        return pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, SIZE + 3, dtype=np.int32)), pa.array(flat.ravel()))

    return pooled(text)


@dataclass
class Network:
    """Standardisation, two layers and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        one = lambda a: np.concatenate([a, np.ones((len(a), 1))], axis=1)
        return one(np.tanh(one((x - self.mean) / self.scale) @ self.hidden)) @ self.out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, units: int = 24, epochs: int = 60) -> Network:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    rng = np.random.Generator(np.random.PCG64(11))
    if len(set(y.tolist())) < 2:
        rate = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        net = Network(np.zeros(SIZE + 3), np.ones(SIZE + 3), np.zeros((SIZE + 4, units)), np.zeros(units + 1))
        net.out[-1] = np.log(rate / (1 - rate))
        return net
    order = rng.permutation(len(y))
    rest, own = order[: len(y) // 5], order[len(y) // 5 :]
    net = Network(
        x[own].mean(axis=0), x[own].std(axis=0) + 1e-6, rng.normal(0, 0.2, (x.shape[1] + 1, units)), np.zeros(units + 1)
    )
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (net.hidden, net.out)]
    step = 0
    for epoch in range(epochs):
        mixed = rng.permutation(own)
        rate = 0.01 * (1 - epoch / epochs) + 1e-4
        for i in range(0, len(mixed), 128):
            at = mixed[i : i + 128]
            z = np.concatenate([(x[at] - net.mean) / net.scale, np.ones((len(at), 1))], axis=1)
            h = np.concatenate([np.tanh(z @ net.hidden), np.ones((len(at), 1))], axis=1)
            error = (1 / (1 + np.exp(-np.clip(h @ net.out, -30, 30))) - y[at]) / len(at)
            back = error[:, None] * net.out[:-1] * (1 - h[:, :-1] ** 2)
            step += 1
            for w, g, (m, v) in zip((net.hidden, net.out), (z.T @ back + 1e-4 * net.hidden, h.T @ error), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        z, sign = net.logits(x[rest]), 1 - 2 * y[rest]
        choices = np.geomspace(0.3, 10, 60)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, sign * z / t).mean() for t in choices])])
    return net


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, most: int = MOST_LABELS) -> Network:
    """Fit the network on at most ``most`` labelled documents outside the held-out fold."""
    rows = docs.select("doc_id", "text").join(sample_labels(training_labels(labels, "quality"), most), "doc_id")
    sample = rows.select(pool(F.col("text"), vectors).alias("x"), "label").collect()
    return fit(np.array([r.x for r in sample]).reshape(-1, SIZE + 3), np.array([r.label for r in sample], float))


def score_documents(docs: DataFrame, vectors: np.ndarray, network: Network, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted of each document."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        parts = [network.probability(_pool(flat, offsets, vectors)) for _, _, flat, offsets in tb.slices(texts)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), quality.asNondeterministic()(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
