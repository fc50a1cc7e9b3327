"""Toxicity from confirmed toxic examples and unlabelled text: non-negative PU learning.

A logistic classifier over the words that a text contains is trained in numpy.  No text counts as
clean; the risk on clean text is what the unlabelled text's risk leaves after the toxic share that
the class prior expects in it, and where that difference turns negative the step goes the other way
(Kiryo et al., 2017), so the model doesn't learn the toxic examples by heart.

The examples are bounded samples (``most_toxic``, ``most_unlabelled``); every text is scored whole.
Null and empty texts get the score of a text without words.  Without toxic examples the score is 0.
Repeated rows are scored one by one, rows without an id are scored but not learnt from, other columns are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm import textbytes as tb
from acctpulse.llm.labelled import held_out, sample_labels, training_labels

MOST_TOXIC = 4000
MOST_UNLABELLED = 12000
VOCABULARY = 2000
#: Toxic examples that a word must occur in to be learnt, however many there are.
LEAST_TEXTS = 3

#: Letters, digits and all bytes of non-ASCII characters make words.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1


def _text_words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word."""
    flat = tb.lower(flat)
    start, end, owner = tb.words(flat, offsets, _LETTERS)
    return owner, tb.Hasher(flat)(start, end)


def _once(owner: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of each text's distinct words, in order of texts."""
    return np.sort(np.unique(tb.mix(words + owner.astype(np.uint64)), return_index=True)[1])


def distinct_words(text: Column) -> Column:
    """Hashes of a text's distinct words."""

    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        lists = []
        for lo, hi, flat, offsets in tb.slices(texts):
            owner, words = _text_words(flat, offsets)
            at = _once(owner, words)
            owner, words = owner[at], words[at]
            ends = np.searchsorted(owner, np.arange(hi - lo + 1)).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(words.view(np.int64))))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))

    return hashed(text)


@dataclass
class WordModel:
    """Sorted word hashes with weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        owner, words = _text_words(flat, offsets)
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.words) and len(words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = np.flatnonzero(self.words[at] == words)
            known = known[_once(owner[known], words[known])]
            total += np.bincount(owner[known], self.weights[at[known]], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def choose_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray], size: int) -> np.ndarray:
    """The words whose share of toxic texts most exceeds that of unlabelled ones, in standard errors."""
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    others, other_counts = np.unique(np.concatenate([*unlabelled, np.zeros(0, np.uint64)]), return_counts=True)
    base = np.zeros(len(words))
    _, mine, theirs = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    base[mine] = other_counts[theirs]
    share, base = counts / len(toxic), (base + 1) / (len(unlabelled) + 2)
    excess = (share - base) / np.sqrt(base * (1 - base) / len(toxic))
    likely = np.flatnonzero((counts >= LEAST_TEXTS) & (excess > 4))
    return np.sort(words[likely[np.argsort(-excess[likely], kind="stable")[:size]]])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, size: int = VOCABULARY, steps: int = 600) -> WordModel:
    """Train on word-hash arrays of texts; ``prior`` is the toxic share expected in unlabelled text."""
    if not toxic:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    words = choose_words(toxic, unlabelled, size)

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        flat = np.concatenate([*texts, np.zeros(0, np.uint64)])
        at = np.minimum(np.searchsorted(words, flat), max(len(words) - 1, 0))
        known = words[at] == flat if len(words) else np.zeros(len(flat), bool)
        return row[known], at[known], len(texts)

    sides = matrix(toxic), matrix(unlabelled)
    weights, bias = np.zeros(len(words)), np.log(prior / (1 - prior))
    mean, square, rate = np.zeros(len(words) + 1), np.zeros(len(words) + 1), 0.05
    for step in range(1, steps + 1):
        logits = [np.bincount(row, weights[at], n) + bias for row, at, n in sides]
        p, u = (1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in logits)
        clean_risk = np.mean(np.logaddexp(0, logits[1])) - prior * np.mean(np.logaddexp(0, logits[0])) if len(u) else 0.0
        if clean_risk >= 0:
            slopes = (prior * (p - 1) - prior * p) / len(p), u / max(len(u), 1)
        else:
            slopes = prior * p / len(p), -u / max(len(u), 1)
        gradient = np.zeros(len(words) + 1)
        for (row, at, _), slope in zip(sides, slopes):
            gradient[:-1] += np.bincount(at, slope[row], len(words))
            gradient[-1] += slope.sum()
        gradient[:-1] += 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return WordModel(words, weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED) -> WordModel:
    """Fit on toxic training rows and on unlabelled text; the prior is the toxic share of training labels."""
    known = training_labels(labels, "toxic")
    prior = min(max(known.agg(F.avg("label")).first()[0] or 0.0, 1e-3), 0.5)
    ids = sample_labels(known.where("label = 1"), most_toxic).select("doc_id")
    # All rows without an id share one hash, so a sample by hashes can't take some of them.
    text = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5, 0)).select("doc_id", "text")
    share = min(1.0, most_unlabelled / max(1, docs.count()))
    some = text.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 34) < int(share * (1 << 30)))
    return fit(_word_arrays(text.join(ids, "doc_id", "left_semi")), _word_arrays(some), prior)


def _word_arrays(docs: DataFrame) -> list[np.ndarray]:
    """Distinct word hashes of each text of a bounded sample, on the driver."""
    lists = docs.select(distinct_words(F.col("text")).alias("w")).toArrow()["w"].combine_chunks()
    flat = lists.flatten().to_numpy().view(np.uint64)
    return np.split(flat, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))[:-1]) if len(lists) else []


def score_documents(docs: DataFrame, model: WordModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score and predicted of each document."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        parts = [model.score(flat, offsets) for _, _, flat, offsets in tb.slices(texts)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), toxicity.asNondeterministic()(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
