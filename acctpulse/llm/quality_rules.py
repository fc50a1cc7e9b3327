"""Host-level quality rules: a document goes if it fails a rule, or if its host mostly does.

Each document is measured on its whole text.  The share of failing documents of a host (the
``source`` column) is shrunk towards all hosts' mean by a beta prior fitted to the hosts' rates, so
a host with three documents isn't judged like one with three million.

Null texts have no words and fail; documents with a null host share one host; repeated rows are
judged one by one; other columns are ignored by ``judge`` and kept by ``keep_good``; an empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm import textbytes as tb
from acctpulse.llm.storage import stored

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_FAILURE = 0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries repeat an earlier one, and which have an equal anywhere."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def _measure(flat: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    start, end, owner = tb.words(flat, offsets)
    hasher = tb.Hasher(flat)
    inside = ~tb.is_space(flat)
    counts = [
        np.bincount(owner, minlength=n),
        tb.per_text(inside & ((flat & 0xC0) != 0x80), offsets),
        tb.per_text(_SYMBOL[flat], offsets),
    ]

    breaks = np.append(np.flatnonzero(flat == 10), len(flat))
    line_start = np.union1d(breaks[:-1] + 1, offsets[:-1])
    line_start = line_start[line_start < len(flat)]
    line_owner = np.searchsorted(offsets, line_start, side="right") - 1
    line_end = np.minimum(breaks[np.searchsorted(breaks, line_start)], offsets[line_owner + 1])
    seen = np.zeros(len(flat) + 1, np.int64)
    np.cumsum(inside, out=seen[1:])
    full = seen[line_end] > seen[line_start]
    line_start, line_end, line_owner = line_start[full], line_end[full], line_owner[full]
    later, _ = _again(tb.mix(hasher(line_start, line_end) + line_owner.astype(np.uint64)))
    counts.append(np.bincount(line_owner[later], minlength=n))

    window, at = tb.runs(hasher(start, end), owner, REPEAT_WINDOW)
    _, shared = _again(tb.mix(window + owner[at].astype(np.uint64)))
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, at[shared], 1)
    np.add.at(cover, at[shared] + REPEAT_WINDOW, -1)
    counts.append(np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n))
    return counts


def measures(text: Column) -> Column:
    """Struct of a text's measures: words, their characters, symbols, repeated lines and repeated words."""

    @F.arrow_udf(f"struct<{MEASURES.replace(' long', ': long')}>")
    def measured(texts: pa.Array) -> pa.Array:
        parts = [_measure(flat, offsets) for _, _, flat, offsets in tb.slices(texts)]
        names = [x.split()[0] for x in MEASURES.split(", ")]
        columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(len(names))]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    return measured.asNondeterministic()(text)


def fails(m: str) -> Column:
    """Whether the measures in struct column ``m`` break a rule."""
    return (F.col(f"{m}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{m}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{m}.n_words")
    )


def host_verdicts(judged: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Hosts with documents, failures, shrunk failure rate and verdict, from rows (host, failed)."""
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    # Beta prior by moments: the hosts' mean rate, and as many pseudo-documents as their spread allows.
    rate = F.col("k") / F.col("n")
    mean, spread, chance = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(F.lit(1.0) / F.col("n"))
    ).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean)
    between = max((spread or 0.0) - noise * (chance or 0.0), noise / 1e4)
    weight = max(noise / between - 1, 1.0)
    shrunk = (F.col("k") + weight * mean) / (F.col("n") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") <= max_failure)


def judge(docs: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """doc_id, the measures, base_failed, host failure rate and kept for each document."""
    rows = stored(
        docs.select("doc_id", F.col("source").alias("host"), measures(F.col("text")).alias("m"))
        .withColumn("failed", fails("m")),
        "quality",
    )
    hosts = host_verdicts(rows, max_host_failure).select(F.col("host").alias("h"), "failure_rate", "host_kept")
    return rows.join(hosts, F.col("host").eqNullSafe(F.col("h")), "left").select(
        "doc_id",
        "m.*",
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.col("host_kept")).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def keep_good(docs: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The documents, all columns, that pass the rules and come from a host that mostly does."""
    name = "_measures"
    while name in docs.columns:
        name += "_"
    failed = fails(name)
    rows = docs.select(F.col("source").alias("host"), measures(F.col("text")).alias(name))
    hosts = host_verdicts(stored(rows.select("host", failed.alias("failed")), "quality"), max_host_failure)
    bad = hosts.where(~F.col("host_kept")).select(F.col("host").alias(f"{name}host"))
    good = docs.withColumn(name, measures(F.col("text"))).where(~failed).drop(name)
    return good.join(bad, good["source"].eqNullSafe(bad[f"{name}host"]), "left_anti")
