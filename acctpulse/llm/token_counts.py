"""Token counts of whole texts, with overlap resynchronisation for huge documents.

A huge document is encoded in overlapping chunks with offsets.  Two neighbouring encodings are
spliced where both start a new pre-token at the same character: pre-tokens are found from left to
right and merges never cross them, so from there on both agree with the encoding of the whole text.
If an overlap holds no such boundary it is doubled, up to the end of the text.

Other documents are cut at spaces between two visible characters, which always begin a pre-token,
and each distinct piece of a batch is encoded once.

Null and empty texts have no tokens; repeated rows are counted one by one; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm import textbytes as tb

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
HUGE_BYTES = 1 << 16
MAX_TOKENS = 1024


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer file at ``path``, once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _pretokens(encoding) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first token of each pre-token, and the characters where they start."""
    owner = np.array([-1 if w is None else w for w in encoding.word_ids])
    first = np.flatnonzero(np.diff(owner, prepend=-2) | (owner < 0))
    return first, np.array(encoding.offsets, np.int64).reshape(-1, 2)[first, 0]


def count_in_chunks(text: str, tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, encoding at most a chunk and its overlap at a time."""
    # A special token that straddles a chunk's end reads as plain text there, so its length is kept clear.
    margin = 1 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, at = 0, 0
    while True:
        wide = overlap
        while True:
            end = min(len(text), at + chunk + wide)
            left = tokenizer.encode(text[at:end], add_special_tokens=False)
            if end == len(text):
                return total + len(left)
            begin = at + chunk
            right = tokenizer.encode(text[begin:end], add_special_tokens=False)
            first, starts = _pretokens(left)
            _, others = _pretokens(right)
            common = np.intersect1d(starts + at, others[1:] + begin)
            common = common[(common <= end - margin) & (common > at)]
            if len(common):
                break
            wide *= 2
        total += int(first[np.searchsorted(starts, common[0] - at)])
        at = int(common[0])


def piece_bounds(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at each space between two visible characters.

    Bytes that could belong to a non-ASCII space character make no boundary.
    """
    cut = np.zeros(len(flat) + 1, bool)
    if len(flat) > 4:
        high = flat >= 0x80
        odd = np.isin(flat, (0xC2, 0xE1, 0xE2, 0xE3))
        visible_before = flat[2:-2] > 0x20
        visible_before &= ~(high[2:-2] & odd[1:-3])
        visible_before[1:] &= ~(high[3:-2] & odd[1:-4])
        cut[3:-2] = (flat[3:-1] == 0x20) & visible_before & (flat[4:] > 0x20) & ~odd[4:]
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceCounts:
    """Token counts of the pieces that a worker has met, up to ``limit`` of them."""

    def __init__(self, tokenizer, limit: int = 1 << 21):
        self.tokenizer, self.limit = tokenizer, limit
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, flat: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each stretch; only pieces not met before are encoded."""
        hashes, first, which = np.unique(tb.Hasher(flat)(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        counts = np.zeros(len(hashes), np.int64)
        counts[known] = self.counts[at[known]]
        new, data = first[~known], flat.tobytes()
        pieces = [data[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())]
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        counts[~known] = np.fromiter(map(len, encoded), np.int64, len(pieces))
        if len(self.hashes) + len(new) <= self.limit:
            self.hashes = np.insert(self.hashes, at[~known], hashes[~known])
            self.counts = np.insert(self.counts, at[~known], counts[~known])
        return counts[which]


@lru_cache(maxsize=2)
def piece_counts(tokenizer_path: str) -> PieceCounts:
    return PieceCounts(load_tokenizer(tokenizer_path))


def _count_batch(flat: np.ndarray, offsets: np.ndarray, pieces: PieceCounts) -> np.ndarray:
    bounds = piece_bounds(flat, offsets)
    start, end = bounds[:-1], bounds[1:]
    owner = np.searchsorted(offsets, start, side="right") - 1
    return np.bincount(owner, pieces.of(flat, start, end), len(offsets) - 1).astype(np.int64)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text, without special tokens around it."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        pieces, counts = piece_counts(tokenizer_path), np.zeros(len(texts), np.int64)
        for lo, hi, flat, offsets in tb.slices(texts):
            sizes = np.diff(offsets)
            for i in np.flatnonzero(sizes > HUGE_BYTES):
                counts[lo + i] = count_in_chunks(flat[offsets[i] : offsets[i + 1]].tobytes().decode(), pieces.tokenizer)
            if sizes.max() > HUGE_BYTES:
                flat = flat[np.repeat(sizes <= HUGE_BYTES, sizes)]
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes <= HUGE_BYTES, sizes, 0))])
            if len(flat):
                counts[lo:hi] += _count_batch(flat, offsets, pieces)
        return pa.array(counts)

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each document."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
