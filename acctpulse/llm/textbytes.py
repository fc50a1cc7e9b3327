"""Vectorised views of text columns: UTF-8 bytes, words and their 64-bit hashes.

A batch of texts is one flat byte array with offsets, so numpy handles thousands of documents at
once.  Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Hashes are polynomials modulo 2**64 over randomised byte values: equal byte
strings get equal hashes in every process, wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SPACES = b" \t\n\v\f\r"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACES)] = True
_WORD = (~_SPACE).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole texts of about ``size`` bytes (one text at least).

    Yields (first row, end row, bytes, offsets): text i of the run is ``bytes[offsets[i]:offsets[i+1]]``.
    Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + size, side="right")) - 1)
        yield lo, hi, flat[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo]
        lo = hi


def checksum(texts: pa.Array) -> str:
    """A name for the contents of a text column."""
    digest = hashlib.sha256()
    for _, _, flat, offsets in slices(texts):
        digest.update(offsets.tobytes())
        digest.update(flat.tobytes())
    return digest.hexdigest()[:16]


def lower(flat: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[flat]


def is_space(flat: np.ndarray) -> np.ndarray:
    return _SPACE[flat]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hasher:
    """Hashes of any stretch of a byte array, from one running sum."""

    def __init__(self, flat: np.ndarray):
        size = 1 << max(21, int(len(flat) + 1).bit_length())
        up, self._down = _powers(size)
        self._sum = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(_VALUES[flat] * up[: len(flat)], out=self._sum[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._down[start])


def words(
    flat: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word.

    ``kinds`` gives each byte value a kind: words are then runs of one kind, and kind 0 separates them.
    """
    if not len(flat):
        none = np.zeros(0, np.int64)
        return none, none, none
    kind = (_WORD if kinds is None else kinds)[flat]
    edge = np.ones(len(flat) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    start = np.flatnonzero(edge[:-1] & (kind > 0))
    end = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def runs(hashes: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first index of each run of k successive words of one text."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for j in range(1, k):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    at = np.flatnonzero(owner[:n] == owner[k - 1 :])
    return mix(total[at]), at


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each text's stretch."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
