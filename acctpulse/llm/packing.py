"""Lexical retrieval packing: training sequences filled with documents that share rare words.

Every task indexes its own documents, shard by shard, in a BM25 inverted index.  A seed document
opens a window; the unused neighbours that its index returns fill it, best match first.  The last one
is cut to the room left and its rest seeds the next window, so only a shard's last sequence is padded.
Documents longer than a window are cut into whole windows and a rest.

No text is shuffled, and memory is bounded by a shard.  Null and empty texts are documents of the end
token alone; repeated rows are packed one by one; other columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from acctpulse.llm import textbytes as tb
from acctpulse.llm.token_counts import load_tokenizer

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 4 << 20
NEIGHBOURS = 16
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of white-space separated words; each distinct word is encoded once per worker.

    Only for tokenizers that drop white space, so that a text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer, limit: int = 1 << 22):
        self.tokenizer, self.limit = tokenizer, limit
        self.clear()

    def clear(self) -> None:
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([END_ID], np.uint32)

    def encode(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids with an end id after each text, the texts' offsets in them, and the words' texts and hashes."""
        start, end, owner = tb.words(flat, offsets)
        hashes = tb.Hasher(flat)(start, end)
        if len(self.hashes) > self.limit:
            self.clear()
        distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            data = flat.tobytes()
            words = [data[a:b].decode() for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            first = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.first = np.insert(self.first, at[new], first)
            self.size = np.insert(self.size, at[new], size)
            at = np.searchsorted(self.hashes, distinct)
        ends = np.searchsorted(owner, np.arange(len(offsets) - 1), side="right")
        first, size = np.insert(self.first[at][which], ends, 0), np.insert(self.size[at][which], ends, 1)
        text = np.insert(owner, ends, np.arange(len(offsets) - 1))
        total = np.cumsum(size)
        ids = self.ids[np.repeat(first - (total - size), size) + np.arange(total[-1])]
        per_text = np.bincount(text, size, len(offsets) - 1).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(per_text)]), owner, hashes


class Bm25:
    """Inverted index of one shard, with term impacts worked out beforehand."""

    def __init__(self, owner: np.ndarray, words: np.ndarray, n: int, k1: float = 1.2, b: float = 0.75):
        keys = np.unique(words, return_inverse=True)[1] * n + owner
        pairs, tf = np.unique(keys, return_counts=True)
        term, self.doc = np.divmod(pairs, n)
        self.n, df = n, np.bincount(term)
        length = np.bincount(owner, minlength=n)
        norm = k1 * (1 - b + b * length / max(length.mean(), 1))
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        self.impact = idf[term] * tf * (k1 + 1) / (tf + norm[self.doc])
        self.ends = np.concatenate([[0], np.cumsum(df)])
        # A seed asks with all its words that another document has.
        asked = np.flatnonzero(df[term] > 1)
        asked = asked[np.argsort(self.doc[asked], kind="stable")]
        self.query = term[asked]
        self.query_ends = np.searchsorted(self.doc[asked], np.arange(n + 1))

    def neighbours(self, seed: int, free: np.ndarray, k: int = NEIGHBOURS) -> Iterator[np.ndarray]:
        """All matches of a document among those marked ``free``, best first, in growing groups from ``k`` on."""
        terms = self.query[self.query_ends[seed] : self.query_ends[seed + 1]]
        if not len(terms):
            return
        lists = [slice(self.ends[t], self.ends[t + 1]) for t in terms.tolist()]
        score = np.bincount(np.concatenate([self.doc[s] for s in lists]), np.concatenate([self.impact[s] for s in lists]), self.n)
        score *= free
        while True:
            best = np.argpartition(-score, k)[:k] if self.n > k else np.arange(self.n)
            best = best[score[best] > 0]
            yield best[np.argsort(-score[best], kind="stable")]
            if len(best) < k:
                return
            score[best] = 0
            k *= 4


def pack(sizes: np.ndarray, index: Bm25, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one shard."""
    sequence, whole = 0, sizes // window * window
    for doc in np.flatnonzero(whole).tolist():
        for start in range(0, int(whole[doc]), window):
            yield doc, start, window, sequence, 0
            sequence += 1
    start, left = whole.copy(), sizes - whole
    free = left > 0
    order, seed, room = iter(range(len(sizes))), None, window
    while True:
        if seed is None:
            seed = next((d for d in order if free[d]), None)
            if seed is None:
                return
        free[seed] = False
        yield seed, int(start[seed]), int(left[seed]), sequence, window - room
        room -= int(left[seed])
        cut = None
        for group in index.neighbours(seed, free):
            for near in group.tolist():
                if left[near] <= room:
                    free[near] = False
                    yield near, int(start[near]), int(left[near]), sequence, window - room
                    room -= int(left[near])
                elif cut is None:
                    cut = near
                if not room:
                    break
            # Further groups are only asked for while no match fills the window.
            if not room or cut is not None:
                break
        if room and cut is not None:
            yield cut, int(start[cut]), room, sequence, window - room
            start[cut] += room
            left[cut] -= room
            room = 0
        # With room and no neighbour left, the next free document joins the window as a new seed.
        seed = cut if not room and cut is not None and free[cut] else None
        if room:
            seed = next((d for d in order if free[d]), None)
            if seed is None:
                return
            if left[seed] > room:
                yield seed, int(start[seed]), room, sequence, window - room
                start[seed] += room
                left[seed] -= room
                room = 0
        if not room:
            sequence, room = sequence + 1, window


def _pieces(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, index: Bm25, first: int) -> pa.RecordBatch:
    sizes = np.diff(ends)
    doc, start, length, sequence, offset = np.array(list(pack(sizes, index)), np.int64).reshape(-1, 5).T
    crc = [zlib.crc32(ids[a : a + n]) for a, n in zip((ends[doc] + start).tolist(), length.tolist())]
    columns = [doc_ids.take(pa.array(doc)), start, length, np.array(crc, np.int64), sizes[doc], first + sequence, offset]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most WINDOW tokens."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(tokenizer_path)
        first = TaskContext.get().partitionId() << 36
        names, ids, sizes, owners, words, tokens, n = [], [], [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            return _pieces(pa.concat_arrays(names), np.concatenate(ids), ends, Bm25(np.concatenate(owners), np.concatenate(words), n), first)

        for batch in batches:
            for lo, hi, flat, offsets in tb.slices(batch.column(1)):
                found, ends, owner, hashes = encoder.encode(flat, offsets)
                names.append(batch.column(0).slice(lo, hi - lo))
                ids.append(found)
                sizes.append(np.diff(ends))
                owners.append(owner + n)
                words.append(hashes)
                tokens, n = tokens + len(found), n + hi - lo
                if tokens >= SHARD_TOKENS:
                    done = shard()
                    yield done
                    first = done.column(5)[len(done) - 1].as_py() + 1
                    names, ids, sizes, owners, words, tokens, n = [], [], [], [], [], 0, 0
        if n:
            yield shard()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


_ENCODERS: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordIds(load_tokenizer(path))
    return _ENCODERS[path]
