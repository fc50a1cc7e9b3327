"""Exact removal of repeated passages by a distributed sparse suffix array.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a smaller id.

Not every suffix is sorted.  Each window of LENGTH bytes points to the CORE-byte string in it with the
smallest hash, so equal windows point to equal places; only these anchors matter, and of them only
those whose core occurs in two documents (found by exchanging core hashes first).  The suffixes at
the anchors, each with the few bytes before it that its windows reach, are sorted in every task, front
coded (each holds only what differs from the one before) and exchanged.  Loser trees merge the runs;
they know how long a prefix every candidate shares with the last output and compare only beyond it.
In the merged order equal cores are neighbours, and the smallest document of each window is read off.

A core that occurs very often, as in a footer, would bring all its surroundings to one task.  Its
windows are exchanged by their own hashes instead, each with the smallest and largest document that a
task saw, so they spread over all tasks.

Workers memory-map that table and cut their texts, so no text is shuffled.

Null texts are empty.  Rows with a null id neither lose bytes nor make others lose any; rows that
repeat an id don't affect each other; an empty table gives an empty result.  The shared folder must be
mounted on all workers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm import textbytes as tb
from acctpulse.llm.hash_arrays import BLOCK, Arrays, blocks, find, hash_bucket, merged_buckets, save
from acctpulse.llm.storage import new_folder, text_bytes

LENGTH = 50
CORE = 24
REACH = LENGTH - CORE
#: A row: the suffix from the anchor, its length, the bytes before it, their number.
ROW = LENGTH + REACH + 2
#: Bytes of text whose suffixes one bucket holds on average.
BUCKET_BYTES = 5 << 20
RUN_ROWS = 1 << 18
#: Suffixes with the same core that one task may have to compare; windows of more frequent cores are exchanged singly.
CORE_ROWS = 10_000
#: Core counts hold the texts in the bits below this one and the anchors from it on.
ANCHOR = 1 << 24
#: Without ``shared``, a row holds window hashes and their documents.
RUNS = "bucket int, shared binary, rests binary, docs binary"


def core_bucket(cores: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each core; anchors have small hashes, so these are mixed anew."""
    return hash_bucket(tb.mix(cores), buckets)


def stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, offsets, rows and first positions of stretches that together hold every window once.

    A text longer than a slice comes in parts that overlap by less than a window.
    """
    for lo, hi, flat, offsets in tb.slices(texts):
        if len(flat) <= 2 * tb.SLICE_BYTES:
            yield flat, offsets, np.arange(lo, hi), np.zeros(hi - lo, np.int64)
            continue
        for at in range(0, len(flat), tb.SLICE_BYTES):
            part = flat[at : at + tb.SLICE_BYTES + LENGTH - 1]
            yield part, np.array([0, len(part)]), np.array([lo]), np.array([at])


def anchors(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor position, first and last window start that point to it, and core hash."""
    n = len(flat) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    at = np.arange(len(flat) - CORE + 1)
    cores = tb.Hasher(flat)(at, at + CORE)
    # The position breaks ties, so the first of equal cores wins wherever the window stands.
    low = (cores & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = REACH + 1 - width
    low = np.minimum(low[: len(low) - rest], low[rest:])
    inside = np.zeros(len(flat) + 1, np.int32)
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:n]) > 0)
    anchor = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(anchor) else start
    last = np.append(new[1:], len(start)) - 1 if len(new) else new
    return anchor[new], start[new], start[last], cores[anchor[new]]


def context_rows(flat: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The ROW bytes of each anchor."""
    rows = np.zeros((len(anchor), ROW), np.uint8)
    padded = np.concatenate([flat, np.zeros(LENGTH, np.uint8)])
    after, before = last + LENGTH - anchor, anchor - first
    step = np.arange(LENGTH)
    rows[:, :LENGTH] = padded[anchor[:, None] + step] * (step < after[:, None])
    step = np.arange(REACH)
    rows[:, LENGTH + 1 : -1] = padded[first[:, None] + step] * (step < before[:, None])
    rows[:, LENGTH], rows[:, -1] = after, before
    return rows


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash of each row, some thousand rows at a time."""
    step = tb.SLICE_BYTES // (2 * ROW)
    parts = [np.zeros(0, np.uint64)]
    for i in range(0, len(rows), step):
        start = np.arange(len(rows[i : i + step])) * ROW
        parts.append(tb.Hasher(rows[i : i + step].ravel())(start, start + ROW))
    return np.concatenate(parts)


def front_coded(rows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray]:
    """A sorted run: bytes shared with the row before, the remaining bytes, and the smallest document."""
    order = np.argsort(docs, kind="stable")
    order = order[np.argsort(rows[order].view(f"S{ROW}").ravel(), kind="stable")]
    rows, docs = rows[order], docs[order]
    differs = rows[1:] != rows[:-1]
    shared = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), ROW)]).astype(np.uint8)
    new = shared < ROW
    rows, docs, shared = rows[new], docs[new], shared[new]
    return shared, rows[np.arange(ROW) >= shared[:, None]].tobytes(), docs


def merge_runs(runs: list[tuple[bytes, bytes, list[int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge front-coded runs: (bytes shared with the last output, row, document), in order of rows.

    A loser tree.  ``known[i]`` is how long a prefix the next row of run i shares with the row that
    beat it last.  A longer shared prefix means a smaller row, so bytes are compared only on a tie, and
    only beyond the prefix.
    """
    k = max(1, len(runs))
    heads: list[bytes | None] = [rests[:ROW] if docs else None for _, rests, docs in runs] or [None]
    known, place, byte = [0] * k, [0] * k, [ROW] * k
    read = int.from_bytes

    def loses(a: int, b: int) -> bool:
        """Whether the next row of run a comes after that of run b; notes what the later one shares."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return x is None
        if known[a] != known[b]:
            return known[a] < known[b]
        same = known[a]
        if x == y:
            known[b] = ROW
            return False
        apart = read(x[same:], "big") ^ read(y[same:], "big")
        same = ROW - (apart.bit_length() + 7) // 8
        if x[same] > y[same]:
            known[a] = same
            return True
        known[b] = same
        return False

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if loses(a, b) else (a, b)
    best = winners[1] if k > 1 else 0
    while (row := heads[best]) is not None:
        shared, rests, docs = runs[best]
        at = place[best]
        yield known[best], row, docs[at]
        at += 1
        if at < len(docs):
            same, begin = shared[at], byte[best]
            heads[best] = row[:same] + rests[begin : begin + ROW - same]
            place[best], byte[best], known[best] = at, begin + ROW - same, same
        else:
            heads[best] = None
        node = (best + k) >> 1
        while node:
            other = losers[node]
            if loses(best, other):
                losers[node], best = best, other
            node >>= 1


def first_documents(merged: Iterator[tuple[int, bytes, int]]) -> Iterator[tuple[bytes, list[int]]]:
    """For each distinct row, the smallest document of each of its windows (one number if all agree)."""

    def settle(group: list[list]) -> Iterator[tuple[bytes, list[int]]]:
        if len(group) == 1:
            yield group[0][0], [group[0][1]]
            return
        least: dict[bytes, int] = {}
        windows = []
        for row, doc in group:
            before = row[-1]
            text = row[LENGTH + 1 : LENGTH + 1 + before] + row[: row[LENGTH]]
            # The same string at another distance from its core would have another anchor.
            own = [text[i : i + LENGTH] for i in range(len(text) - LENGTH + 1)]
            for w in own:
                if least.get(w, doc) >= doc:
                    least[w] = doc
            windows.append(own)
        for (row, _), own in zip(group, windows):
            docs = [least[w] for w in own]
            yield row, docs[:1] if min(docs) == max(docs) else docs

    group: list[list] = []
    for same, row, doc in merged:
        if same == ROW:
            group[-1][1] = min(group[-1][1], doc)
            continue
        if same < CORE and group:
            yield from settle(group)
            group = []
        group.append([row, doc])
    if group:
        yield from settle(group)


def window_hashes(flat: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and anchor number of each window from ``first`` to ``last``."""
    count = last - first + 1
    which = np.repeat(np.arange(len(first)), count)
    start = first[which] + np.arange(len(which)) - (np.cumsum(count) - count)[which]
    keys = tb.Hasher(flat)(start, start + LENGTH) if len(start) else np.zeros(0, np.uint64)
    return keys, start, which


def outer_documents(windows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted windows, each with its smallest document and, if there is another, its largest."""
    order = np.lexsort((docs, windows))
    windows, docs = windows[order], docs[order]
    edge = np.ones(len(windows) + 1, bool)
    np.not_equal(windows[1:], windows[:-1], out=edge[1:-1])
    least = docs[np.maximum.accumulate(np.where(edge[:-1], np.arange(len(docs)), 0))] if len(docs) else docs
    keep = edge[:-1] | (edge[1:] & (docs > least))
    return windows[keep], docs[keep]


@dataclass
class Repeats:
    """Where the tables of repeated cores and of windows' smallest documents lie, and the very frequent cores."""

    folder: str
    buckets: int
    frequent: np.ndarray

    def known(self, arrays: Arrays, cores: np.ndarray) -> np.ndarray:
        """Places of the cores that occur in two documents, in order of their buckets."""
        bucket = core_bucket(cores, self.buckets)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
        return np.concatenate([*(g[find(arrays.get(f"cores-{bucket[g[0]]}", 1)[0], cores[g])[1]] for g in groups), np.zeros(0, np.int64)]).astype(np.int64)


def _find_cores(docs: DataFrame, folder: str, buckets: int, core_rows: int) -> np.ndarray:
    """Store the hashes of the cores that two documents have; return those with more than ``core_rows`` anchors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for flat, offsets, _, _ in stretches(batch.column(0)):
                    anchor, _, _, cores = anchors(flat, offsets)
                    order = np.argsort(cores, kind="stable")
                    cores, text = cores[order], np.searchsorted(offsets, anchor[order], side="right")
                    first = np.flatnonzero(np.concatenate([[True], cores[1:] != cores[:-1]])) if len(cores) else order
                    if len(first):
                        several = np.minimum.reduceat(text, first) < np.maximum.reduceat(text, first)
                        yield cores[first], 1 + several + ANCHOR * np.diff(np.append(first, len(cores)))

        return blocks(runs(), lambda k: core_bucket(k, buckets), np.int64)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys, counts in merged_buckets(batches, np.uint64, np.int64):
            repeated = counts % ANCHOR > 1
            save(folder, f"cores-{bucket}", keys[repeated])
            frequent = keys[repeated & (counts // ANCHOR > core_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(frequent.view(np.int64))], ["core"])

    counted = docs.select("text").mapInArrow(count, BLOCK).repartitionById(buckets, F.col("bucket"))
    return np.sort(counted.mapInArrow(store, "core long").toArrow()["core"].to_numpy().view(np.uint64))


def _sort_suffixes(docs: DataFrame, repeats: Repeats) -> None:
    """Exchange sorted runs of suffixes, merge them and store each window's smallest document."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, rows, ids, buckets, windows, owners, held = Arrays(repeats.folder), [], [], [], [], [], 0

        def hand_on() -> pa.RecordBatch:
            flat, docs, bucket = np.concatenate(rows), np.concatenate(ids), np.concatenate(buckets)
            keys, outer = outer_documents(np.concatenate(windows), np.concatenate(owners))
            ends = np.searchsorted(hash_bucket(keys, repeats.buckets), np.arange(repeats.buckets + 1)).tolist()
            parts = [(b, None, keys[i:j].tobytes(), outer[i:j].tobytes()) for b, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
            for b in np.unique(bucket).tolist():
                own = np.flatnonzero(bucket == b)
                shared, rests, least = front_coded(flat[own], docs[own])
                parts.append((b, shared.tobytes(), rests, least.astype(np.int64).tobytes()))
            kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in parts], kinds[i]) for i in range(4)], ["bucket", "shared", "rests", "docs"])

        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            for flat, offsets, numbers, _ in stretches(batch.column(0)):
                anchor, first, last, cores = anchors(flat, offsets)
                at = repeats.known(arrays, cores)
                doc = names[numbers[np.searchsorted(offsets, anchor[at], side="right") - 1]]
                often = find(repeats.frequent, cores[at])[1]
                keys, _, which = window_hashes(flat, first[at[often]], last[at[often]])
                windows.append(keys)
                owners.append(doc[often][which])
                at = at[~often]
                rows.append(context_rows(flat, anchor[at], first[at], last[at]))
                ids.append(doc[~often])
                buckets.append(core_bucket(cores[at], repeats.buckets))
                # A window takes about a quarter of a suffix's memory.
                held += len(at) + len(keys) // 4
                if held >= RUN_ROWS:
                    yield hand_on()
                    rows, ids, buckets, windows, owners, held = [], [], [], [], [], 0
        if rows:
            yield hand_on()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, list] = {}
        single: dict[int, list] = {}
        for batch in batches:
            for bucket, shared, rests, docs in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if shared is None:
                    single.setdefault(bucket, []).append((np.frombuffer(rests, np.uint64), np.frombuffer(docs, np.int64)))
                else:
                    own.setdefault(bucket, []).append((shared, rests, np.frombuffer(docs, np.int64).tolist()))
        for bucket in sorted(single):
            keys, docs = outer_documents(*map(np.concatenate, zip(*single.pop(bucket))))
            # Only windows of two documents can make a text lose bytes.
            shared_by_two = np.flatnonzero(keys[1:] == keys[:-1])
            save(repeats.folder, f"windows-{bucket}", keys[shared_by_two], docs[shared_by_two])
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32())], ["bucket"])
        for bucket in sorted(own):
            rows, sizes, least = [], [], []
            for row, docs in first_documents(merge_runs(own.pop(bucket))):
                rows.append(row)
                sizes.append(len(docs))
                least += docs
            keys = row_hashes(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, ROW))
            order, size = np.argsort(keys), np.array(sizes)
            places = (np.cumsum(size) - size)[order]
            save(repeats.folder, f"rows-{bucket}", keys[order], places, size[order].astype(np.uint8), np.array(least, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32())], ["bucket"])

    named = docs.where("doc_id is not null").select("text", F.col("doc_id").cast("long").alias("doc_id"))
    named.mapInArrow(runs, RUNS).repartitionById(repeats.buckets, F.col("bucket")).mapInArrow(store, "bucket int").count()


def find_repeats(docs: DataFrame, buckets: int | None = None, core_rows: int = CORE_ROWS) -> Repeats:
    """Find every string of LENGTH bytes that documents share."""
    buckets = buckets or max(16, text_bytes(docs) // BUCKET_BYTES)
    folder = new_folder(docs.sparkSession, "suffixes")
    repeats = Repeats(folder, buckets, _find_cores(docs.where("doc_id is not null"), folder, buckets, core_rows))
    _sort_suffixes(docs, repeats)
    return repeats


def _repeated_windows(flat: np.ndarray, first: np.ndarray, last: np.ndarray, doc: np.ndarray, repeats: Repeats, arrays: Arrays) -> np.ndarray:
    """Starts of the windows at very frequent cores that a document with a smaller id has."""
    keys, start, which = window_hashes(flat, first, last)
    order = np.argsort(keys)
    keys, start, doc = keys[order], start[order], doc[which[order]]
    bucket, found = hash_bucket(keys, repeats.buckets), [np.zeros(0, np.int64)]
    for g in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(bucket)) + 1) if len(keys) else []:
        windows, firsts = arrays.get(f"windows-{bucket[g[0]]}", 2)
        place, seen = find(windows, keys[g])
        g, place = g[seen], place[seen]
        found.append(start[g[firsts[place] < doc[g]]] if len(g) else start[g])
    return np.concatenate(found)


def _repeated(flat: np.ndarray, offsets: np.ndarray, own: np.ndarray, repeats: Repeats, arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches that a document with a smaller id than the text's ``own`` has."""
    anchor, first, last, cores = anchors(flat, offsets)
    at = repeats.known(arrays, cores)
    anchor, first, last, cores = anchor[at], first[at], last[at], cores[at]
    doc = own[np.searchsorted(offsets, anchor, side="right") - 1]
    often = find(repeats.frequent, cores)[1]
    single = _repeated_windows(flat, first[often], last[often], doc[often], repeats, arrays)
    anchor, first, last, cores, doc = (x[~often] for x in (anchor, first, last, cores, doc))
    keys, bucket = row_hashes(context_rows(flat, anchor, first, last)), core_bucket(cores, repeats.buckets)
    starts, ends = [single], [single + LENGTH]
    for g in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(bucket)) + 1) if len(doc) else []:
        b = int(bucket[g[0]])
        rows, places, sizes, least = arrays.get(f"rows-{b}", 4)
        place, seen = find(rows, keys[g])
        g, place = g[seen], place[seen]
        size, begin = sizes[place], places[place]
        whole = np.flatnonzero((size == 1) & (least[begin] < doc[g]))
        starts.append(first[g[whole]])
        ends.append(last[g[whole]] + LENGTH)
        mixed = np.flatnonzero(size > 1)
        count = size[mixed].astype(np.int64)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        earlier = least[np.repeat(begin[mixed], count) + step] < np.repeat(doc[g[mixed]], count)
        one = (np.repeat(first[g[mixed]], count) + step)[earlier]
        starts.append(one)
        ends.append(one + LENGTH)
    return np.concatenate(starts), np.concatenate(ends)


def _removed(texts: pa.Array, ids: pa.Array, repeats: Repeats) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each text's bytes and which of them go."""
    arrays, own = Arrays(repeats.folder), ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    for lo, hi, flat, offsets in tb.slices(texts):
        cover = np.zeros(len(flat) + 1, np.int32)
        for part, ends, rows, base in stretches(texts.slice(lo, hi - lo)):
            start, end = _repeated(part, ends, own[lo + rows], repeats, arrays)
            np.add.at(cover, start + base[0], 1)
            np.add.at(cover, end + base[0], -1)
        gone = np.cumsum(cover[:-1]) > 0
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield flat[a:b], gone[a:b]


def removal_report(docs: DataFrame, repeats: Repeats) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each document."""

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")
    def report(texts: pa.Array, ids: pa.Array) -> pa.Array:
        rows = [
            (len(text), int(gone.sum()), int(np.sum(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()), hashlib.sha256(text[~gone].tobytes()).hexdigest())
            for text, gone in _removed(texts, ids, repeats)
        ]
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    found = report.asNondeterministic()(F.col("text"), F.col("doc_id").cast("long"))
    return docs.select("doc_id", found.alias("r")).select("doc_id", "r.*")


def kept_text(text: Column, doc_id: Column, repeats: Repeats) -> Column:
    """The text that is left; characters that lost a byte go with it, and null stays null."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, ids: pa.Array) -> pa.Array:
        left = [text[~gone].tobytes().decode("utf-8", "ignore") for text, gone in _removed(texts, ids, repeats)]
        return pa.array(left, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return kept(text, doc_id.cast("long"))
