"""Benchmark decontamination: short test items found inside long documents.

An item counts as leaked when a document holds at least 0.8 of its distinct five-word shingles; an item of
fewer words is one shingle, which may stand anywhere in a document.  The search is a MinHash containment
search partitioned by item size: each item is sketched by its smallest shingle hashes, as many as the
largest item of its size class could lack plus one.  A document that contains the item must therefore hold
a sketched shingle, whatever its own length, so no leak is missed.  Documents that do are verified against
the item's exact shingles.

Spark's tasks index the benchmark into files of the shared folder, which workers memory-map, so its size is
bounded by no one's memory and documents are read once.  Letters A-Z are lower-cased.  Null or empty items
and documents never match; repeated items and documents are reported each; empty tables give no leaks.
Other columns are ignored by ``find_leaks`` and kept by ``drop_leaking``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.llm import textbytes as tb
from acctpulse.llm.hash_arrays import Arrays, find, save
from acctpulse.llm.storage import new_folder

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
FILE_BYTES = 16 << 20
FOUND = "array<struct<item_id: long, n_shingles: long, n_shared: long>>"


def shingle_set(text: bytes, k: int) -> set[bytes]:
    """Distinct runs of k words."""
    w = text.lower().split()
    return {b" ".join(w[i : i + k]) for i in range(len(w) - k + 1)}


def shingle_hashes(hashes: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of k words; runs of another length hash differently."""
    found, at = tb.runs(hashes, owner, k)
    return tb.mix(found + np.uint64(k)), owner[at]


def sketch_size(n: int, share: float) -> int:
    """Smallest hashes to keep of an item with n shingles: enough for the largest of its size class."""
    largest = (1 << int(n).bit_length()) - 1
    return largest - int(np.ceil(share * largest - 1e-9)) + 1


def save_items(folder: str, name: str, ids: pa.Array, texts: pa.Array, k: int, share: float) -> list[int]:
    """Index some items into one file; returns the lengths of their shingles."""
    hashes, owners, sketches, widths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
    flats, sizes = [], []
    for lo, hi, flat, offsets in tb.slices(texts):
        start, end, owner = tb.words(flat, offsets)
        words = tb.Hasher(tb.lower(flat))(start, end)
        widths[lo:hi] = np.minimum(np.bincount(owner, minlength=hi - lo), k)
        for width in np.unique(widths[lo:hi][widths[lo:hi] > 0]).tolist():
            found, item = shingle_hashes(words, owner, width)
            for i in np.flatnonzero(widths[lo:hi] == width).tolist():
                own = np.unique(found[slice(*np.searchsorted(item, [i, i + 1]))])
                hashes.append(own)
                owners.append(np.full(len(own), lo + i))
                sketches.append(own[: sketch_size(len(own), share)])
        flats.append(flat)
        sizes.append(np.diff(offsets))
    flat_hashes, flat_owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(flat_hashes, kind="stable")
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    save(
        folder, name, np.unique(np.concatenate(sketches)), flat_hashes[order], flat_owners[order],
        np.bincount(flat_owners, minlength=len(texts)), widths, np.stack([ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), known]),
        np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64), np.concatenate(flats),
    )
    return np.unique(widths[widths > 0]).tolist()


@dataclass
class Benchmark:
    """Where the indexed items lie, and which lengths their shingles have."""

    folder: str
    files: list[str]
    widths: list[int]
    share: float


def index_benchmark(benchmark: DataFrame, k: int = SHINGLE_WORDS, share: float = MIN_CONTAINMENT) -> Benchmark:
    """Index all items; the driver gets a file's name from each task."""
    folder = new_folder(benchmark.sparkSession, "benchmark")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def hand_on() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, texts = (table.column(i).combine_chunks() for i in range(2))
            # Named for what it holds, so a repeated task writes the same file.
            name = f"items-{tb.checksum(texts)}-{tb.checksum(ids.cast(pa.string()))}"
            widths = save_items(folder, name, ids, texts, k, share)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([widths], pa.list_(pa.int64()))], ["file", "widths"])

        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= FILE_BYTES:
                yield hand_on()
                held = []
        if sum(map(len, held)):
            yield hand_on()

    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    stored = items.mapInArrow(index, "file string, widths array<long>").collect()
    return Benchmark(folder, [r.file for r in stored], sorted({w for r in stored for w in r.widths}), share)


def search(texts: pa.Array, benchmark: Benchmark) -> list[list[dict]]:
    """The items that each text contains."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    arrays = Arrays(benchmark.folder)
    for lo, _, flat, offsets in tb.slices(texts):
        start, end, owner = tb.words(flat, offsets)
        words = tb.Hasher(tb.lower(flat))(start, end)
        parts = [shingle_hashes(words, owner, width) for width in benchmark.widths]
        if not parts:
            continue
        hashes, owner = (np.concatenate(p) for p in zip(*parts))
        exact: dict[tuple[int, int], set[bytes]] = {}
        for name in benchmark.files:
            sketches, known, owners, sizes, widths, ids, ends, items = arrays.get(name, 8)
            likely = np.unique(owner[find(sketches, hashes)[1]])
            if not len(likely):
                continue
            mine = find(likely, owner)[1]
            mine[mine] = find(known, hashes[mine])[1]
            pairs = np.unique(np.stack([owner[mine].astype(np.uint64), hashes[mine]]), axis=1)
            first, last = (np.searchsorted(known, pairs[1], side=s) for s in ("left", "right"))
            rows = np.repeat(pairs[0].astype(np.int64), last - first)
            steps = np.arange(len(rows)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            which = owners[np.repeat(first, last - first) + steps]
            keys, counts = np.unique(rows * len(sizes) + which, return_counts=True)
            enough = counts >= benchmark.share * sizes[keys % len(sizes)] - 1e-9
            for key in keys[enough].tolist():
                row, item = divmod(key, len(sizes))
                width = int(widths[item])
                if (row, width) not in exact:
                    exact = {(row, width): shingle_set(flat[offsets[row] : offsets[row + 1]].tobytes(), width)}
                wanted = shingle_set(items[ends[item] : ends[item + 1]].tobytes(), width)
                shared = len(wanted & exact[row, width])
                if shared >= benchmark.share * len(wanted) - 1e-9:
                    name_of = int(ids[0, item]) if ids[1, item] else None
                    found[lo + row].append({"item_id": name_of, "n_shingles": len(wanted), "n_shared": shared})
    return found


def _leaks(benchmark: Benchmark) -> Column:
    @F.arrow_udf(FOUND)
    def leaks(texts: pa.Array) -> pa.Array:
        fields = [("item_id", pa.int64()), ("n_shingles", pa.int64()), ("n_shared", pa.int64())]
        return pa.array(search(texts, benchmark), pa.list_(pa.struct(fields)))

    return leaks.asNondeterministic()(F.col("text"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, k: int = SHINGLE_WORDS, share: float = MIN_CONTAINMENT) -> DataFrame:
    """doc_id, item_id, n_shingles of the item, n_shared and containment of each leaked item."""
    found = docs.select("doc_id", _leaks(index_benchmark(benchmark, k, share)).alias("found")).where(F.size("found") > 0)
    return found.select("doc_id", F.inline("found")).withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, k: int = SHINGLE_WORDS, share: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents, all columns, that contain no benchmark item."""
    return docs.where(F.size(_leaks(index_benchmark(benchmark, k, share))) == 0)
