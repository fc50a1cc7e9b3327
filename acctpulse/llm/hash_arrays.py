"""Sorted arrays of 64-bit hashes with counts: exchanged in blocks, stored once, memory-mapped by workers."""

from __future__ import annotations

import mmap
import os
import sys
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from acctpulse.llm.storage import mounted

#: Entries that a task holds before it hands them on.
RUN_ENTRIES = 4 << 20
BLOCK = "bucket int, keys binary, counts binary"
ALIGNED = 64
#: From Python 3.13 on, a map needs no open file; a process may have some 65,000 maps, but often only 1,024 files.
NO_FILE = {"trackfd": False} if sys.version_info >= (3, 13) else {}
MOST_MAPS = 50_000 if NO_FILE else 500


def merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with summed counts."""
    flat = np.concatenate(keys)
    order = np.argsort(flat)
    flat, summed = flat[order], np.concatenate(counts)[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]])) if len(flat) else np.zeros(0, np.int64)
    return flat[first], np.add.reduceat(summed, first) if len(flat) else summed


def blocks(runs: Iterator[tuple[np.ndarray, np.ndarray]], bucket_of, count_type) -> Iterator[pa.RecordBatch]:
    """Merge small runs of sorted keys and cut them into one block per bucket."""
    keys, counts, held = [], [], 0
    for own, n in runs:
        keys.append(own)
        counts.append(n)
        held += len(own)
        if held >= RUN_ENTRIES:
            yield cut(*merge(keys, counts), bucket_of, count_type)
            keys, counts, held = [], [], 0
    if held:
        yield cut(*merge(keys, counts), bucket_of, count_type)


def cut(keys: np.ndarray, counts: np.ndarray, bucket_of, count_type) -> pa.RecordBatch:
    bucket = bucket_of(keys)
    order = np.argsort(bucket, kind="stable")
    keys, counts, bucket = keys[order], counts[order].astype(count_type), bucket[order]
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    ends = [*first[1:].tolist(), len(keys)]
    rows = [(int(bucket[a]), keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(first.tolist(), ends)]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
        ["bucket", "keys", "counts"],
    )


def merged_buckets(batches: Iterator[pa.RecordBatch], key_type, count_type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The buckets of a task's blocks, each merged."""
    parts: dict[int, tuple[list, list]] = {}
    for batch in batches:
        for bucket, keys, counts in zip(*(batch.column(i) for i in range(3))):
            own = parts.setdefault(bucket.as_py(), ([], []))
            own[0].append(np.frombuffer(keys.as_buffer(), key_type))
            own[1].append(np.frombuffer(counts.as_buffer(), count_type))
    for bucket in sorted(parts):
        yield bucket, *merge(*parts.pop(bucket))


def save(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write arrays into one file so that readers see all of it or none; a repeated task writes the same again."""
    path = os.path.join(mounted(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{os.getpid()}.{os.urandom(4).hex()}"
    with open(part, "wb") as f:
        for values in arrays:
            f.write(bytes(-f.tell() % ALIGNED))
            np.save(f, values)
    os.replace(part, path)


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Arrays:
    """Memory-mapped arrays of a model folder, by file; a missing file holds empty arrays.

    The number of files grows with the table, so no map keeps its file open where Python allows that, and
    only the most recently used ones stay mapped.
    """

    def __init__(self, folder: str, most: int = MOST_MAPS):
        self.folder, self.most = mounted(folder), most
        self.maps: OrderedDict[str, list[np.ndarray]] = OrderedDict()

    def get(self, name: str, n: int) -> list[np.ndarray]:
        """The ``n`` arrays that one ``save`` wrote."""
        if name in self.maps:
            self.maps.move_to_end(name)
            return self.maps[name]
        if len(self.maps) >= self.most:
            self.maps.popitem(last=False)
        self.maps[name] = arrays = self._load(name) or [np.zeros(0, np.uint64)] * n
        return arrays

    def _load(self, name: str) -> list[np.ndarray]:
        try:
            f = open(os.path.join(self.folder, name), "rb")
        except FileNotFoundError:
            return []
        arrays = []
        with f:
            data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ, **NO_FILE)
            while f.tell() < len(data):
                np.lib.format.read_magic(f)
                shape, _, kind = np.lib.format.read_array_header_1_0(f)
                arrays.append(np.ndarray(shape, kind, data, f.tell()))
                end = f.tell() + arrays[-1].nbytes
                f.seek(end + -end % ALIGNED)
        return arrays


def hash_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
