"""Tables of sorted hashes, built by Spark tasks in a shared folder and memory-mapped by later tasks.

A table is cut into buckets by the leading bits of its codes. Map tasks send each
bucket whole arrays instead of single rows, already combined per task, so a code
that a third of the input carries reaches its bucket once per task. One file per
bucket holds the codes in order and their values. Readers map the files, so the
page cache holds a table once per machine, however many workers read it.

The folder must be one that every executor reaches: a mounted path, or a store that
pyarrow opens by its address (its files are then copied once per worker).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs

#: Entries that a map task gathers before it combines and sends them.
FLUSH_ENTRIES = 1_500_000

Arrays = dict[str, np.ndarray]


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the leading 32 bits; in the order of the codes."""
    return (((codes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def bucket_count(df) -> int:
    """As many buckets as the session's shuffles have partitions, which is sized to the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(names: Iterable[str]) -> str:
    return ", ".join(["bucket int", *(f"{n} binary" for n in names)])


def pack(bucket: np.ndarray, arrays: Arrays) -> pa.RecordBatch:
    """One row per bucket with the bytes of its entries; ``bucket`` must be ascending."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(bucket))
    columns = [pa.array(bucket[cuts], pa.int32())]
    columns += [pa.array([a[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary()) for a in arrays.values()]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", *arrays])


def unpack(table: pa.Table, kinds: dict[str, str]) -> Arrays:
    """The entries of all rows of a bucket."""
    joined = lambda name: b"".join(x.as_buffer() for chunk in table[name].chunks for x in chunk)
    return {name: np.frombuffer(joined(name), kind) for name, kind in kinds.items()}


def summed(codes: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct codes in order, with the sums of their values."""
    if not len(codes):
        return codes, *values
    order = np.argsort(codes)
    codes = codes[order]
    cuts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[cuts], *(np.add.reduceat(v[order], cuts) for v in values)


def gathered(parts: Iterable[Arrays], send: Callable[[Arrays], Iterator[pa.RecordBatch]], entries: int = FLUSH_ENTRIES) -> Iterator[pa.RecordBatch]:
    """Join small parts until they hold ``entries``, then hand them to ``send``."""
    held: list[Arrays] = []
    size = 0
    join = lambda: {k: np.concatenate([p[k] for p in held]) for k in held[0]}
    for part in parts:
        held.append(part)
        size += len(next(iter(part.values())))
        if size >= entries:
            yield from send(join())
            held, size = [], 0
    if size:
        yield from send(join())


def save(folder: str, bucket: int, arrays: Arrays) -> None:
    """Write a bucket's file under a name of its own, then rename it: a repeated task leaves the same file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    batch = pa.RecordBatch.from_arrays([pa.array(a) for a in arrays.values()], names=list(arrays))
    with store.open_output_stream(own := f"{path}/{uuid.uuid4().hex}.part") as out, pa.ipc.new_file(out, batch.schema) as to:
        to.write_batch(batch)
    store.move(own, f"{path}/{bucket}.arrow")


@lru_cache(maxsize=512)
def _opened(folder: str, bucket: int) -> pa.RecordBatch:
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{bucket}.arrow"
    if isinstance(store, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return pa.ipc.open_file(pa.memory_map(copy.name)).get_batch(0)


@dataclass(frozen=True)
class HashArrays:
    """A finished table: its folder, and the number of codes in each bucket."""

    folder: str
    sizes: tuple[int, ...]

    @property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)]).astype(np.int64)

    def column(self, bucket: int, name: str) -> np.ndarray:
        return _opened(self.folder, bucket)[name].to_numpy(zero_copy_only=True)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Positions of ascending codes in the whole table, -1 where a code is absent."""
        out = np.full(len(codes), -1, np.int64)
        cuts = np.searchsorted(bucket_of(codes, len(self.sizes)), np.arange(len(self.sizes) + 1))
        for b, offset in enumerate(self.offsets[:-1]):
            i, j = cuts[b], cuts[b + 1]
            if i < j and self.sizes[b]:
                known = self.column(b, "code")
                at = np.minimum(np.searchsorted(known, codes[i:j]), len(known) - 1)
                out[i:j] = np.where(known[at] == codes[i:j], at + offset, -1)
        return out

    def take(self, name: str, at: np.ndarray, folder: str | None = None) -> np.ndarray:
        """Values at positions from ``find``; 0 where the position is -1. ``folder``: of a table cut the same way."""
        source = HashArrays(folder or self.folder, self.sizes)
        known = np.flatnonzero(at >= 0)
        offsets = self.offsets
        cuts = np.searchsorted(at[known], offsets)
        out = None
        for b in np.flatnonzero(np.diff(cuts)):
            rows = known[cuts[b] : cuts[b + 1]]
            values = source.column(int(b), name)
            # Buckets may hold a column in different widths.
            out = np.zeros(len(at), values.dtype) if out is None else out.astype(np.promote_types(out.dtype, values.dtype), copy=False)
            out[rows] = values[at[rows] - offsets[b]]
        return np.zeros(len(at), np.int64) if out is None else out


def finished(folder: str, buckets: int, sizes: Iterable[tuple[int, int]]) -> HashArrays:
    """The table in ``folder``, given (bucket, number of codes) of the buckets that have any."""
    found = dict(sizes)
    return HashArrays(folder, tuple(int(found.get(b, 0)) for b in range(buckets)))
