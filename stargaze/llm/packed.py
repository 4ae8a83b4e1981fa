"""Counting of 64-bit keys in packed rows.

Billions of small rows are costly to shuffle one by one. Here a task sends its
keys as a few binary arrays, one per range of keys, and each range meets in one
group whose size the number of ranges keeps bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 32 << 20
HELD_KEYS = 1 << 21
COUNTS = "range int, keys binary, counts binary"
_SCHEMA = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def range_bits(texts: DataFrame, column: str = "text") -> int:
    """Leading key bits that cut the words of all texts into ranges of about RANGE_BYTES of text."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, int(size // RANGE_BYTES).bit_length())


def cut(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Ranges of sorted keys by their leading bits."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = [0, *edges.tolist(), len(keys)]
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their total counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def send_counts(parts: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of COUNTS for a task's keys, summed before they are sent."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        keys, counts = held[0]
        rows = [{"range": i, "keys": keys[s].tobytes(), "counts": counts[s].tobytes()} for i, s in cut(keys, bits)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    def merge() -> None:
        held[:] = [summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))]

    for keys in parts:
        held.append(np.unique(keys, return_counts=True))
        if sum(len(k) for k, _ in held) >= 2 * HELD_KEYS:
            merge()
            if len(held[0][0]) >= HELD_KEYS:
                yield from flush()
                held.clear()
    if held:
        merge()
        yield from flush()


def to_planes(values: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes before all second ones and so on: what varies little then compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    """The array that `to_planes` took apart."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(size, -1).T.tobytes(), kind)


def arrays(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """All binary values of a column as one array."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def total_counts(sent: DataFrame) -> DataFrame:
    """One row per range with all its distinct keys in order and their counts, and the sums of both."""
    def merge(table: pa.Table) -> pa.Table:
        keys, counts = summed(arrays(table, "keys", "<u8"), arrays(table, "counts", "<i8"))
        return pa.table({"range": pa.array([table.column("range")[0].as_py()], pa.int32()),
                         "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
                         "n_keys": pa.array([len(keys)], pa.int64()), "total": pa.array([int(counts.sum())], pa.int64())})
    return sent.groupBy("range").applyInArrow(merge, f"{COUNTS}, n_keys bigint, total bigint")


def at_least(counted: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that occur `least` times or more and their counts, in order, on the driver.

    The caller picks `least` as a share of the total, which bounds their number.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0), batch.column(1)):
                keys, counts = np.frombuffer(keys.as_py(), "<u8"), np.frombuffer(counts.as_py(), "<i8")
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array([keys[often].tobytes()], pa.binary()),
                                                  pa.array([counts[often].tobytes()], pa.binary())], names=["keys", "counts"])
    table = counted.select("keys", "counts").mapInArrow(pick, "keys binary, counts binary").toArrow()
    keys, counts = arrays(table, "keys", "<u8"), arrays(table, "counts", "<i8")
    order = np.argsort(keys)
    return keys[order], counts[order]
