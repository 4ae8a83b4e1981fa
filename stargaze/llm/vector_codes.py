"""Compress vectors into short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in whole numbers by rounds of assigning all parts and
moving each entry to the mean of its parts, so every run gives the same codes.
A round only does the work that the last one made necessary: a part whose entry
did not move keeps its stored exact distance and is compared with the moved
entries alone, since no other entry can have come nearer; parts whose entry
moved look at all entries again.

Vectors stay in blocks of rows with their codes and distances. Each round writes
the blocks anew, to one of two folders in turn, and with them the sums that the
next codebooks need; only these sums, summed up, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze.session import new_work_dir

#: Numbers that one block of vectors holds.
BLOCK_VALUES = 1 << 19

#: Per part of the vector: its codebook, one row of whole numbers for each entry.
Codebooks = list[np.ndarray]


def _cuts(length: int, parts: int) -> list[slice]:
    return [slice(length * i // parts, length * (i + 1) // parts) for i in range(parts)]


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def _distance(vectors: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = vectors - entry
    return np.einsum("ij,ij->i", apart, apart)


def assign(vectors: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring codes and distances of one part up to date with its codebook, in place.

    `moved` tells which entries changed since the codes were given. Of equally
    near entries the lowest one counts.
    """
    settled = ~moved[codes]
    for rows, entries in ((settled, np.flatnonzero(moved)), (~settled, np.arange(len(book)))):
        if not rows.any() or not len(entries):
            continue
        part, code, distance = vectors[rows], codes[rows], distances[rows]
        if rows is not settled:
            distance = np.full(len(part), np.iinfo(np.int64).max)
        for entry in entries:
            new = _distance(part, book[entry])
            better = (new < distance) | ((new == distance) & (entry < code))
            code[better], distance[better] = entry, new[better]
        codes[rows], distances[rows] = code, distance


def _usable(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Rows whose vector holds only finite numbers, small enough for exact 64-bit distances."""
    value = F.col(column)
    limit = F.sqrt(F.lit(2.0 ** 60) / F.greatest(F.size(value), F.lit(1))) / scale
    return vectors.where(value.isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= limit)))


def _codebook_totals(state: DataFrame) -> list[int]:
    """All blocks' sums, added up by position; exact beyond 64 bits."""
    rows = (state.select(F.posexplode("sums").alias("at", "value")).groupBy("at")
            .agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("value")).collect())
    return [int(row.value) for row in sorted(rows, key=lambda row: row["at"])]


def encode(vectors: DataFrame, column: str = "embedding", order: str = "vec_id", keep: Sequence[str] = (),
           parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Give every vector its code; returns the rows (`order`, `keep`, `code`, `error`) and the codebooks.

    Components are scaled and rounded down. The codebooks start as the vectors
    of the `entries` smallest `order` values (nulls last; fewer vectors, fewer
    entries). `code` lists each part's entry, `error` sums the squared distances.
    Left out are null vectors, those with null, infinite or missing numbers or
    with numbers too large for exact distances (beyond 2**30 / sqrt(length) once
    scaled), and those whose length is not that of the first vector. Parts
    differ by one in length where a vector can't be cut equally. Repeated rows
    are vectors of their own, an empty table has no codes. Columns other than
    those named are dropped.
    """
    spark = vectors.sparkSession
    columns = list(dict.fromkeys([order, *keep]))
    usable = _usable(vectors.select(column, *columns), column, scale)
    first = usable.orderBy(F.col(order).asc_nulls_last(), column).limit(entries).select(column).toArrow()
    seeds = first.column(0).to_pylist()
    length = len(seeds[0]) if seeds else 0
    seeds = [seed for seed in seeds if len(seed) == length]
    start = _whole(np.array(seeds, np.float64).reshape(len(seeds), length), scale)
    cuts = _cuts(length, parts)
    books = [start[:, cut] for cut in cuts]
    if not seeds:
        return usable.select(*columns, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), books

    rows = usable.where(F.size(column) == length).select(F.struct(*columns).alias("kept"), F.col(column).alias("vector"))
    state = _blocks(rows, length)
    moved = [np.ones(len(book), bool) for book in books]
    folder = new_work_dir(spark, "vector-codes")
    for number in range(rounds + 1):
        place = f"{folder}/{number % 2}"
        _assigned(state, books, moved, cuts, scale).write.mode("overwrite").parquet(place)
        state = spark.read.schema(state.schema).parquet(place)
        if number < rounds:
            books, moved = _moved(books, _codebook_totals(state))
    return _unpacked(state, rows.schema["kept"].dataType, parts).select("kept.*", "code", "error"), books


def _moved(books: Codebooks, totals: list[int]) -> tuple[Codebooks, list[np.ndarray]]:
    """The means of all entries' parts, rounded down, and which entries they changed; unused ones stay."""
    new, at = [], 0
    for book in books:
        size, width = book.shape
        counts, sums = totals[at:at + size], totals[at + size:at + size + size * width]
        at += size + size * width
        new.append(np.array([[s // n for s in sums[i * width:(i + 1) * width]] if n else book[i] for i, n in enumerate(counts)],
                            np.int64).reshape(size, width))
    return new, [(a != b).any(axis=1) for a, b in zip(books, new)]


def _blocks(rows: DataFrame, length: int) -> DataFrame:
    """Rows gathered into blocks, not assigned yet."""
    kept, vector = rows.schema["kept"].dataType, rows.schema["vector"].dataType
    size = max(1, BLOCK_VALUES // max(1, length))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                whole = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), column) for column in part.columns]
                yield pa.RecordBatch.from_arrays([*whole, pa.array([b""]), pa.array([b""]), pa.array([[]], pa.list_(pa.int64()))],
                                                 names=["kept", "vectors", "codes", "distances", "sums"])
    schema = T.StructType([T.StructField("kept", T.ArrayType(kept)), T.StructField("vectors", T.ArrayType(vector)),
                           T.StructField("codes", T.BinaryType()), T.StructField("distances", T.BinaryType()),
                           T.StructField("sums", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(pack, schema)


def _assigned(state: DataFrame, books: Codebooks, moved: list[np.ndarray], cuts: list[slice], scale: int) -> DataFrame:
    """Every block with its codes and distances brought up to date, and the counts and sums of each entry's parts."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                block = batch.slice(at, 1)
                lists = block.column(1).flatten()
                vectors = _whole(lists.flatten().to_numpy(zero_copy_only=False), scale).reshape(len(lists), -1)
                shape = (len(cuts), len(lists))
                stored = block.column(2)[0].as_py()
                codes = np.frombuffer(stored, np.int32).reshape(shape).copy() if stored else np.zeros(shape, np.int32)
                distances = (np.frombuffer(block.column(3)[0].as_py(), np.int64).reshape(shape).copy() if stored
                             else np.zeros(shape, np.int64))
                sums = []
                for cut, book, changed, code, distance in zip(cuts, books, moved, codes, distances):
                    part = vectors[:, cut]
                    assign(part, book, changed, code, distance)
                    total = np.zeros_like(book)
                    np.add.at(total, code, part)
                    sums += [np.bincount(code, minlength=len(book)), total.ravel()]
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), block.column(1), pa.array([codes.tobytes()]), pa.array([distances.tobytes()]),
                     pa.array([np.concatenate(sums)], pa.list_(pa.int64()))], names=block.schema.names)
    return state.mapInArrow(update, state.schema)


def _unpacked(state: DataFrame, kept: T.DataType, parts: int) -> DataFrame:
    """One row per vector again."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, distances in zip(*(batch.column(i) for i in range(3))):
                codes = np.frombuffer(codes.as_py(), np.int32).reshape(parts, -1).T
                offsets = pa.array(np.arange(0, codes.size + 1, parts), pa.int32())
                error = np.frombuffer(distances.as_py(), np.int64).reshape(parts, -1).sum(axis=0)
                yield pa.RecordBatch.from_arrays([block.values, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())),
                                                  pa.array(error)], names=["kept", "code", "error"])
    schema = T.StructType([T.StructField("kept", kept), T.StructField("code", T.ArrayType(T.IntegerType())),
                           T.StructField("error", T.LongType())])
    return state.select("kept", "codes", "distances").mapInArrow(rows, schema)


def digest(books: Codebooks) -> str:
    """SHA-256 of all entries' numbers in order of part, entry and position."""
    return hashlib.sha256(",".join(str(number) for book in books for number in book.ravel()).encode()).hexdigest()


def with_total_error(codes: DataFrame, label: str) -> DataFrame:
    """Add `label_error`: the errors of all rows of the same label added up, nulls as one label."""
    totals = codes.groupBy(F.col(label).alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col(label).eqNullSafe(F.col("of_label"))).drop("of_label")
