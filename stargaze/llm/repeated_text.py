"""Remove every passage of 50 bytes or more that an earlier document also has.

All suffixes of all texts would take many times the room of the texts. So the
index is sparse: each window of 50 bytes is represented by the suffix that
starts at its smallest 24-byte hash, which two equal windows share. Runs of
windows with one such anchor form a segment. First whole segments are looked
up; where one anchor has segments that differ, their single windows are.

The index of a range of keys is a family of sorted arrays: each batch of keys
is sorted on its own and merged with earlier arrays of its size, so sizes grow
geometrically and each key is merged few times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.llm.lineage import checkpointed
from stargaze.llm.packed import range_bits
from stargaze.llm.text import RollingHash, mix, steps

ANCHOR_BYTES = 24
#: Bytes of text that are kept together as one row of texts.
BUNDLE_BYTES = 4 << 20
_TEXTS = "bundle bigint, ids binary, ends binary, texts binary"
_ASKED = "bundle bigint, range int, keys binary, details binary, doc_ids binary"
_ASKED_SCHEMA = pa.schema([("bundle", pa.int64()), ("range", pa.int32()), ("keys", pa.binary()),
                           ("details", pa.binary()), ("doc_ids", pa.binary())])
_ANSWERS = "bundle bigint, range int, codes binary"
_ANSWER_SCHEMA = pa.schema([("bundle", pa.int64()), ("range", pa.int32()), ("codes", pa.binary())])
_NO_ID = np.iinfo(np.int64).max
EARLIER, CONTESTED = 1, 2


class SortedFamily:
    """Sorted arrays of (key, detail) with the smallest document id of each; equal sizes are merged."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, ...]] = []

    @staticmethod
    def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        keys, details, ids = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((ids, details, keys))
        keys, details, ids = keys[order], details[order], ids[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (details[1:] != details[:-1])))
        return keys[new], details[new], ids[new]

    def add(self, keys: np.ndarray, details: np.ndarray, ids: np.ndarray) -> None:
        if not len(keys):
            return
        level = keys, details, ids
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._merge([self.levels.pop(), level])
        self.levels.append(level)

    def closed(self) -> tuple[np.ndarray, ...]:
        return self._merge(self.levels) if self.levels else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)


def bundles(docs: DataFrame) -> DataFrame:
    """The texts in compressed rows of a few megabytes, so that each can be looked at again by number."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for first, last, data, offsets in steps(batch.column(1), BUNDLE_BYTES):
                row = {"bundle": number, "ids": ids[first:last].tobytes(), "ends": offsets[1:].tobytes(),
                       "texts": pa.compress(data.tobytes(), "zstd", asbytes=True)}
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema(
                    [("bundle", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary()), ("texts", pa.binary())]))
                number += 1
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(pack, _TEXTS)


class Bundle:
    """The texts of a bundle and their segments."""

    def __init__(self, row: dict, length: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.offsets = np.concatenate(([0], np.frombuffer(row["ends"], np.int64)))
        size = int(self.offsets[-1])
        self.data = np.frombuffer(pa.decompress(row["texts"], size, "zstd", asbytes=True) if size else b"", np.uint8)
        self.length, self.hashes = length, RollingHash(self.data)
        self._find_segments()

    def _find_segments(self) -> None:
        windows = len(self.data) - self.length + 1
        if windows <= 0:
            self.starts = self.lasts = self.rows = np.zeros(0, np.int64)
            self.keys = self.details = np.zeros(0, np.uint64)
            return
        least, width, reach = self.hashes.windows(ANCHOR_BYTES), 1, self.length - ANCHOR_BYTES + 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = reach - width
        least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
        whole = np.zeros(windows + 1, np.int8)  # windows that do not cross into the next text
        sizes = np.diff(self.offsets)
        fits = sizes >= self.length
        np.add.at(whole, self.offsets[:-1][fits], 1)
        np.add.at(whole, self.offsets[1:][fits] - self.length + 1, -1)
        inside = np.cumsum(whole[:-1]) > 0
        first = np.zeros(windows, bool)
        first[self.offsets[:-1][fits]] = True
        change = np.concatenate(([True], (least[1:] != least[:-1]) | ~inside[:-1]))
        self.starts = np.flatnonzero(inside & (change | first))
        ends = np.concatenate((~inside[1:] | change[1:] | first[1:], [True]))
        self.lasts = np.flatnonzero(inside & ends)
        self.rows = np.searchsorted(self.offsets, self.starts, "right") - 1
        # Smallest hashes lie close together; mixed, they spread over all ranges.
        self.keys, self.details = mix(least[self.starts]), self.hashes.ranges(self.starts, self.lasts + self.length)

    def distinct(self, keys: np.ndarray, details: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For entries sorted by key, detail and id: the first of each (key, detail), and each entry's number in that list."""
        order = np.lexsort((ids, details, keys))
        k, d = keys[order], details[order]
        new = np.concatenate(([True], (k[1:] != k[:-1]) | (d[1:] != d[:-1]))) if len(k) else np.zeros(0, bool)
        number = np.empty(len(k), np.int64)
        number[order] = np.cumsum(new) - 1
        return order[new], number

    def contested_windows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and document of each window in the first holders' contested segments."""
        ids = self.ids[self.rows]
        first, number = self.distinct(self.keys, self.details, ids)
        asks = (codes[number] == CONTESTED) & (ids == ids[first][number]) if len(ids) else np.zeros(0, bool)
        sizes = self.lasts[asks] - self.starts[asks] + 1
        at = np.repeat(self.starts[asks] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        return at, self.hashes.ranges(at, at + self.length), np.repeat(ids[asks], sizes)

    def covered(self, codes: np.ndarray, window_codes: np.ndarray) -> np.ndarray:
        """For each byte, if an earlier document has a window that covers it."""
        marks = np.zeros(len(self.data) + 1, np.int64)
        if len(self.keys):
            ids = self.ids[self.rows]
            first, number = self.distinct(self.keys, self.details, ids)
            gone = (codes[number] == EARLIER) | (ids > ids[first][number])
            np.add.at(marks, self.starts[gone], 1)
            np.add.at(marks, self.lasts[gone] + self.length, -1)
            at, keys, owners = self.contested_windows(codes)
            first, number = self.distinct(keys, keys, owners)
            gone = at[(window_codes[number] == EARLIER) | (owners > owners[first][number])] if len(at) else at
            np.add.at(marks, gone, 1)
            np.add.at(marks, gone + self.length, -1)
        return np.cumsum(marks[:-1]) > 0


def _ask(bundle: int, keys: np.ndarray, details: np.ndarray, ids: np.ndarray, bits: int) -> Iterator[dict]:
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist()
    for i, (a, b) in enumerate(zip([0, *edges], [*edges, len(keys)])):
        if b > a:
            yield {"bundle": bundle, "range": i, "keys": keys[a:b].tobytes(), "details": details[a:b].tobytes(),
                   "doc_ids": ids[a:b].tobytes()}


def _answer(table: pa.Table) -> pa.Table:
    """Per key and detail that a bundle asks for: if an earlier document has it, or another detail of the key exists."""
    family, asked = SortedFamily(), []
    for row in table.to_pylist():
        keys = np.frombuffer(row["keys"], "<u8")
        details = np.frombuffer(row["details"], "<u8") if row["details"] else keys
        asked.append((row["bundle"], row["range"], keys, details, np.frombuffer(row["doc_ids"], "<i8")))
        family.add(*asked[-1][2:])
    keys, details, ids = family.closed()
    several = np.zeros(len(keys), bool)
    several[1:] |= keys[1:] == keys[:-1]
    several[:-1] |= keys[1:] == keys[:-1]
    both = keys ^ details * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(both)
    out = []
    for bundle, part, k, d, own in asked:
        at = order[np.searchsorted(both, k ^ d * np.uint64(0x9E3779B97F4A7C15), sorter=order)]
        codes = np.where(ids[at] < own, EARLIER, np.where(several[at], CONTESTED, 0)).astype(np.uint8)
        out.append({"bundle": bundle, "range": part, "codes": codes.tobytes()})
    return pa.Table.from_pylist(out, schema=_ANSWER_SCHEMA)


def _codes(rows: list[dict]) -> np.ndarray:
    return np.frombuffer(b"".join(r["codes"] for r in sorted(rows, key=lambda r: r["range"])), np.uint8)


def remove_repeated(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document's text without the bytes of every `length`-byte string that a smaller doc_id also has.

    Strings are compared on the texts as given, as UTF-8 bytes, and never
    across documents. Returns doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and `kept`, the remaining bytes. Null texts are empty; rows
    without doc_id count as last, and rows of one doc_id don't shorten each
    other. Strings are compared by 64-bit hashes.
    """
    bits = range_bits(docs)
    packed = bundles(docs).checkpoint(eager=True)

    def ask_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = Bundle(row, length)
                ids = b.ids[b.rows]
                first, _ = b.distinct(b.keys, b.details, ids)
                yield pa.RecordBatch.from_pylist(list(_ask(row["bundle"], b.keys[first], b.details[first], ids[first], bits)),
                                                 schema=_ASKED_SCHEMA)

    answers = checkpointed(packed.mapInArrow(ask_segments, _ASKED).groupBy("range").applyInArrow(_answer, _ANSWERS))

    def ask_windows(key: tuple, texts: pa.Table, codes: pa.Table) -> pa.Table:
        out = []
        for row in texts.to_pylist():
            b = Bundle(row, length)
            _, keys, owners = b.contested_windows(_codes(codes.to_pylist()))
            first, _ = b.distinct(keys, keys, owners)
            out += [r | {"details": None} for r in _ask(row["bundle"], keys[first], keys[first], owners[first], bits)]
        return pa.Table.from_pylist(out, schema=_ASKED_SCHEMA)

    windows = (packed.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(ask_windows, _ASKED)
               .groupBy("range").applyInArrow(_answer, _ANSWERS))
    both = answers.withColumn("windows", F.lit(False)).unionByName(windows.withColumn("windows", F.lit(True)))

    def strip(key: tuple, texts: pa.Table, codes: pa.Table) -> pa.Table:
        answered = codes.to_pylist()
        ids, sizes, removed, spans, kept = [], [], [], [], []
        for row in texts.to_pylist():
            b = Bundle(row, length)
            gone = b.covered(*(_codes([r for r in answered if r["windows"] == w]) for w in (False, True)))
            for i, (start, end) in enumerate(zip(b.offsets[:-1].tolist(), b.offsets[1:].tolist())):
                here = gone[start:end]
                ids.append(None if b.ids[i] == _NO_ID else int(b.ids[i]))
                sizes.append(end - start)
                removed.append(int(here.sum()))
                spans.append(int(np.count_nonzero(here[1:] & ~here[:-1])) + int(end > start and here[0]))
                kept.append(b.data[start:end][~here].tobytes())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    return (packed.groupBy("bundle").cogroup(both.groupBy("bundle"))
            .applyInArrow(strip, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
