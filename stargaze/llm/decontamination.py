"""Find benchmark passages in documents, edits included.

A passage of L characters with at most k edits keeps at least L - q + 1 - k*q
of its q-grams (the q-gram lemma), all on nearly the same diagonal, that is at
nearly the same distance between their places in the passage and in the text.
So the shared q-grams are counted in overlapping bands of diagonals, bands
that reach the bound are kept, and a banded alignment of each decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 8
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
_TABLE_BITS = 24
_STEP_CHARS = 1 << 20
_OUTSIDE = np.uint32(0xFFFFFFFF)
_TYPE = "array<struct<item_id:bigint,edits:int>>"


def _plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of GRAM characters."""
    h = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x165667B19E3779F9)
    width = 1
    while width < GRAM:
        factor = np.uint64(pow(0xC2B2AE3D27D4EB4F, width, 1 << 64))
        h = h[:-width] * factor + h[width:] if len(h) > width else h[:0]
        width *= 2
    return h ^ (h >> np.uint64(32))


def _edits(passage: np.ndarray, window: np.ndarray, limit: int) -> int | None:
    """The fewest edits that turn the passage into a part of `window`, or None beyond `limit`.

    Only the diagonals that fit into the window are filled: as many as the
    window is longer than the passage.
    """
    width = len(window) - len(passage)
    steps, row = np.arange(width), np.zeros(width, np.int64)
    for i, c in enumerate(passage.tolist()):
        below = row + (window[i:i + width] != c)
        np.minimum(below[:-1], row[1:] + 1, out=below[:-1])
        row = np.minimum.accumulate(below - steps) + steps
        if row.min() > limit:
            return None
    return int(row.min())


def _window(codes: np.ndarray, start: int, stop: int, low: int, high: int) -> np.ndarray:
    """codes[start:stop], with a character that no text has wherever it leaves low to high."""
    window = np.full(stop - start, _OUTSIDE)
    a, b = max(start, low), min(stop, high)
    if b > a:
        window[a - start:b - start] = codes[a:b]
    return window


class PassageIndex:
    """The q-grams of a block of benchmark passages, and the search for them in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        plain = [(i, _plain(t)) for i, t in items]
        self.short = ahocorasick.Automaton()
        short: dict[str, list[int]] = {}
        for i, text in plain:
            if 0 < len(text) < GRAM:
                short.setdefault(text, []).append(i)
        for text, ids in short.items():
            self.short.add_word(text, (len(text), ids))
        self.short.make_automaton()
        items = [(i, _codes(t)) for i, t in plain if len(t) >= GRAM]
        self.ids, self.codes = [i for i, _ in items], [c for _, c in items]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        self.budget = np.minimum((sizes * edit_share).astype(np.int64), (sizes - GRAM) // GRAM)
        self.needed = sizes - GRAM + 1 - self.budget * GRAM
        hashes = [_grams(c) for c in self.codes]
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(items)), sizes - GRAM + 1)
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, np.int64)
        order = np.argsort(flat, kind="stable")
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.item, self.place = item[order], place[order]
        self.present = np.zeros(1 << _TABLE_BITS, bool)
        self.present[self.grams & np.uint64((1 << _TABLE_BITS) - 1)] = True

    def search(self, texts: list[str]) -> list[dict[int, int]]:
        """For each prepared text, the ids of the passages in it with their fewest edits."""
        found: list[dict[int, int]] = []
        for text, places in zip(texts, self._long(texts)):
            hits: dict[int, int] = {}
            for place, edits in places.items():
                hits[self.ids[place]] = min(edits, hits.get(self.ids[place], edits))
            for end, (length, ids) in self.short.iter(text) if len(self.short) else ():
                if not text[max(end - length, 0):end - length + 1].isalnum() and not text[end + 1:end + 2].isalnum():
                    hits |= dict.fromkeys(ids, 0)
            found.append(hits)
        return found

    def _long(self, texts: list[str]) -> list[dict[int, int]]:
        found: list[dict[int, int]] = [{} for _ in texts]
        if not self.ids:
            return found
        codes = _codes("\0".join(texts))
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        h = _grams(codes)
        at = np.flatnonzero(self.present[h & np.uint64((1 << _TABLE_BITS) - 1)])
        gram = np.minimum(np.searchsorted(self.grams, h[at]), len(self.grams) - 1)
        real = self.grams[gram] == h[at]
        at, gram = at[real], gram[real]
        count = self.count[gram]
        total = int(count.sum())
        if not total:
            return found
        posting = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.first[gram], count)
        item = self.item[posting]
        diagonal = np.repeat(at, count) - self.place[posting] + int(self.needed.max()) + 4096
        width = 2 * (self.budget[item] + 1)
        shift = 1 << 40
        keys = []
        for half in (0, 1):
            keys.append((diagonal + half * width // 2) // width * 2 + half + item * shift)
        bands, shared = np.unique(np.concatenate(keys), return_counts=True)
        item = bands // shift
        enough = shared >= self.needed[item]
        for i, band in zip(item[enough].tolist(), (bands[enough] % shift).tolist()):
            limit, passage = int(self.budget[i]), self.codes[i]
            width, half = 2 * (limit + 1), band % 2
            begin = band // 2 * width - half * width // 2 - int(self.needed.max()) - 4096
            row = int(np.searchsorted(starts, max(begin + len(passage) // 2, 0), "right")) - 1
            if row >= len(texts):
                continue
            if found[row].get(i) == 0:
                continue
            window = _window(codes, begin - limit, begin + width + limit + len(passage), int(starts[row]), int(starts[row + 1]) - 1)
            edits = 0 if passage.tobytes() in window.tobytes() else _edits(passage, window, limit)
            if edits is not None and edits <= found[row].get(i, limit):
                found[row][i] = edits
        return found


def _by_id(hit: tuple[int | None, int]) -> tuple[bool, int]:
    return hit[0] is None, hit[0] or 0


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") > 0).toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _finder(spark: SparkSession, block: list[tuple[int, str]], edit_share: float, text: str) -> Column:
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(_TYPE)
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(shared.value, edit_share)
        for column in batches:
            out, texts, size = [], [], 0
            for value in column:
                texts.append(_plain(value.as_py()))
                size += len(texts[-1])
                if size >= _STEP_CHARS:
                    out += index.search(texts)
                    texts, size = [], 0
            out += index.search(texts) if texts else []
            rows = [[{"item_id": i, "edits": e} for i, e in sorted(hits.items(), key=_by_id)] for hits in out]
            yield pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))
    return passages(F.col(text))


def mark(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, column: str = "passages") -> DataFrame:
    """`docs` with a new `column`: the benchmark items each whole text contains, with their edits.

    Case and white space don't count. An item may differ in up to `edit_share`
    of its characters (less for items under 80 characters, so that the filter
    loses nothing); items under eight characters must stand there exactly, as
    whole words. The benchmark is sent to the workers in blocks of bounded size,
    one pass each. Null and empty texts contain nothing, null and empty items
    are in no text; repeated documents are marked alike, and of items with one
    id the closest counts.
    """
    marked = docs.withColumn(column, F.array().cast(_TYPE))
    for block in _blocks(benchmark):
        marked = marked.withColumn(column, F.concat(column, _finder(docs.sparkSession, block, edit_share, "text")))
    return marked


def find(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """One row per document and benchmark passage in it: doc_id, item_id, edits."""
    return (mark(docs.select("doc_id", "text"), benchmark, edit_share)
            .select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.item_id", "p.edits"))


def keep_clean(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    column = "passages"
    while column in map(str.lower, docs.columns):
        column += "_"
    return mark(docs, benchmark, edit_share, column).where(F.size(column) == 0).drop(column)
