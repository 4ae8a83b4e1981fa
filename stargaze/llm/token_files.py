"""Token ids of a corpus as binary blocks with compact document boundaries.

A block holds the concatenated ids of consecutive documents as little-endian
32-bit integers. Where documents end is kept as an Elias-Fano sequence: about
two bits and the low bits of the average length per document, from which any
boundary can be selected without a table of 64-bit offsets. Blocks are rows of
a Parquet table, so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 21
_BLOCK = ("part int, block int, n_tokens bigint, doc_ids array<bigint>, ids binary, "
          "low_bits int, low binary, high binary")
#: Words whose ids don't depend on Unicode normalisation or special casing.
_PLAIN = re.compile(r"[!-~¡-¬®-ÿ]+").fullmatch
#: Python's split also parts texts at these, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]").search
#: Words and word parts whose ids a worker remembers (some 50 MB), and their longest length; only speed depends on it.
_REMEMBERED_WORDS = 1 << 17
_REMEMBERED_PIECES = 1 << 18
_REMEMBERED_LENGTH = 64


class EliasFano:
    """A non-decreasing sequence of whole numbers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self._high = np.frombuffer(high, np.uint8)
        self._ones = np.cumsum(np.bitwise_count(self._high), dtype=np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = np.arange(low_bits)
        low = np.packbits((values[:, None] >> bits & 1).astype(np.uint8), bitorder="little")
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """The i-th value: find the i-th set bit of the upper part, then add the lower bits."""
        byte = int(np.searchsorted(self._ones, i, "right"))
        inside = i - (int(self._ones[byte - 1]) if byte else 0)
        bits = np.flatnonzero(np.unpackbits(self._high[byte:byte + 1], bitorder="little"))
        upper = byte * 8 + int(bits[inside]) - i
        start = i * self.low_bits
        chunk = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8], "little")
        return upper << self.low_bits | chunk >> start % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        upper = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.count] - np.arange(self.count)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits, bitorder="little")
        lower = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (upper << self.low_bits) + lower


class WordTokenizer:
    """The ids that a tokenizer file gives to whole texts, by remembered words.

    For vocabularies that drop white space, so that words are encoded apart.
    Plain Latin words go through the vocabulary's own model directly; all
    others through the whole tokenizer.
    """

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        if len(self.known) >= _REMEMBERED_PIECES:
            self.known.clear()
        if len(piece) <= _REMEMBERED_LENGTH:
            self.known[piece] = ids
        return ids

    def word(self, word: str) -> bytes:
        if _PLAIN(word):
            known, lower = self.known.get, word.lower()
            # Most words are letters alone, or with one other character at the end.
            if lower.isalpha():
                ids = known(lower) or self.piece(lower)
            else:
                pieces = (lower[:-1], lower[-1]) if lower[:-1].isalpha() else self.pieces(lower)
                ids = b"".join([known(p) or self.piece(p) for p in pieces])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) >= _REMEMBERED_WORDS:
            self.words.clear()
        if len(word) <= _REMEMBERED_LENGTH:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _SEPARATORS(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, word = self.words.get, self.word
        return b"".join([known(w) or word(w) for w in text.split()])


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, with the words that earlier tasks met."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def _forget_tokenizers() -> None:
    _TOKENIZERS.clear()


def write(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of `docs` (doc_id, text) to a new folder in ascending order of doc_id.

    Each document's ids are followed by `end_id`; a null or empty text has that
    only. Rows without doc_id come first; rows of one doc_id stay separate
    documents.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = _tokenizer(shared.value).encode, TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(t) // 4 for t in texts]))
            row = {"part": part, "block": number, "n_tokens": size, "doc_ids": ids, "ids": b"".join(texts),
                   "low_bits": ends.low_bits, "low": ends.low, "high": ends.high}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()), ("low_bits", pa.int32()),
                ("low", pa.binary()), ("high", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(pack, _BLOCK).write.parquet(folder)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files: part, block, place (order in the block), doc_id, start in the block,
    n_tokens and the CRC-32 of its ids' bytes."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_tokenizers()
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]).values()
                starts, ids = np.concatenate(([0], ends[:-1])), memoryview(row["ids"])
                crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["block"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts.astype(np.int64)),
                     pa.array((ends - starts).astype(np.int64)), pa.array(crcs, pa.int64())],
                    names=["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"])
    return (spark.read.parquet(folder).select("part", "block", "doc_ids", "ids", "low_bits", "low", "high")
            .mapInArrow(unpack, "part int, block int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def index(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all earlier documents), n_tokens and ids_crc32 of each document in the files.

    Offsets are summed up first by part and then within each part, so the only
    rows that meet in one task are one per part.
    """
    blocks = spark.read.parquet(folder).select("part", "block", "n_tokens")
    running = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
             .select("part", running(Window.orderBy("part")).alias("part_start")))
    starts = (blocks.select("part", "block", running(Window.partitionBy("part").orderBy("block")).alias("block_start"))
              .join(parts, "part"))
    return (documents(spark, folder).join(starts, ["part", "block"])
            .select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("start")).alias("start"),
                    "n_tokens", "ids_crc32"))
