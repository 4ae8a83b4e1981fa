"""Byte-level BPE encoding and decoding with a rank queue that suits very long words."""

from __future__ import annotations

import base64
import heapq
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Words whose ids a worker remembers; only speed depends on it.
_REMEMBERED = 1_000_000
#: Bytes up to which a piece is merged by scanning its pairs.
SHORT = 48


class RankQueue:
    """Positions by merge rank; a two-level bitmap of the ranks in use finds the lowest."""

    WIDTH = 256

    def __init__(self):
        self.top, self.blocks, self.buckets = 0, {}, {}

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            block = rank // self.WIDTH
            self.blocks[block] = self.blocks.get(block, 0) | 1 << rank % self.WIDTH
            self.top |= 1 << block
        else:
            heapq.heappush(bucket, position)

    def pop(self) -> tuple[int, int] | None:
        """The leftmost position of the lowest rank."""
        if not self.top:
            return None
        block = (self.top & -self.top).bit_length() - 1
        bits = self.blocks[block]
        rank = block * self.WIDTH + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heapq.heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.blocks[block] = bits = bits & (bits - 1)
            if not bits:
                self.top &= self.top - 1
        return rank, position


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As `merge_long`; a scan of the few pairs of a short piece beats keeping a queue."""
    none, get = len(ranks), ranks.get
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = get(parts[i - 1] + parts[i], none)
    return [ranks[p] for p in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the adjacent pair of lowest rank is merged, leftmost first, until none is left.

    Parts form a linked list by start position. A queue entry is stale, and
    skipped, if the pair that starts there now has another rank.
    """
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair: list[int | None] = [None] * n
    queue = RankQueue()

    def look(start: int) -> None:
        middle = end[start]
        pair[start] = rank = ranks.get(piece[start:end[middle]]) if middle < n else None
        if rank is not None:
            queue.add(rank, start)

    for start in range(n - 1):
        look(start)
    while (lowest := queue.pop()) is not None:
        rank, start = lowest
        if pair[start] != rank:
            continue
        middle = end[start]
        end[start], pair[middle] = end[middle], None
        if end[start] < n:
            before[end[start]] = start
        look(start)
        if before[start] >= 0:
            look(before[start])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    return (merge_short if len(piece) <= SHORT else merge_long)(piece, ranks)


class Encoder:
    """Encodes whole texts; remembers the ids of the words it met last."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        self.ranks, self.pieces, self.known = ranks, regex.compile(pattern).findall, {}

    def chunk(self, chunk: str) -> bytes:
        ids = [i for piece in self.pieces(chunk) for i in merge_piece(piece.encode(), self.ranks)]
        if len(self.known) >= _REMEMBERED:
            self.known.clear()
        self.known[chunk] = packed = struct.pack(f"<{len(ids)}i", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        known, chunk = self.known.get, self.chunk
        return b"".join([known(c) or chunk(c) for c in _CHUNK.findall(text)])


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ranks of a vocabulary file (base64, space, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: A worker's encoder outlives its tasks, and with it what it remembers.
_ENCODERS: dict[str, Encoder] = {}


def encode(spark: SparkSession, ranks: dict[bytes, int], text: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids (array of int) of a text column; null and empty texts have none."""
    shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def byte_bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = Encoder(shared.value, pattern)
        encoder = _ENCODERS[name]
        for column in batches:
            packed = [encoder.encode(x.as_py() or "") for x in column]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))
    return byte_bpe_encode(F.col(text))


def decode(spark: SparkSession, ranks: dict[bytes, int], ids: str) -> Column:
    """The bytes that a column of token ids stands for."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def byte_bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = {i: token for token, i in shared.value.items()}
        for column in batches:
            values = column.values.to_numpy(zero_copy_only=False)
            ends = column.offsets.to_numpy()
            yield pa.array([b"".join(map(strings.__getitem__, values[a:b].tolist()))
                            for a, b in zip(ends[:-1], ends[1:])], pa.binary())
    return byte_bpe_decode(F.col(ids))
