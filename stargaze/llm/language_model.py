"""A word-pair language model whose pair counts sit in log-frequency Bloom filters.

All words and all pairs of neighbouring words of the training texts count, at
any size. They are cut into key ranges of bounded size, where the texts' words
and pairs meet them. A range keeps its pairs in a Bloom filter: a pair whose
count falls on step j of a logarithmic scale is entered j times, as (pair, 1) to
(pair, j), and its count is read back by probing until a probe fails. To spare
the way to the ranges, the few words and pairs that make up a fixed share of the
text are broadcast, each pair with the count that its filter gives. A pair's
probability mixes its count with the plain probability of its second word, by a
Dirichlet prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.llm.lineage import checkpointed
from stargaze.llm.packed import (COUNTS, arrays, at_least, cut, from_planes, range_bits, send_counts, summed, to_planes,
                                 total_counts)
from stargaze.llm.text import RollingHash, lower_ascii, mix, steps, word_ranges

#: A word or pair is frequent, and broadcast, if it makes up this share of all tokens: at most 2**20 of either are.
FREQUENT_SHARE = 2.0 ** -20
#: Prior weight of the plain word probability against pair counts.
PRIOR_TOKENS = 500.0
#: Filter bits for each entry, probes for each look, and steps of the scale per doubling of a count.
ENTRY_BITS, PROBES, STEPS_PER_DOUBLING = 20, 14, 2
_END = np.uint64(0x5EED5EED5EED5EED)
#: The bits of a key that may choose its range.
_LEADING = np.uint64((1 << 24) - 1 << 40)
_WORDS, _PAIRS = -1, -2
_ROWS = "slot int, range int, rows binary, keys binary, words binary, counts binary"


class LogFrequencyFilter:
    """Quantised counts of keys in a Bloom filter."""

    def __init__(self, bits: np.ndarray, steps: int):
        self.bits, self.steps = bits, steps

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> LogFrequencyFilter:
        steps_ = 1 + np.floor(STEPS_PER_DOUBLING * np.log2(counts) + 1e-9).astype(np.int64)
        size = max(64, int(steps_.sum()) * ENTRY_BITS)
        made = cls(np.zeros(size // 8 + 1, np.uint8), int(steps_.max(initial=0)))
        for step in range(1, made.steps + 1):
            for place in made._places(keys[steps_ >= step], step):
                np.bitwise_or.at(made.bits, place >> 3, (1 << (place & 7)).astype(np.uint8))
        return made

    def _places(self, keys: np.ndarray, step: int) -> Iterator[np.ndarray]:
        first = mix(keys * np.uint64(2 * step + 1) + np.uint64(step))
        second = mix(first) | np.uint64(1)
        for i in range(PROBES):
            yield ((first + np.uint64(i) * second) % np.uint64(len(self.bits) * 8)).astype(np.int64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The least count on each key's step (exact up to 4), 0 for a key that was not entered.

        As no count is put too high, a word's followers never have a probability above 1 in all.
        """
        reached, live = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for step in range(1, self.steps + 1):
            for_step, held = keys[live], np.ones(len(live), bool)
            for place in self._places(for_step, step):
                held &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            live = live[held]
            if not len(live):
                break
            reached[live] = step
        least = np.ceil(2.0 ** (np.arange(self.steps) / STEPS_PER_DOUBLING) - 1e-9)
        return np.concatenate(([0], least.astype(np.int64)))[reached]


@dataclass
class Model:
    """What every worker needs: counts of frequent words, filtered counts of frequent pairs, and the totals."""

    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    tokens: int
    distinct: int
    range_bits: int


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text included, and where each text's tokens begin."""
    starts, ends, rows = word_ranges(data, offsets)
    texts = len(offsets) - 1
    bounds = np.searchsorted(rows, np.arange(texts + 1)) + np.arange(texts + 1)
    tokens = np.full(len(starts) + texts, _END)
    tokens[np.arange(len(starts)) + rows] = RollingHash(lower_ascii(data)).ranges(starts, ends)
    return tokens, bounds


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key, -1 where it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _pairs(tokens: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it (a text begins after an end); a rare word's pairs lie in its range."""
    before = np.concatenate(([_END], tokens[:-1]))
    before[bounds[:-1]] = _END
    both = mix(tokens + mix(before))
    return np.where(frequent, both, tokens & _LEADING | both & ~_LEADING)


def learn(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Count the training texts (column `text`); returns the model and what each range holds of words and pairs."""
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    bits = range_bits(texts)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return send_counts((_tokens(data, offsets)[0] for batch in batches
                            for _, _, data, offsets in steps(batch.column(0))), bits)

    counted = checkpointed(total_counts(texts.mapInArrow(words, COUNTS)))
    totals = counted.agg(F.sum("total").alias("tokens"), F.sum("n_keys").alias("distinct")).first()
    tokens, distinct = totals["tokens"] or 0, totals["distinct"] or 0
    least = max(1, math.ceil(tokens * FREQUENT_SHARE))
    frequent, counts = at_least(counted, least)
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, _, data, offsets in steps(batch.column(0)):
                    tokens, bounds = _tokens(data, offsets)
                    yield _pairs(tokens, bounds, _place(shared.value, tokens) >= 0)
        return send_counts(keys(), bits)

    def keep(table: pa.Table) -> pa.Table:
        """The filter of a range's pairs, and the counts that it gives for frequent ones."""
        keys, n = summed(arrays(table, "keys", "<u8"), arrays(table, "counts", "<i8"))
        held, often = LogFrequencyFilter.of(keys, n), keys[n >= least]
        return pa.table({"range": table.column("range")[:1], "keys": pa.array([often.tobytes()], pa.binary()),
                         "counts": pa.array([held.counts(often).tobytes()], pa.binary()), "bits": pa.array([held.bits.tobytes()], pa.binary()),
                         "steps": pa.array([np.array([held.steps], "<i8").tobytes()], pa.binary())})

    kept = checkpointed(texts.mapInArrow(pairs, COUNTS).groupBy("range").applyInArrow(keep, f"{COUNTS}, bits binary, steps binary"))
    none = F.lit(None).cast("binary")
    held = lambda df, slot, keys, values: df.select(F.lit(slot).alias("slot"), "range", none.alias("rows"), F.col(keys).alias("keys"),
                                                    none.alias("words"), F.col(values).alias("counts"))
    return (Model(frequent, counts, *at_least(kept, 0), tokens, distinct, bits),
            held(counted, _WORDS, "keys", "counts").unionByName(held(kept, _PAIRS, "bits", "steps")))


def score(docs: DataFrame, model: Model, held: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Frequent words and pairs are scored where the text is read. The others go
    to the range that holds their counts, and per-text sums come back. Every
    token is followed by one other, a text's end by its beginning, so the
    counts that pairs are divided by are summed over the tokens themselves.
    Null texts count as empty and consist of their end alone. Every input row
    gives one row.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    bits = model.range_bits
    floor = math.log10(model.tokens + model.distinct + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, slot, row = shared.value, TaskContext.get().partitionId(), 0
        log_counts, log_followed = np.log10(m.counts + 1.0), np.log10(m.counts + PRIOR_TOKENS)
        for batch in batches:
            for first, last, data, offsets in steps(batch.column(1)):
                tokens, bounds = _tokens(data, offsets)
                at = _place(m.words, tokens)
                pair = _pairs(tokens, bounds, at >= 0)
                plain, gain = np.zeros(len(tokens)), np.zeros(len(tokens))
                plain[at >= 0], gain[at >= 0] = log_counts[at[at >= 0]], -log_followed[at[at >= 0]]
                likely = 10.0 ** (plain - floor)
                seen = _place(m.pairs, pair)
                gain[seen >= 0] += np.log10(m.pair_counts[seen[seen >= 0]] / likely[seen >= 0] + PRIOR_TOKENS)
                text = np.repeat(np.arange(last - first), np.diff(bounds))
                sums = lambda x: np.bincount(text, x, last - first)
                own = np.stack([np.diff(bounds), sums(at >= 0), sums(plain), sums(gain)])
                ids = batch.column(0).slice(first, last - first)
                rows = [{"slot": slot, "range": -1 - slot, "rows": np.arange(row, row + last - first, dtype="<i4").tobytes(),
                         "keys": np.array([(x is None, x or 0) for x in ids.to_pylist()], "<i8").tobytes(),
                         "counts": own.astype("<f8").tobytes()}]
                for rare in (True, False):
                    asked = np.flatnonzero((seen < 0) & ((at < 0) == rare))
                    order = asked[np.argsort(pair[asked])]
                    gaps = np.diff(pair[order], prepend=np.uint64(0))
                    # A rare word shares its leading bits with its pair.
                    rest = tokens[order] ^ pair[order] & _LEADING
                    rows += [{"slot": slot, "range": i, "rows": to_planes((text[order[s]] + row).astype("<i4")),
                              "keys": to_planes(np.concatenate((pair[order[s]][:1], gaps[s][1:]))),
                              "words": to_planes(rest[s]) if rare else None,
                              "counts": None if rare else to_planes(likely[order[s]].astype("<f4"))}
                             for i, s in cut(pair[order], bits)]
                row += last - first
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("slot", pa.int32()), ("range", pa.int32()), ("rows", pa.binary()), ("keys", pa.binary()),
                        ("words", pa.binary()), ("counts", pa.binary())])

    def answer(table: pa.Table) -> pa.Table:
        """Per slot, the sums over its rare words and pairs; what a slot sent about its own texts passes through."""
        if table.column("range")[0].as_py() < 0:
            return table
        keys, counts, pairs = np.zeros(0, np.uint64), np.zeros(0, np.int64), LogFrequencyFilter(np.zeros(1, np.uint8), 0)
        asked: dict[int, list[dict]] = {}
        for r in table.to_pylist():
            if r["slot"] == _WORDS:
                keys, counts = np.frombuffer(r["keys"], "<u8"), np.frombuffer(r["counts"], "<i8")
            elif r["slot"] == _PAIRS:
                pairs = LogFrequencyFilter(np.frombuffer(r["keys"], np.uint8), int(np.frombuffer(r["counts"], "<i8")[0]))
            else:
                asked.setdefault(r["slot"], []).append(r)
        joined = lambda sent, column, kind: np.concatenate([np.zeros(0, kind), *(from_planes(r[column], kind) for r in sent)])
        out = []
        for slot, sent in asked.items():
            sent.sort(key=lambda r: r["words"] is None)
            pair = np.concatenate([np.cumsum(from_planes(r["keys"], "<u8"), dtype=np.uint64) for r in sent])
            rest = joined([r for r in sent if r["words"] is not None], "words", "<u8")
            at = _place(keys, rest ^ pair[:len(rest)] & _LEADING)
            found = np.zeros(len(at))
            found[at >= 0] = counts[at[at >= 0]]
            likely = np.concatenate(((found + 1) / 10.0 ** floor, joined([r for r in sent if r["words"] is None], "counts", "<f4")))
            gain = np.log10(pairs.counts(pair) / likely + PRIOR_TOKENS)
            gain[:len(at)] -= np.log10(found + PRIOR_TOKENS)
            rows, back = np.unique(joined(sent, "rows", "<i4"), return_inverse=True)
            sums = np.stack([np.bincount(back[:len(x)], x, len(rows)) for x in (found > 0, np.log10(found + 1), gain)])
            out.append({"slot": slot, "range": 0, "rows": rows.tobytes(), "keys": None, "counts": sums.astype("<f8").tobytes()})
        return pa.Table.from_pylist(out, schema=schema)

    def gather(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        own = sorted((r for r in parts if r["keys"] is not None), key=lambda r: np.frombuffer(r["rows"], "<i4")[0])
        ids = np.concatenate([np.frombuffer(r["keys"], "<i8").reshape(-1, 2) for r in own])
        tokens, known, plain, gain = np.concatenate([np.frombuffer(r["counts"], "<f8").reshape(4, -1) for r in own], axis=1)
        for r in parts:
            if r["keys"] is None:
                rows, sums = np.frombuffer(r["rows"], "<i4"), np.frombuffer(r["counts"], "<f8").reshape(3, -1)
                known[rows] += sums[0]
                plain[rows] += sums[1]
                gain[rows] += sums[2]
        base = plain - tokens * floor
        return pa.table({"doc_id": pa.array(ids[:, 1], mask=ids[:, 0] > 0), "n_tokens": tokens.astype(np.int64),
                         "n_known": known.astype(np.int64), "train_tokens": np.full(len(ids), model_tokens),
                         "base_score": base, "score": base + gain})

    model_tokens = model.tokens
    asked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, _ROWS)
    answers = asked.unionByName(held).groupBy("range").applyInArrow(answer, _ROWS)
    return answers.groupBy("slot").applyInArrow(
        gather, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def held_out(id_column: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """True for the documents that a model is not trained on, by a checksum of their id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part
