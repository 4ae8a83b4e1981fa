"""Find toxic passages by the words in them and score documents by their significance.

Words and their beginnings get log-odds of standing in toxic texts, each
smoothed by a Dirichlet prior taken from the next shorter beginning, so that an
unseen form of a known insult counts as well. A linear scan finds every run of
words whose log-odds add up to a maximum. How high such sums rise in clean
texts of a given length follows an extreme-value law; a document's score is
the probability of being toxic at the significance of its passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.llm.text import RollingHash, lower_ascii, steps, word_ranges

#: Bytes of the word beginnings that count beside whole words.
BEGINNINGS = (4, 5, 6)
#: Words of prior evidence that a word takes from its beginning.
PRIOR_WORDS = 10.0
#: Taken from each word's log-odds, so that sums fall in ordinary text.
DRIFT = 0.5
_APART = np.ones(256, bool)
_APART[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Model:
    """Counts of documents by word or beginning, and the calibration of passage sums."""

    units: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    base: float
    decay: float = 1.0
    scale: float = 1.0
    offset: float = 0.0
    slope: float = 1.0


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row of each word, and the hashes of its beginnings and of itself, shortest first."""
    starts, ends, rows = word_ranges(data, offsets, _APART)
    hashes = RollingHash(lower_ascii(data))
    cut = [hashes.ranges(starts, np.minimum(starts + n, ends)) for n in BEGINNINGS]
    return rows, [*cut, hashes.ranges(starts, ends)]


def _log_odds(model: Model, levels: list[np.ndarray]) -> np.ndarray:
    share = np.full(len(levels[0]), model.base)
    if len(model.units):
        before = None
        for level in levels:
            at = np.minimum(np.searchsorted(model.units, level), len(model.units) - 1)
            known = model.units[at] == level
            if before is not None:
                known &= level != before
            toxic, clean = model.toxic[at], model.clean[at]
            share = np.where(known, (toxic + PRIOR_WORDS * share) / (toxic + clean + PRIOR_WORDS), share)
            before = level
    return np.log(share / (1 - share)) - math.log(model.base / (1 - model.base))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring run (start, end, sum) of a sequence, in one pass over its positive values.

    Each candidate keeps the running total before and after it, and the place of
    the nearest earlier candidate that starts lower. A new one joins that
    candidate if the total has risen above its end. Following these places
    skips all candidates between, so the time grows with the text alone.
    """
    totals = np.concatenate(([0.0], np.cumsum(scores)))
    open_: list[tuple[float, float, int, int, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, first = float(totals[i]), float(totals[i + 1]), i
        j = len(open_) - 1
        while True:
            while j >= 0 and open_[j][0] >= low:
                j = open_[j][4]
            if j < 0 or open_[j][1] >= high:
                break
            low, _, first, _, lower = open_[j]
            del open_[j:]
            j = lower
        open_.append((low, high, first, i + 1, j))
    return [(a, b, high - low) for low, high, a, b, _ in open_]


def _significance(model: Model, column: pa.Array) -> Iterator[tuple[float, list[dict]]]:
    """Per text: minus the log of the expected chance passages as high as its own, and those under 1 %."""
    for first, end, data, offsets in steps(column):
        rows, levels = _units(data, offsets)
        scores = np.clip(_log_odds(model, levels), -2.0, 6.0) - DRIFT
        bounds = np.searchsorted(rows, np.arange(end - first + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            segments = maximal_segments(scores[a:b])
            chance = math.log(model.scale * max(b - a, 1))
            raised = [model.decay * s - chance for _, _, s in segments]
            total = sum(max(r - math.log(100), 0.0) for r in raised)
            best = max(raised, default=-chance)
            found = [{"first_word": x, "end_word": y, "log_odds": s}
                     for (x, y, s), r in zip(segments, raised) if r > math.log(100)]
            yield best + math.log1p(total), found


def learn(docs: DataFrame, labels: DataFrame, max_docs: int = 50_000, least_docs: int = 3) -> Model:
    """Fit a model to the labelled texts (`labels`: doc_id, toxic).

    At most about `max_docs` labelled documents are used, picked by a hash of
    their id; this bounds the model, which the driver holds. Four fifths of
    them give the word counts, the rest the calibration. Words and beginnings
    in fewer than `least_docs` toxic texts are left to their prior.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = min(1.0, max_docs / max(known.count(), 1))
    pick = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000))
    # About `max_docs` ids at most: sent to all tasks, so that no text moves.
    sample = (docs.join(F.broadcast(known.where(pick < int(share * 1_000_000))), "doc_id")
              .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"),
                      (F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(5)) == 0).alias("calibrates")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in steps(batch.column(0)):
                rows, levels = _units(data, offsets)
                pairs = np.unique(np.stack([np.tile(rows.astype(np.uint64), len(levels)), np.concatenate(levels)]), axis=1)
                bad = toxic[first + pairs[0].astype(np.int64)] > 0
                units, where = np.unique(pairs[1], return_inverse=True)
                n_bad = np.bincount(where, bad, len(units)).astype(np.int64)
                n_all = np.bincount(where, minlength=len(units)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(units.view(np.int64)), pa.array(n_bad), pa.array(n_all - n_bad)],
                                                 names=["unit", "toxic", "clean"])

    counted = (sample.where(~F.col("calibrates")).select("text", "toxic")
               .mapInArrow(count, "unit bigint, toxic bigint, clean bigint")
               .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where(F.col("toxic") >= least_docs)).toArrow()
    units = counted["unit"].to_numpy().view(np.uint64)
    order = np.argsort(units)
    totals = sample.where(~F.col("calibrates")).agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    base = ((totals["toxic"] or 0) + 1) / (totals["n"] + 10)
    model = Model(units[order], counted["toxic"].to_numpy()[order].astype(np.float64),
                  counted["clean"].to_numpy()[order].astype(np.float64), min(base, 0.9))
    return _calibrated(model, sample.where("calibrates"))


def _calibrated(model: Model, sample: DataFrame) -> Model:
    """Fit the extreme-value law to clean texts, then the probability of being toxic to its significance."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top, words = [], []
            for first, end, data, offsets in steps(batch.column(0)):
                rows, levels = _units(data, offsets)
                scores = np.clip(_log_odds(shared.value, levels), -2.0, 6.0) - DRIFT
                bounds = np.searchsorted(rows, np.arange(end - first + 1))
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    top.append(max((s for _, _, s in maximal_segments(scores[a:b])), default=0.0))
                    words.append(b - a)
            yield pa.RecordBatch.from_arrays([pa.array(top, pa.float64()), pa.array(words, pa.int64()), batch.column(1)],
                                             names=["top", "words", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(highest, "top double, words bigint, toxic int").toArrow()
    top, words, toxic = rows["top"].to_numpy(), np.maximum(rows["words"].to_numpy(), 1), rows["toxic"].to_numpy() > 0
    quiet = top[~toxic] if (~toxic).any() else np.array([0.0])
    # A Gumbel law's spread gives the decay, its mean less log(length) the scale.
    model.decay = min(3.0, math.pi / math.sqrt(6) / max(float(np.std(quiet)), 0.3))
    lengths = np.log(words[~toxic]) if (~toxic).any() else np.array([0.0])
    model.scale = math.exp(float(np.mean(model.decay * quiet - lengths)) - 0.5772)
    x = model.decay * top - np.log(model.scale * words)
    slope, offset = 1.0, -3.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        weight = p * (1 - p) + 1e-9
        gradient = np.array([np.sum((toxic - p) * x) - 0.1 * (slope - 1), np.sum(toxic - p) - 0.1 * (offset + 3)])
        curve = np.array([[np.sum(weight * x * x) + 0.1, np.sum(weight * x)], [np.sum(weight * x), np.sum(weight) + 0.1]])
        change = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        slope, offset = slope + change[0], offset + change[1]
    model.slope, model.offset = max(float(slope), 0.05), float(offset)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (probability of being toxic) and the significant toxic passages of each row.

    A passage is a range of word numbers with its log-odds. Null and wordless
    texts have none and get the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<score:double,passages:array<struct<first_word:int,end_word:int,log_odds:double>>>"

    @F.arrow_udf(kind)
    def toxic_passages(column: pa.Array) -> pa.Array:
        m = shared.value
        rows = [{"score": 1 / (1 + math.exp(-max(min(m.slope * x + m.offset, 30), -30))), "passages": found}
                for x, found in _significance(m, column)]
        return pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
            [("first_word", pa.int32()), ("end_word", pa.int32()), ("log_odds", pa.float64())])))]))
    return docs.select("doc_id", toxic_passages("text").alias("t")).select("doc_id", "t.score", "t.passages")
