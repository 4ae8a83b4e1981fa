"""Quality filter by weak supervision: rules vote or abstain, and their accuracies are learned.

Each rule looks at one measure of a text and votes good, votes bad or abstains.
Expectation-maximisation over the counts of vote patterns, without labels,
estimates how often each rule votes which way on good and on bad texts; a
document's posterior probability of being good then decides. Everything is
DataFrame expressions; what reaches the driver is three sums per rule and round.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.llm.expressions import kept_count, let
from stargaze.llm.text import WHITE_SPACE_CLASS

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Measure, the range in which its rule votes good, and the range outside which it votes bad.
#: Between the two the rule abstains, as it does where the measure is null.
RULES = {
    "symbols_per_word": ((0.0, 0.03), (0.0, 0.15)),
    "capital_share": ((0.0, 0.15), (0.0, 0.4)),
    "repeated_word_share": ((0.0, 0.02), (0.0, 0.12)),
    "repeated_line_share": ((0.0, 0.0), (0.0, 0.3)),
    "mean_word_chars": ((2.5, 9.0), (2.0, 14.0)),
    "marks_per_word": ((0.0, 0.35), (0.0, 0.9)),
    "wordless_share": ((0.0, 0.1), (0.0, 0.25)),
}
BAD, ABSTAIN, GOOD = -1, 0, 1
#: How often a rule that votes is expected to vote bad, on good and on bad texts.
PRIOR_BAD = (0.01, 0.4)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words occurring twice or more in the text.

    Windows are compared by 64-bit hashes. Sorting them with their positions
    puts equal ones side by side; the covered words follow from the gaps
    between the repeated windows' positions.
    """
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW_WORDS)]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW_WORDS)),
                                                    F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(w: Column) -> Column:
        # Hashes with their low bits replaced by the position: sorting plain numbers is fast.
        size = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w) + 1))).cast("long")

        def repeated(size: Column) -> Column:
            at = lambda key: F.pmod(key, size).cast("int")
            same = lambda key, other: F.coalesce(F.get(w, at(key)) == F.get(w, at(other)), F.lit(False))
            twice = lambda keys: F.filter(keys, lambda key, k: same(key, F.get(keys, k + 1))
                                          | F.when(k > 0, same(key, F.get(keys, k - 1))).otherwise(F.lit(False)))
            keys = F.sort_array(F.transform(w, lambda h, i: h - F.pmod(h, size) + i))
            return let(keys, lambda k: let(F.sort_array(F.transform(twice(k), at)), covered))

        return (F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                .otherwise(let(size, repeated)))

    return (F.when(F.size(words) < WINDOW_WORDS, F.lit(0).cast("long"))
            .otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))))


def _measured(text: Column) -> Column:
    def with_lines(lines: Column) -> list[Column]:
        total = F.size(lines)
        return [total.cast("long").alias("n_lines"),
                (total - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")]

    def with_words(words: Column) -> Column:
        counts = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            kept_count(text, "#*$%&|<>").alias("n_symbols"),
            kept_count(text, r"\p{Lu}").alias("n_capitals"),
            kept_count(text, r"\p{P}").alias("n_marks"),
            F.size(F.filter(words, lambda w: ~w.rlike(r"[\p{L}\p{N}]"))).cast("long").alias("n_wordless"),
            _repeated_words(words).alias("n_repeat_words"))
        return counts

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, WHITE_SPACE_CLASS + "+", -1), "")
    return F.struct(let(words, with_words).alias("words"),
                    let(lines, lambda x: F.struct(*with_lines(x))).alias("lines"))


def measure(docs: DataFrame) -> DataFrame:
    """`docs` with the counts behind the rules: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_capitals, n_marks, n_wordless (words without a letter or digit) and n_lines. A null text counts as empty."""
    measured = docs.withColumn("__m", _measured(F.coalesce(F.col("text"), F.lit(""))))
    return measured.select(*[F.col(c) for c in docs.columns], "__m.words.*", "__m.lines.*")


def _measures(count: Callable[[str], Column]) -> dict[str, Column]:
    words = F.nullif(count("n_words"), F.lit(0)).cast("double")
    chars = F.nullif(count("word_chars"), F.lit(0)).cast("double")
    lines = F.nullif(count("n_lines"), F.lit(0)).cast("double")
    return {
        "symbols_per_word": count("n_symbols") / words,
        "capital_share": count("n_capitals") / chars,
        "repeated_word_share": count("n_repeat_words") / words,
        "repeated_line_share": F.when(count("n_lines") > 2, count("n_dup_lines") / lines),
        "mean_word_chars": chars / words,
        "marks_per_word": count("n_marks") / words,
        "wordless_share": count("n_wordless") / words,
    }


def _votes(count: Callable[[str], Column]) -> Column:
    votes = []
    for name, value in _measures(count).items():
        (good_from, good_to), (from_, to) = RULES[name]
        votes.append(F.when(value.between(good_from, good_to), GOOD)
                     .when(~value.between(from_, to), BAD).otherwise(ABSTAIN))
    return F.array(*votes)


def vote(measured: DataFrame) -> DataFrame:
    """Add column `votes`, one entry per rule: 1 good, -1 bad, 0 abstains."""
    return measured.withColumn("votes", _votes(F.col))


def _posterior(weights: list[float], prior: float, votes: Column | str = "votes") -> Column:
    """P(good) from `votes`; `weights` holds three log odds per rule, for bad, abstain and good."""
    table = F.array(*[F.lit(float(w)) for w in [*weights, prior]])
    log_odds = F.aggregate(F.transform(votes, lambda v, j: F.get(table, 3 * j + v + 1)),
                           F.get(table, F.lit(len(weights))), lambda total, w: total + w)
    return 1 / (1 + F.exp(-log_odds))


def learn(votes: DataFrame, rounds: int = 30, trust: float = 0.1) -> Callable[..., Column]:
    """Fit the rules' accuracies to all votes; returns P(good) as a function of a column of votes.

    Counts per vote pattern are enough (at most 3 to the number of rules), so a
    round costs the same for any corpus. A rule that abstains says nothing. In
    the first round a bad vote outweighs all good ones, as each rule knows one
    kind of bad text only. For the same reason the estimates lean on PRIOR_BAD
    as on `trust` times as many imagined votes as there are real ones.
    """
    patterns = (votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))
                .coalesce(1).checkpoint(eager=True))
    weights, prior = [-5.0, 0.0, 0.5] * len(RULES), 0.0
    for _ in range(rounds):
        cells = (patterns.select("n", (F.col("n") * _posterior(weights, prior)).alias("good"),
                                 F.explode(F.transform("votes", lambda v, j: 3 * j + v + 1)).alias("cell"))
                 .groupBy("cell").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).collect())
        if not cells:
            break
        found = {c.cell: (c.good, c.n - c.good) for c in cells}
        n_good, n_bad = (sum(x[side] for x in found.values()) / len(RULES) for side in (0, 1))
        before, weights = weights, []
        for rule in range(len(RULES)):
            odds = []
            for side, prior_bad in enumerate(PRIOR_BAD):
                bad, good = (found.get(3 * rule + k, (0.0, 0.0))[side] for k in (0, 2))
                imagined = trust * (n_good + n_bad) + 1
                odds.append((bad + imagined * prior_bad) / (bad + good + imagined))
            in_good, in_bad = odds
            weights += [math.log(in_good / in_bad), 0.0, math.log((1 - in_good) / (1 - in_bad))]
        prior = math.log((n_good + 1) / (n_bad + 1))
        if max(abs(a - b) for a, b in zip(before, weights)) < 1e-3:
            break
    return lambda votes="votes": _posterior(weights, prior, votes)


def _base_failed(count: Callable[[str], Column]) -> Column:
    return ((count("n_words") < MIN_WORDS)
            | (100 * count("n_repeat_words") > MAX_REPEAT_PERCENT * count("n_words")))


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts, votes' outcome and verdict for every row of `docs` (doc_id, text).

    base_failed marks texts of fewer than ten words or with over a fifth of
    their words in repeated windows; kept is false for those, and else tells
    if the posterior quality probability reaches `threshold`. An empty table
    gives an empty result; repeated rows are judged alike.
    """
    voted = vote(measure(docs.select("doc_id", "text")).drop("text")).checkpoint(eager=True)
    judged = (voted.withColumn("quality", learn(voted)()).withColumn("base_failed", _base_failed(F.col)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & (F.col("quality") >= threshold)).alias("kept"),
                         "quality")


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` that `judge` would keep, with their columns unchanged."""
    def from_counts(body: Callable[[Callable[[str], Column]], Column]) -> Column:
        # One expression per row: a filter on named counts would work them out again for each mention.
        return let(_measured(F.coalesce("text", F.lit(""))), lambda m: body(
            lambda name: m["lines" if name in ("n_lines", "n_dup_lines") else "words"][name]))

    quality = learn(docs.select(from_counts(_votes).alias("votes")))
    return docs.where(from_counts(lambda count: ~_base_failed(count) & let(
        _votes(count), lambda votes: quality(votes) >= threshold)))
