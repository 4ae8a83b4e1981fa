"""Find and mask secrets: known forms by pattern, others by how random they look.

A string that no pattern knows is judged by a battery of randomness tests over
the alphabet of its encoding: chi-squared uniformity of its symbols, the number
of runs above and below the alphabet's middle, and the correlation of
neighbours. A find must pass all three, and its uniformity must also be
surprising for ordinary text of the same length; false finds are kept under a
fixed share by the Benjamini-Hochberg rule over all tested strings of the corpus.
Short strings carry little evidence and so need a more even spread.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.llm.expressions import let

#: Kind, pattern, the group whose length counts, the least length. Kinds are ranked in this order.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
KINDS = [*[p[0] for p in PATTERNS], RANDOM]
#: Strings that the randomness tests look at: long, and of more than one class of characters.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
_ONE_CLASS = r"^(?:[a-z_/-]+|[A-Z_/-]+|[0-9_/-]+|[A-Z]?[a-z_/-]+)$"

#: Encoding: what its strings match, its symbols in order, and the chance that two letters of
#: ordinary text fall on the same symbol.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 0.26),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.26),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    (r"^[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 0.066),
    (r"^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 0.066),
    (r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", 0.066),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.066),
)
_SPANS = "array<struct<start:bigint,end:bigint,kind:int,evidence:double>>"


def _located(text: Column, pattern: str, group: int, least: int, kind: int, evidence=None) -> Column:
    """Spans of a pattern's leftmost, non-overlapping matches, in code points with exclusive ends.

    The text between matches comes from splitting at the pattern, so positions
    are running sums of lengths.
    """
    def walk(parts: Column, matches: Column, sized: Column) -> Column:
        def step(acc: Column, k: Column) -> Column:
            start = acc["at"] + F.length(F.get(parts, k))
            end = start + F.length(F.get(matches, k))
            strength = evidence(F.get(matches, k)) if evidence else F.lit(None).cast("double")
            span = let(strength, lambda e: F.when(
                (F.length(F.get(sized, k)) >= least) & (F.lit(evidence is None) | e.isNotNull()),
                F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                                 e.alias("evidence")))).otherwise(F.array()).cast(_SPANS))
            return F.struct(end.alias("at"), F.concat(acc["found"], span).alias("found"))

        zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), zero, step, lambda acc: acc["found"])

    every = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    found = let(F.split(text, pattern, -1), lambda parts: let(every(0), lambda matches: let(
        every(group) if group else matches, lambda sized: walk(parts, matches, sized))))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _log10_tail(z: Column) -> Column:
    """-log10 of the normal upper tail at z, 0 below the middle (closed form, within 1 %)."""
    tail = z * z / 2 * math.log10(math.e) + F.log10(
        math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * F.sqrt(z * z + 5.51)))
    return F.when(z > 0, tail).otherwise(0.0)


def randomness_evidence(token: Column, limit: float = 3.0) -> Column:
    """-log10 of the chance that ordinary text spreads over its alphabet as evenly as `token`.

    Null where the token isn't tested (one class of characters only) or fails
    a randomness test by more than `limit` standard deviations.
    """
    def battery(alphabet: str, same_in_text: float, x: Column) -> Column:
        a, n = len(alphabet), F.size(x).cast("double")
        free, middle, variance = a - 1, (a - 1) / 2, (a * a - 1) / 12
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda total, symbol: total + let(
            F.size(F.filter(x, lambda y: y == symbol)).cast("double"), lambda c: c * c))
        following = lambda of: F.aggregate(F.transform(F.sequence(F.lit(1), F.size(x) - 1), lambda i: of(
            F.get(x, i - 1), F.get(x, i))), F.lit(0.0), lambda total, v: total + v)
        changes = following(lambda p, q: F.when((p > middle) != (q > middle), 1.0).otherwise(0.0))
        products = following(lambda p, q: (p - middle) * (q - middle))
        z_runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        z_serial = products / (variance * F.sqrt(n - 1))

        def judged(chi: Column) -> Column:
            z_even = (F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
            shift = n * (a * same_in_text - 1)
            z_text = (free + shift - chi) / F.sqrt(2 * free + 4 * shift)
            random = (z_even <= limit) & (F.abs(z_runs) <= limit) & (F.abs(z_serial) <= limit)
            return F.when(random, _log10_tail(z_text))

        return let(a * squares / n - n, judged)

    def tested(plain: Column) -> Column:
        out = None
        for pattern, alphabet, same in ENCODINGS:
            indexes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
            case = let(F.filter(indexes, lambda i: i >= 0), lambda x: battery(alphabet, same, x))
            condition = plain.rlike(pattern)
            out = F.when(condition, case) if out is None else out.when(condition, case)
        return out

    return F.when(~token.rlike(_ONE_CLASS), let(F.translate(token, "-_", "+/"), tested))


def spans(text: Column) -> Column:
    """All pattern finds and all strings that pass the randomness battery, as an array of spans."""
    text = F.coalesce(text, F.lit(""))
    parts = [_located(text, pattern, group, least, kind)
             for kind, (_, pattern, group, least) in enumerate(PATTERNS)]
    return F.concat(*parts, _located(text, CANDIDATE, 0, 20, len(PATTERNS), randomness_evidence))


def tested_strings(text: Column) -> Column:
    """How many strings of a text the randomness battery looks at, whether they pass or fail."""
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return F.when(text.rlike(CANDIDATE), F.size(F.filter(strings, lambda s: ~s.rlike(_ONE_CLASS)))).otherwise(0)


def evidence_needed(found: DataFrame, false_share: float = 0.01) -> float:
    """The evidence at which at most `false_share` of the random-looking finds are chance (Benjamini-Hochberg).

    `found` has the columns `spans` and `tested`, the number of strings tested.
    The finds are counted in 300 steps of evidence; what is read back is one number.
    """
    step = F.least(F.floor(F.col("s.evidence") * 10), F.lit(300))
    bins = (found.select(F.explode("spans").alias("s")).where(F.col("s.kind") == len(PATTERNS))
            .groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")))
    counted = bins.agg(F.sort_array(F.collect_list(F.struct("step", "n")), asc=False).alias("bins")).crossJoin(
        found.agg(F.sum("tested").alias("all")))
    above = lambda b: F.aggregate(F.filter("bins", lambda o: o["step"] >= b["step"]), F.lit(0).cast("bigint"),
                                  lambda total, o: total + o["n"])
    passing = F.filter("bins", lambda b: F.pow(F.lit(10.0), -b["step"] / 10) <= false_share * above(b) / F.col("all"))
    least = counted.select(F.array_min(F.transform(passing, lambda b: b["step"])).alias("step")).first()["step"]
    return math.inf if least is None else least / 10


def _accepted(found: Column, needed: float) -> Column:
    return F.filter(found, lambda s: (s["kind"] < len(PATTERNS)) | (s["evidence"] >= needed))


def _listed(found: Column) -> Column:
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    name = lambda kind: F.element_at(F.array(*[F.lit(k) for k in KINDS]), kind + 1)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """The secrets of every row of `docs` (doc_id, text): counts per known form and all spans.

    A span is kind:start:end in code points with exclusive end. Rows without
    secrets, null texts included, have zero counts and an empty list.
    """
    found = docs.select("doc_id", spans(F.col("text")).alias("spans"),
                        tested_strings(F.col("text")).alias("tested")).checkpoint(eager=True)
    kept = found.withColumn("spans", _accepted(F.col("spans"), evidence_needed(found, false_share)))
    of_kind = lambda k: F.filter("spans", lambda s: s["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    known = _listed(F.filter("spans", lambda s: s["kind"] < len(PATTERNS)))
    return kept.select("doc_id", *counts[:-1], F.sha2(known, 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                       counts[-1])


def mask(docs: DataFrame, false_share: float = 0.01, replacement: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced and `n_chars` counted anew; other columns and rows stay."""
    needed = evidence_needed(docs.select(spans(F.col("text")).alias("spans"), tested_strings(F.col("text")).alias("tested")),
                             false_share)
    text = F.col("text")

    def masked(found: Column) -> Column:
        def step(acc: Column, s: Column) -> Column:
            between = F.when(s["start"] >= acc["at"], F.concat(
                F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                F.lit(replacement))).otherwise(F.lit(""))
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], between).alias("out"))

        zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
        return F.aggregate(F.sort_array(found), zero, step, lambda acc: F.concat(
            acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))

    clean = let(_accepted(spans(text), needed), lambda s: F.when(F.size(s) == 0, text).otherwise(masked(s)))
    out = docs.withColumn("text", clean)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
