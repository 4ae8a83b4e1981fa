"""Allow or block web pages by their address.

A few rules decide the hosts and paths that somebody has judged. For all other
addresses, a multinomial naive Bayes model decides that learned from those that
the rules cover. It sees words: names run together, like `freegames`, are first
split into the most probable words under the word counts of the pages' texts.

Names are split once per distinct host. Their pieces meet the word counts in a
join, so neither list has to fit in a worker. The model counts words by hash in a
table of fixed size, which is all that is sent to the workers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.llm.lineage import checkpointed
from stargaze.llm.term_counts import count_terms

#: A host label has at most 63 characters; longer runs of letters are no names and stay whole.
LONGEST_NAME = 63
LONGEST_WORD = 24
#: Hash values that the model tells words apart by.
FEATURES = 1 << 18


class Rule(NamedTuple):
    """`allow` or `block` for a host with its subdomains, where the path starts with `path`."""
    verdict: str
    host: str
    path: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add `host` (in lower case) and `path`; both empty for null and for text without `://`."""
    def part(number: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))
    return pages.withColumns({"host": _lower(part(1)), "path": part(2)})


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `rule` and `ruled`, its verdict: those of the longest rule that fits, `block` first among equals."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block")):
        host = F.col("host")
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found, verdict = F.when(fits, rule.host + rule.path).otherwise(found), F.when(fits, rule.verdict).otherwise(verdict)
    return pages.withColumns({"rule": found, "ruled": verdict})


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a name under single word counts; the longest last word among equals.

    Pieces without a count are possible, each letter making them ten times less likely.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(name[start:end])
            likely = math.log10(count / total) if count else -math.log10(total + 1) - (end - start)
            ways.append((best[start][0] + likely, -start))
        score, start = max(ways)
        best.append((score, -start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Add `words`, the words of each distinct `name`; `words` has each `term` with its `occurrences`."""
    total = int(words.agg(F.sum("occurrences")).first()[0] or 0)
    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    pieces = (names.where(F.length("name").between(2, LONGEST_NAME)).select("name", starts)
              .select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD),
                                                                              F.length("name") - F.col("start") + 1))).alias("size"))
              .select("name", F.col("name").substr(F.col("start"), F.col("size")).alias("term")).distinct())
    known = (pieces.join(words.select("term", "occurrences"), "term").groupBy("name")
             .agg(F.collect_list(F.struct("term", "occurrences")).alias("known")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_split(name, {k["term"]: k["occurrences"] for k in counts}, total) if counts else [name]
                     for name, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["name", "words"])
    return names.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")


def _with_words(pages: DataFrame, words: DataFrame) -> DataFrame:
    """Add `host_words`; every distinct host is split once."""
    names = F.regexp_extract_all("host", F.lit("([a-z]+)"))
    hosts = pages.select("host").distinct()
    named = hosts.select("host", F.posexplode(names).alias("at", "name"))
    split = split_names(named.select("name").distinct(), words)
    of_host = (named.join(split, "name").groupBy("host")
               .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))),
                                          lambda part: part["words"])).alias("host_words")))
    return (pages.join(of_host, "host", "left")
            .withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>"))))


def _features() -> Column:
    """Hashes of the words of host and path; a word counts apart in each."""
    in_path = F.transform(F.regexp_extract_all(_lower(F.col("path")), F.lit("([a-z]+)")), lambda word: F.concat(F.lit("/"), word))
    return F.transform(F.concat("host_words", in_path), lambda word: F.pmod(F.xxhash64(word), F.lit(FEATURES)).cast("int"))


def learn(judged: DataFrame) -> tuple[float, np.ndarray]:
    """The log odds that an address is blocked, before any word and for each word hash.

    Counts are smoothed by one. Of each word hash two numbers reach the driver.
    """
    blocked = (F.col("ruled") == "block").cast("long")
    allow, block = judged.agg(F.coalesce(F.sum(1 - blocked), F.lit(0)), F.coalesce(F.sum(blocked), F.lit(0))).first()
    counted = (judged.select("ruled", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.sum(1 - blocked).alias("allow"), F.sum(blocked).alias("block")).toArrow())
    counts = np.zeros((2, FEATURES))
    for row, name in enumerate(("allow", "block")):
        counts[row, counted.column("feature").to_numpy()] = counted.column(name).to_numpy()
    seen = max(1, counted.num_rows)
    odds = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + seen))
    return math.log((block + 1) / (allow + 1)), odds[1] - odds[0]


def judge(pages: DataFrame, rules: Sequence[Rule], texts: DataFrame, text: str = "text") -> DataFrame:
    """The verdict on every page's address; `texts` gives the words that names are split into.

    Columns: page_id, host, path, rule (null where none fits), verdict, the
    host's words and the model's score, the log odds of blocking. Where no rule
    fits, a score above 0 blocks. Null and odd addresses have an empty host and
    path and are judged like others. Repeated rows are judged each, an empty
    table gives no rows. Columns other than page_id and url are dropped.
    """
    words = count_terms(texts, text).where(F.col("term").isNotNull())
    ruled = with_rule(with_address(pages.select("page_id", "url")).drop("url"), rules)
    read = checkpointed(_with_words(ruled, words).withColumn("features", _features()))
    prior, odds = learn(read.where(F.col("ruled").isNotNull()))
    model = read.sparkSession.sparkContext.broadcast(odds)

    @F.pandas_udf("double")
    def score(features):
        return features.map(lambda found: prior + float(model.value[found].sum()))

    scored = read.withColumn("score", score("features"))
    by_model = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "host_words", "score")
