"""How do the sources of a language differ in their words?

Every source of a language is a distribution over the words that at least
`least_documents` of the language's documents use. Sources are compared with
each other over all these words, and with the whole language word by word, by
chi-squared terms (p - q)**2 / q in whole numbers: p and q are a word's smoothed
shares in billionths, so results are exact and equal on every run.

Most sources lack most words. A pair of sources is therefore summed sparsely:
words that both lack share one value, words that one of them has are summed by
how often they occur, and only words that both have are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargaze.llm.lineage import checkpointed
from stargaze.llm.term_counts import count_terms
from stargaze.operators.latest import top_k_per_group

_GROUP = ["lang", "source"]
_COLUMNS = ["lang", "source", "part", "item", "value", "rank"]

#: Pairs of sources that one vectorised step compares.
STEP_PAIRS = 1 << 20


def _share(count: Column | int, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down; null without terms.

    Worked out like a long division, three digits at a time, so that 64 bits
    hold every step up to 9 * 10**15 words.
    """
    whole = F.nullif(total + terms, F.lit(0).cast("long"))
    share, rest = F.lit(0).cast("long"), (F.lit(count) if isinstance(count, int) else count).cast("long") + 1
    for _ in range(3):
        share, rest = share * 1000 + F.call_function("div", rest * 1000, whole), rest * 1000 % whole
    return share + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Per source and term: its count there (`n`) and in the language; a null term stands for the source itself."""
    of_term = Window.partitionBy("lang", "term")
    counted = count_terms(docs, "text", _GROUP)
    return (counted.withColumn("users", F.sum("documents").over(of_term))
            .withColumn("lang_n", F.sum("occurrences").over(of_term))
            .withColumn("new", (F.col("source") == F.min("source").over(of_term)) & F.col("term").isNotNull())
            .where(F.col("term").isNull() | (F.col("users") >= least_documents))
            .select(*_GROUP, "term", F.col("occurrences").alias("n"), "lang_n", F.col("new").cast("long").alias("new")))


def _sources(kept: DataFrame) -> DataFrame:
    """Per source: its words in all, those of its language, the language's terms, and the share of a term it lacks."""
    sources = kept.groupBy(*_GROUP).agg(F.sum("n").alias("total"), F.sum("new").alias("new"))
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("new").alias("terms"))
    return (sources.drop("new").join(langs, "lang")
            .withColumn("absent", _share(0, F.col("total"), F.col("terms"))))


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources have in common add to their difference, beyond what each adds alone."""
    for batch in batches:
        users = batch.column(1)
        sizes = pc.list_value_length(users).to_numpy()
        rows = users.flatten()
        names, langs = rows.field("source").dictionary_encode(), batch.column(0).dictionary_encode()
        source, lang = names.indices.to_numpy().astype(np.int64), np.repeat(langs.indices.to_numpy().astype(np.int64), sizes)
        share, absent = rows.field("share").to_numpy(), rows.field("absent").to_numpy()
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        partners = np.repeat(sizes, sizes)
        ends = np.cumsum(partners)
        at = 0
        while at < len(rows):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STEP_PAIRS, "right")))
            count = partners[at:end]
            one = np.repeat(np.arange(at, end), count)
            other = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count) + first[one]
            apart = source[one] != source[other]
            one, other = one[apart], other[apart]
            p, q, p0, q0 = share[one], share[other], absent[one], absent[other]
            value = (p - q) ** 2 // q - (p - q0) ** 2 // q0 - (p0 - q) ** 2 // q + (p0 - q0) ** 2 // q0
            pairs, place = np.unique((lang[one] * len(names.dictionary) + source[one]) * len(names.dictionary) + source[other],
                                     return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, value)
            pairs, item = np.divmod(pairs, len(names.dictionary))
            of_lang, own = np.divmod(pairs, len(names.dictionary))
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(of_lang)), names.dictionary.take(pa.array(own)),
                                              names.dictionary.take(pa.array(item)), pa.array(total)],
                                             names=["lang", "source", "item", "value"])
            at = end


def _pair_values(present: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed difference of each source from each other source of its language."""
    one = sources.select("lang", "source", "terms", F.col("absent").alias("p0"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("absent").alias("q0"))
    pairs = one.join(other, "lang").where(F.col("source") != F.col("item"))
    p, q, p0, q0 = (F.col(name) for name in ("p", "q", "p0", "q0"))
    neither = pairs.select(*_GROUP, "item",
                           F.coalesce(F.col("terms") * _difference(p0, q0), F.lit(0)).alias("value"))

    # Terms of equal count have equal shares: a source's terms are summed by count, not one by one.
    by_share = present.groupBy(*_GROUP, "share").agg(F.count(F.lit(1)).alias("times"))
    own = pairs.join(by_share.withColumnRenamed("share", "p"), _GROUP)
    theirs = pairs.join(by_share.withColumnsRenamed({"share": "q", "source": "item"}), ["lang", "item"])
    apart = _difference(p0, q0)
    only_own = own.select(*_GROUP, "item", (F.col("times") * (_difference(p, q0) - apart)).alias("value"))
    only_theirs = theirs.select(*_GROUP, "item", (F.col("times") * (_difference(p0, q) - apart)).alias("value"))

    users = present.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "absent")).alias("users"))
    both = users.where(F.size("users") > 1).select("lang", "users").mapInArrow(
        _shared_terms, "lang string, source string, item string, value bigint")
    return (neither.unionByName(only_own).unionByName(only_theirs).unionByName(both)
            .groupBy(*_GROUP, "item").agg(F.sum("value").alias("value")))


def audit(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank each source's differences from the other sources and its most typical words.

    Part 'pair' has every other source of the language, part 'term' the
    `top_terms` words that the source uses more than its language does. Null
    text, lang and source count as ''. Repeated rows are documents of their
    own. A language without kept words gives pairs of value 0; an empty table
    gives no rows. Ties are ranked by item. Columns other than text, lang and
    source are ignored.
    """
    kept = checkpointed(_kept_terms(docs, least_documents))
    sources = _sources(kept)
    present = (kept.where(F.col("term").isNotNull()).join(sources, _GROUP)
               .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms"))))
    in_lang = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = (present.withColumn("q", in_lang).where(F.col("share") > F.col("q"))
               .select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                       _difference(F.col("share"), F.col("q")).alias("value")))
    order = [F.col("value").desc(), F.col("item")]
    pairs = (_pair_values(present, sources).withColumn("part", F.lit("pair"))
             .withColumn("rank", F.row_number().over(Window.partitionBy(*_GROUP).orderBy(*order))))
    return pairs.select(*_COLUMNS).unionByName(top_k_per_group(typical, _GROUP, order, top_terms).select(*_COLUMNS))
