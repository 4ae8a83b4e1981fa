"""Exact similarity joins of sets: all similar pairs, or each set's nearest ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.operators.latest import top_k_per_group

# Keeps products such as 0.7 * 10 on the right side of a whole number.
_SLACK = 1e-9
# Subsets are numbered in one array per set: a million numbers at most.
_MOST_ITEMS = 20


def similar_sets(sets: DataFrame, id_col: str, items_col: str, threshold: float) -> DataFrame:
    """All pairs of distinct sets whose Jaccard similarity is at least `threshold`.

    `sets` has one row per distinct non-empty set, without repeated items.
    Returns (s, t, jaccard) with s < t. Each set's items are ordered rarest
    first. Two sets that are similar enough then share an item among the first
    n - ceil(threshold * n) + 1 of both, so only those are joined, on the item
    and on the set size: the smaller set of a pair looks for every size up to
    its own divided by the threshold. Common items thus rarely serve as join
    keys, and where they do their sets are spread over the sizes.
    """
    rare = _rarest_items(sets, id_col, items_col, threshold).checkpoint()
    return _compared(_sharing_rare_items(rare, rare, threshold).distinct(), sets, id_col, items_col, threshold)


def _rarest_items(sets: DataFrame, id_col: str, items_col: str, threshold: float) -> DataFrame:
    """Each set's first items, rarest first, one of which every similar set has among its own first ones."""
    size = F.size(items_col)
    items = sets.select(F.col(id_col).alias("id"), size.alias("n"), F.explode(items_col).alias("item"))
    uses = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("uses", "item"))
    return (items.join(uses, "item").withColumn("place", place)
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * threshold - _SLACK) + 1)
            .select("id", "n", "item", "place", "uses"))


def _sharing_rare_items(of_smaller: DataFrame, of_larger: DataFrame, threshold: float) -> DataFrame:
    """Pairs (s < t) of a smaller and a larger set that may be similar, once for each rare item they share."""
    larger = of_larger.select(F.col("id").alias("b"), F.col("n").alias("size"), "item", F.col("place").alias("place_b"))
    smaller = of_smaller.select(F.col("id").alias("a"), "n", "item", "place", F.explode(
        F.sequence(F.col("n"), F.floor(F.col("n") / threshold + _SLACK).cast("int"))).alias("size"))
    # Items after the first shared one bound how many more the two sets can share.
    most_shared = 1 + F.least(F.col("n") - F.col("place"), F.col("size") - F.col("place_b"))
    least_shared = (F.col("n") + F.col("size")) * (threshold / (1 + threshold)) - _SLACK
    return (smaller.join(larger, ["item", "size"])
            .where(((F.col("n") < F.col("size")) | (F.col("a") < F.col("b"))) & (F.col("a") != F.col("b"))
                    & (most_shared >= least_shared))
            .select(F.least("a", "b").alias("s"), F.greatest("a", "b").alias("t")))


def _compared(pairs: DataFrame, sets: DataFrame, id_col: str, items_col: str, threshold: float) -> DataFrame:
    of_s = sets.select(F.col(id_col).alias("s"), F.col(items_col).alias("items_s"))
    of_t = sets.select(F.col(id_col).alias("t"), F.col(items_col).alias("items_t"))
    shared = F.size(F.array_intersect("items_s", "items_t")).cast("double")
    either = F.size(F.array_union("items_s", "items_t"))
    return (pairs.join(of_s, "s").join(of_t, "t").select("s", "t", (shared / either).alias("jaccard"))
            .where(F.col("jaccard") >= threshold))


def nearest_sets(sets: DataFrame, id_col: str, items_col: str, threshold: float, k: int) -> DataFrame:
    """For each set, the k other sets with the highest Jaccard similarity, at least `threshold`.

    `sets` is as for `similar_sets`; equal similarities are ordered by id.
    Returns (s, t, jaccard). Where few items are in use, the similar pairs grow
    with the square of the sets, so they are not all made. Two sets meet at the
    subset that they share, and of the sets around a subset only the k + 1 first
    by size and id can be among the nearest of any of them. A set with many
    items has more subsets than there are sets with one of its rare items; its
    pairs come from those items instead, as in `similar_sets`.
    """
    rare = (_rarest_items(sets, id_col, items_col, threshold)
            .withColumn("many", (F.sum("uses").over(Window.partitionBy("id")) < F.pow(F.lit(2.0), "n"))
                        | (F.col("n") > _MOST_ITEMS)).checkpoint())
    many, few = rare.where("many"), rare.where(~F.col("many"))
    pairs = _sharing_rare_items(many, rare, threshold).union(_sharing_rare_items(few, many, threshold)).distinct()
    by_items = _compared(pairs, sets, id_col, items_col, threshold)
    both_ways = by_items.union(by_items.select("t", "s", "jaccard"))

    small = sets.join(few.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")
    found = both_ways.union(_around_subsets(small, id_col, items_col, threshold, k))
    return top_k_per_group(found, ["s"], [F.col("jaccard").desc(), F.col("t")], k, "__r").drop("__r")


def _around_subsets(sets: DataFrame, id_col: str, items_col: str, threshold: float, k: int) -> DataFrame:
    """Pairs (s, t, jaccard) with each set's k nearest among them, found around the subsets that they share.

    Only subsets large enough for the threshold count. Each pair comes once,
    from the largest subset, which is all that the two share. Subsets meet by
    their two rarest items: only whole sets are shuffled, once for each two
    items that can lead a subset, and taken apart where they arrive.
    """
    items = sets.select(F.col(id_col).alias("id"), F.explode(items_col).alias("item"))
    uses = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    # Hashes stand for items, and two of them for a subset.
    coded = F.collect_list(F.struct("uses", F.xxhash64("item").alias("code")))
    ranked = items.join(uses, "item").groupBy("id").agg(F.sort_array(coded)["code"].alias("items"))

    n, first, second = F.size("items"), F.col("lead.first"), F.col("lead.second")
    bit = lambda place: F.pow(F.lit(2), place).cast("int")
    leads = F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda a: F.transform(
        F.sequence(a, n - 1), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    least = F.ceil(n * threshold - _SLACK)
    alone = first == second
    led = (ranked.withColumn("lead", F.explode(leads))
           .where(F.when(alone, least <= 1).otherwise(n - second + 1 >= least))
           .select("id", "items", "lead", F.get("items", first).alias("a"), F.get("items", second).alias("b"))
           # A fixed number of partitions, as they grow once the subsets are made.
           .repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b"))

    start = bit(first).bitwiseOR(bit(second))
    subset = F.sequence(start, F.when(alone, start).otherwise(start + bit(n) - bit(second + 1)), bit(second + 1))
    where_bit = lambda value: F.filter("items", lambda item, place: F.call_function("getbit", F.col("bits"), place) == value)
    subsets = (led.withColumn("bits", F.explode(subset)).where(F.bit_count("bits") >= least)
               .select("a", "b", "id", n.alias("n"), F.bit_count("bits").alias("shared"), where_bit(1).alias("subset"),
                       where_bit(0).alias("rest"))
               .select("a", "b", F.xxhash64("subset").alias("h1"), F.xxhash64(F.lit(1), "subset").alias("h2"),
                       "id", "n", "shared", "rest"))
    around = Window.partitionBy("a", "b", "h1", "h2")
    near = F.when(F.col("place") <= k + 1, F.struct(F.col("id").alias("t"), F.col("n").alias("size"), F.col("rest").alias("rest_t")))
    jaccard = F.col("shared").cast("double") / (F.col("n") + F.col("size") - F.col("shared"))
    return (subsets.withColumn("place", F.row_number().over(around.orderBy("n", "id")))
            .withColumn("near", F.collect_list(near).over(around))
            .select(F.col("id").alias("s"), "n", "shared", "rest", F.inline("near"))
            .where((F.col("s") != F.col("t")) & (jaccard >= threshold) & ~F.arrays_overlap("rest", "rest_t"))
            .select("s", "t", jaccard.alias("jaccard")))
