"""Unordered pairs of the members of one row's set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_pairs(df: DataFrame, sorted_set: str, first: str, second: str) -> DataFrame:
    """One row per pair of members of a sorted, duplicate-free array, the smaller one in `first`.

    The array column is replaced by the two members. Rows are exploded by the
    first member and then by the ones after it, so no row holds all pairs.
    """
    others = [c for c in df.columns if c != sorted_set]
    firsts = df.select(*others, sorted_set, F.posexplode(sorted_set).alias("__place", first))
    after = F.slice(sorted_set, F.col("__place") + 2, F.size(sorted_set))
    return firsts.select(*others, first, F.explode(after).alias(second))
