"""Latest and earliest row per key.

Both reduce a history to one row per key with row_number over a window
filtered to 1. Spark plans this as a WindowGroupLimit on each map partition
before the shuffle and again after it, so a key that holds a large share of
the rows (a repository polled every few minutes) is cut to one row per map
task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by) -> DataFrame:
    """The first row of every key under the given ordering, other columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "snapshot_at") -> DataFrame:
    """The row with the largest `ts` of every key.

    Rows equal in the key and `ts` are exact copies in the stored histories, so
    which copy survives does not matter.
    """
    return first_per_key(df, keys, [F.col(ts).desc()])


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "snapshot_at") -> DataFrame:
    """The row with the smallest `ts` of every key."""
    return first_per_key(df, keys, [F.col(ts).asc()])


def top_k_per_group(df: DataFrame, groups: Sequence[str], order_by, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group under the ordering, numbered 1..k in `rank_col`.

    The ordering must be total (end it with a unique column) for the result to
    be deterministic. Spark keeps only k rows per group on each map partition
    before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*_order(order_by))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
