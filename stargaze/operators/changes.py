"""Changes between consecutive rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous_split(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str],
                        prefix: str = "prev_") -> DataFrame:
    """Add the previous row's `ts` and `columns` per key, without one task per key.

    A single key may hold a large share of a history (a repository polled
    every few minutes). Windows therefore run per (key, UTC day) of `ts`; the
    first row of each day takes the last row of the key's previous day with
    data, found from a table with one row per key and day. No group is larger
    than one key's rows of one day, or one key's days.

    Rows must be unique in (keys, ts). Adds `<prefix><ts>` and
    `<prefix><column>` for each column; all NULL for a key's first row.
    """
    cols = [ts, *columns]
    day = "__day"
    staged = df.withColumn(day, F.to_date(F.col(ts)))
    in_day = Window.partitionBy(*keys, day).orderBy(F.col(ts))
    lagged = staged.select(
        "*",
        *[F.lag(F.col(c)).over(in_day).alias(f"__lag_{c}") for c in cols],
        F.lead(F.col(ts)).over(in_day).isNull().alias("__last_of_day"),
    )
    last_rows = lagged.where(F.col("__last_of_day")).select(
        *keys, day, F.struct(*[F.col(c) for c in cols]).alias("__last"))
    by_day = Window.partitionBy(*keys).orderBy(F.col(day))
    carried = last_rows.select(*keys, day, F.lag("__last").over(by_day).alias("__carry"))
    joined = lagged.join(carried, [*keys, day], "left")
    first_of_day = F.col(f"__lag_{ts}").isNull()
    out = joined.select(
        *[c for c in df.columns],
        *[F.when(first_of_day, F.col("__carry").getField(c)).otherwise(F.col(f"__lag_{c}"))
          .alias(prefix + c) for c in cols],
    )
    return out
