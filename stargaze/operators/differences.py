"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per key that came, went or changed in any column, with both of its rows.

    `change` is 'added', 'removed' or 'changed'; `before` and `after` hold the
    other columns, null where there is no row. Null equals null, text compares
    exactly. The key is unique in both tables.
    """
    columns = [column for column in after.columns if column != key]
    old, new = (rows.select(key, F.struct(*columns).alias(name)) for rows, name in ((before, "before"), (after, "after")))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    return old.join(new, key, "full").withColumn("change", change).where(F.col("change").isNotNull())
