"""Star growth over stretches of time: daily star curves and the strongest week of every repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def _low(alias: str) -> Column:
    """Orders snapshots by fewest stars, then latest."""
    return F.struct("stars", (-F.col("at")).alias("before"), "snapshot_at").alias(alias)


def peak_growth_week(repo_history: DataFrame, window_days: int = 7) -> DataFrame:
    """The largest rise in stars of each repo between two snapshots at most `window_days` apart.

    Of equal rises the one that ended first counts, then the shortest; repos
    that never rose have no row, repeated rows change nothing.

    A snapshot's lowest predecessor lies earlier on its own day, on one of the
    whole days between, or on the first day of its window, at or after its own
    time of day. The first and last are running minima within one repo and day,
    the middle is one over a table of a row per repo and day. So no task holds
    more than a day of a repo's snapshots, however often it is polled.
    """
    snapshots = repo_history.select("repo_id", "full_name", "stars", "snapshot_at",
                                    F.unix_date(F.to_date("snapshot_at")).alias("day"),
                                    F.unix_micros(F.col("snapshot_at").cast("timestamp")).alias("at"))
    daily = snapshots.groupBy("repo_id", "day").agg(F.min(_low("low")).alias("low"))
    days_between = Window.partitionBy("repo_id").orderBy("day").rangeBetween(1 - window_days, -1)
    between = daily.select("repo_id", "day", F.min("low").over(days_between).alias("between"))

    # The first day of each window, moved onto its last: what is still inside the window lies at or after `at`.
    opening = snapshots.select("repo_id", (F.col("day") + window_days).alias("day"),
                               (F.col("at") + window_days * _DAY_MICROS).alias("at"), _low("opening"))
    both = snapshots.withColumn("low", _low("low")).unionByName(opening, allowMissingColumns=True)
    of_day = Window.partitionBy("repo_id", "day")
    earlier = of_day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = of_day.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = (both.withColumn("earlier", F.min("low").over(earlier)).withColumn("opened", F.min("opening").over(inside))
            .where(F.col("low").isNotNull()).join(between, ["repo_id", "day"], "left"))

    start = F.least("earlier", "between", "opened")
    rises = (seen.withColumn("start", start).withColumn("gain", F.col("stars") - F.col("start.stars"))
             .where(F.col("gain") > 0))
    best = F.max(F.struct("gain", (-F.col("at")).alias("ended"), "full_name", F.col("start.snapshot_at").alias("from_at"),
                          F.col("snapshot_at").alias("to_at"), F.col("start.stars").alias("from_stars"))).alias("best")
    return rises.groupBy("repo_id").agg(best).select(
        "repo_id", "best.full_name", "best.gain", "best.from_at", "best.to_at", "best.from_stars")


def repo_star_series(repo_history: DataFrame) -> DataFrame:
    """Every repo's stars on each day from its first snapshot to the last day of the history.

    Days without a snapshot carry the last known stars, with a gain of 0. Each
    observed day knows the next one, so the days between are written out from
    that interval and never pass through a window or a shuffle.
    """
    daily = repo_history.groupBy("repo_id", F.to_date("snapshot_at").alias("day")).agg(F.max_by("stars", "snapshot_at").alias("stars"))
    last_day = repo_history.agg(F.to_date(F.max("snapshot_at"))).first()[0]
    in_order = Window.partitionBy("repo_id").orderBy("day")
    following = F.coalesce(F.lead("day").over(in_order), F.date_add(F.lit(last_day).cast("date"), 1))
    known = daily.withColumn("gain", F.col("stars") - F.lag("stars").over(in_order)).withColumn("until", F.date_sub(following, 1))
    filled = known.withColumnRenamed("day", "seen").select("*", F.explode(F.sequence("seen", "until")).alias("day"))
    observed = F.col("day") == F.col("seen")
    return filled.select("repo_id", "day", "stars", observed.alias("observed"),
                         F.when(observed, F.col("gain")).otherwise(0).alias("gain"))


# Equivalent SQL, run by the tests against the same tables ------------------------

REPO_STAR_SERIES_SQL = """
with daily as (
  select repo_id, cast(snapshot_at as date) as day, arg_max(stars, snapshot_at) as stars from repo_snapshots group by 1, 2
),
days as (
  select repo_id, unnest(generate_series(min(day), (select max(day) from daily), interval 1 day))::date as day
  from daily group by 1
),
series as (
  select repo_id, d.day, w.day is not null as observed,
         last_value(w.stars ignore nulls) over (partition by repo_id order by d.day) as stars
  from days d left join daily w using (repo_id, day)
)
select repo_id, day, stars, observed, stars - lag(stars) over (partition by repo_id order by day) as gain from series
"""


# Every pair of snapshots.
PEAK_GROWTH_WEEK_SQL = """
with snapshots as (select distinct repo_id, full_name, stars, snapshot_at from repo_snapshots),
rises as (
  select b.repo_id, b.full_name, b.stars - a.stars as gain, a.snapshot_at as from_at, b.snapshot_at as to_at,
         a.stars as from_stars
  from snapshots a join snapshots b
    on a.repo_id = b.repo_id and a.stars < b.stars
   and a.snapshot_at < b.snapshot_at and b.snapshot_at <= a.snapshot_at + interval 168 hour
)
select * exclude (place) from (
  select *, row_number() over (partition by repo_id order by gain desc, to_at, from_at desc) as place from rises
) where place = 1
"""
