"""How popular languages were at each time, by the stars that repos had then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.rounding import half_up_ratio, hundredths
from stargaze.functions.sql import half_up_sql, hundredths_sql
from stargaze.plans.marts import MIN_REPOS_PER_LANGUAGE

_REPO_DAY = ["repo_id", "day"]


def stars_at_batches(repo_history: DataFrame, language_history: DataFrame) -> DataFrame:
    """Each repo's last language batch of every day (`batch_at`), with its stars and archived flag at that moment.

    They come from the repo's latest snapshot at or before the batch. Snapshots
    are first reduced per repo and day: to the last one before that day's batch,
    and to the last one of all. Earlier days then count through a running last
    value over one row per repo and day, so no task holds a repo's whole history.
    """
    batches = language_history.groupBy("repo_id", F.to_date("snapshot_at").alias("day")).agg(F.max("snapshot_at").alias("batch_at"))
    state = F.struct("stars", "is_archived")
    at = F.col("snapshot_at")
    days = (repo_history.select("repo_id", F.to_date("snapshot_at").alias("day"), "snapshot_at", "stars", "is_archived")
            .join(batches, _REPO_DAY, "left").groupBy(*_REPO_DAY)
            .agg(F.max_by(state, F.when(at <= F.col("batch_at"), at)).alias("same_day"), F.max_by(state, at).alias("last")))
    before = Window.partitionBy("repo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = (batches.join(days, _REPO_DAY, "full")
             .withColumn("known", F.coalesce("same_day", F.last("last", ignorenulls=True).over(before))))
    return known.where(F.col("batch_at").isNotNull()).select(*_REPO_DAY, "batch_at", "known.*")


def language_popularity_by_day(repo_history: DataFrame, language_history: DataFrame,
                               min_repos: int = MIN_REPOS_PER_LANGUAGE) -> DataFrame:
    """Per day and language: repos using it, their stars then, and its star-weighted share.

    Batches of archived repos, and of repos not seen before, are left out.
    """
    kept = stars_at_batches(repo_history, language_history).where(~F.col("is_archived")).drop("is_archived")
    of_day = kept.groupBy("day").agg(F.sum("stars").alias("day_stars"))
    languages = (language_history.select("repo_id", F.to_date("snapshot_at").alias("day"), F.col("snapshot_at").alias("batch_at"),
                                         "language", "pct").distinct().join(kept, [*_REPO_DAY, "batch_at"]))
    share = hundredths("pct").cast("decimal(19,0)") * F.col("stars").cast("decimal(19,0)")
    used = (languages.groupBy("day", "language")
            .agg(F.count(F.lit(1)).alias("repo_count"), F.sum("stars").alias("total_stars"), F.sum(share).alias("weighted"))
            .where(F.col("repo_count") >= min_repos))
    some = F.nullif("day_stars", F.lit(0))
    return used.join(of_day, "day").select(
        "day", "language", "repo_count", "total_stars",
        (F.col("total_stars").cast("double") / some.cast("double")).alias("star_share"),
        half_up_ratio("weighted", F.col("total_stars") * 100, 2).alias("star_weighted_pct"))


# Equivalent SQL, run by the tests against the same tables ------------------------

LANGUAGE_POPULARITY_BY_DAY_SQL = f"""
with batches as (
  select repo_id, cast(snapshot_at as date) as day, max(snapshot_at) as snapshot_at from language_snapshots group by 1, 2
),
known as (
  select b.repo_id, b.day, b.snapshot_at, s.stars
  from batches b asof join repo_snapshots s on b.repo_id = s.repo_id and b.snapshot_at >= s.snapshot_at
  where s.is_archived = false
),
used as (
  select k.day, l.language, count(*) as repo_count, sum(k.stars) as total_stars,
         sum({hundredths_sql('l.pct')} * k.stars) as weighted
  from known k join (select distinct repo_id, snapshot_at, language, pct from language_snapshots) l using (repo_id, snapshot_at)
  group by 1, 2 having count(*) >= 3
)
select day, language, repo_count, cast(total_stars as bigint) as total_stars,
       cast(total_stars as double) / nullif((select sum(stars) from known k where k.day = used.day), 0) as star_share,
       {half_up_sql('weighted', 'total_stars * 100', 2)} as star_weighted_pct
from used
"""
