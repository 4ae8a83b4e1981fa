"""Analytics over the snapshot histories: growth, churn, versions and presence.

Histories are deduplicated before any per-repo sequence work (exact repeats
count once). Sequence work never gathers all rows of a repository into one
task: comparisons with the previous snapshot use the day-split operator in
`stargaze.operators.changes`, and everything else reduces per (repo, day)
or per repo with map-side partial aggregation first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.repos import (days_between, hours_between, popularity_tier,
                                      timestamp_lit, utc_day)
from stargaze.functions.rounding import from_hundredths, hundredths
from stargaze.functions.sql import hundredths_sql, tier_sql
from stargaze.operators.changes import with_previous_split
from stargaze.operators.latest import earliest_per_key, latest_per_key, top_k_per_group
from stargaze.plans import staging


def star_deltas(history: DataFrame) -> DataFrame:
    """Star change of every repo between each snapshot and its previous one."""
    rows = history.select("repo_id", "snapshot_at", "stars").distinct()
    prev = with_previous_split(rows, ["repo_id"], "snapshot_at", ["stars"])
    return prev.select(
        "repo_id", "snapshot_at", "stars", "prev_snapshot_at", "prev_stars",
        (F.col("stars") - F.col("prev_stars")).alias("star_delta"),
        hours_between("prev_snapshot_at", "snapshot_at").alias("hours_since_prev"),
    )


def daily_star_gain_leaders(history: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k repos that gained most stars since the previous day they were seen.

    The per-day top-k keeps only k rows per map partition before its shuffle.
    """
    rows = history.select("repo_id", "snapshot_at", "stars", "full_name").distinct()
    daily = latest_per_key(rows.withColumn("day", utc_day()), ["repo_id", "day"])
    by_day = Window.partitionBy("repo_id").orderBy("day")
    gains = (daily.select("day", "repo_id", "full_name", "stars",
                          F.lag("stars").over(by_day).alias("__prev_stars"),
                          F.lag("day").over(by_day).alias("prev_day"))
             .where(F.col("prev_day").isNotNull())
             .withColumn("gain", F.col("stars") - F.col("__prev_stars")))
    ranked = top_k_per_group(gains, ["day"], [F.col("gain").desc(), F.col("repo_id")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "repo_id", "full_name",
                         "stars", "gain", "prev_day")


def topic_growth_leaders(history: DataFrame, as_of=staging.DEFAULT_AS_OF, window_days: int = 30,
                         k: int = 10) -> DataFrame:
    """Per finding topic, the k current repos with the largest gain over `window_days`.

    The base is each repo's latest snapshot at or before its newest snapshot
    minus `window_days`. That row is either the last snapshot of an earlier
    day or a snapshot on the cutoff's own day, so the history is first cut to
    one row per repo and day (limited before the shuffle) and only the
    cutoff day's rows are joined in full; no join key carries more than one
    repo's day of rows.
    """
    current = staging.current_repos(history, as_of).select(
        "repo_id", "full_name", "stars", "source_topic", F.col("snapshot_at").alias("__newest"))
    cutoffs = current.select("repo_id", (F.col("__newest") - F.expr(f"INTERVAL {int(window_days)} DAYS"))
                             .alias("__cutoff")).withColumn("__cutoff_day", F.to_date("__cutoff"))
    rows = history.select("repo_id", "snapshot_at", "stars").distinct().withColumn("__day", utc_day())
    daily_last = latest_per_key(rows, ["repo_id", "__day"])
    earlier_days = (daily_last.join(cutoffs, "repo_id", "inner")
                    .where(F.col("__day") < F.col("__cutoff_day")))
    cutoff_day = (rows.join(cutoffs, (rows["repo_id"] == cutoffs["repo_id"])
                            & (rows["__day"] == cutoffs["__cutoff_day"]), "inner")
                  .drop(cutoffs["repo_id"])
                  .where(F.col("snapshot_at") <= F.col("__cutoff")))
    candidates = earlier_days.select("repo_id", "snapshot_at", "stars").unionByName(
        cutoff_day.select("repo_id", "snapshot_at", "stars"))
    base = latest_per_key(candidates, ["repo_id"]).select("repo_id", F.col("stars").alias("base_stars"))
    gains = current.join(base, "repo_id", "inner").withColumn("gain", F.col("stars") - F.col("base_stars"))
    ranked = top_k_per_group(gains, ["source_topic"], [F.col("gain").desc(), F.col("repo_id")], k)
    return ranked.select("source_topic", F.col("rank").cast("int").alias("rank"), "repo_id",
                         "full_name", "stars", "base_stars", "gain")


TRACKED_ATTRIBUTES = ["full_name", "description", "primary_language", "license", "is_archived"]


def repo_attribute_history(history: DataFrame) -> DataFrame:
    """One validity interval per version of a repo's descriptive attributes.

    Only snapshots where a value changes start a version; those change rows
    are few, so numbering them per repo is a small window.
    """
    rows = history.select("repo_id", "snapshot_at", *TRACKED_ATTRIBUTES).distinct()
    prev = with_previous_split(rows, ["repo_id"], "snapshot_at", TRACKED_ATTRIBUTES)
    changed = F.col("prev_snapshot_at").isNull()
    for c in TRACKED_ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.col("prev_" + c))
    starts = prev.where(changed).select("repo_id", F.col("snapshot_at").alias("valid_from"),
                                        *TRACKED_ATTRIBUTES)
    per_repo = Window.partitionBy("repo_id").orderBy("valid_from")
    versions = starts.select(
        "repo_id", F.row_number().over(per_repo).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(per_repo).alias("valid_to"), *TRACKED_ATTRIBUTES)
    return versions.select("repo_id", "version", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *TRACKED_ATTRIBUTES)


def renamed_repos(history: DataFrame) -> DataFrame:
    """Every change of full_name between consecutive snapshots (case counts)."""
    rows = history.select("repo_id", "snapshot_at", "full_name").distinct()
    prev = with_previous_split(rows, ["repo_id"], "snapshot_at", ["full_name"])
    return (prev.where(F.col("prev_snapshot_at").isNotNull()
                       & ~F.col("full_name").eqNullSafe(F.col("prev_full_name")))
            .select("repo_id", F.col("snapshot_at").alias("first_new_at"),
                    F.col("prev_full_name").alias("old_full_name"),
                    F.col("full_name").alias("new_full_name"),
                    F.col("prev_snapshot_at").alias("last_old_at")))


def archive_transitions(history: DataFrame) -> DataFrame:
    """Every change of the archived flag between snapshots with a known flag."""
    rows = (history.where(F.col("is_archived").isNotNull())
            .select("repo_id", "snapshot_at", "is_archived", "full_name").distinct())
    prev = with_previous_split(rows, ["repo_id"], "snapshot_at", ["is_archived"])
    return (prev.where(F.col("prev_is_archived").isNotNull()
                       & (F.col("is_archived") != F.col("prev_is_archived")))
            .select("repo_id", F.col("snapshot_at").alias("changed_at"),
                    F.when(F.col("is_archived"), F.lit("archived")).otherwise(F.lit("unarchived"))
                    .alias("direction"),
                    F.col("prev_snapshot_at").alias("before_at"), "full_name"))


def repo_presence(history: DataFrame) -> DataFrame:
    """First and last sighting, distinct snapshots, days and finding topics per repo.

    Distinct counts are planned as a first aggregation keyed by (repo, value),
    which spreads a heavily polled repo over many tasks, then a partial count.
    """
    return history.groupBy("repo_id").agg(
        F.min("snapshot_at").alias("first_seen_at"),
        F.max("snapshot_at").alias("last_seen_at"),
        F.count_distinct("snapshot_at").alias("snapshot_count"),
        F.count_distinct(utc_day()).alias("days_seen"),
        F.count_distinct("source_topic").alias("topic_count"),
    )


def dropped_repos(history: DataFrame) -> DataFrame:
    """Repos whose newest snapshot is before the newest day of the history.

    The newest day is a single value computed first.
    """
    newest = history.agg(F.to_date(F.max("snapshot_at")).alias("d")).first()["d"]
    latest = latest_per_key(history.select("repo_id", "snapshot_at", "full_name", "stars"), ["repo_id"])
    if newest is None:
        return latest.where(F.lit(False)).select(
            "repo_id", "full_name", "stars", F.col("snapshot_at").alias("last_seen_at"),
            F.lit(0).cast("long").alias("days_absent"))
    last_day = F.lit(newest)
    return (latest.where(utc_day() < last_day)
            .select("repo_id", "full_name", "stars", F.col("snapshot_at").alias("last_seen_at"),
                    days_between("snapshot_at", last_day).alias("days_absent")))


def repos_as_of(history: DataFrame, at="2024-04-01 00:00:00") -> DataFrame:
    """Current repos as they stood at `at`, from snapshots taken by then only."""
    moment = timestamp_lit(at)
    as_of = (at if isinstance(at, dt.datetime) else dt.datetime.fromisoformat(str(at))).date()
    return staging.current_repos(history.where(F.col("snapshot_at") <= moment), as_of)


def tier_transitions(history: DataFrame) -> DataFrame:
    """Repos whose popularity tier at the newest snapshot differs from the first.

    min_by / max_by over fixed-width values aggregate map-side, so a heavily
    polled repo is reduced before the shuffle.
    """
    ends = history.groupBy("repo_id").agg(
        F.min("snapshot_at").alias("first_at"), F.max("snapshot_at").alias("latest_at"),
        F.min_by("stars", "snapshot_at").alias("first_stars"),
        F.max_by("stars", "snapshot_at").alias("latest_stars"))
    tiers = ends.select("*", popularity_tier("first_stars").alias("first_tier"),
                        popularity_tier("latest_stars").alias("latest_tier"))
    return (tiers.where(F.col("first_tier") != F.col("latest_tier"))
            .select("repo_id", "first_tier", "latest_tier", "first_stars", "latest_stars",
                    "first_at", "latest_at"))


def new_repos_by_day(history: DataFrame) -> DataFrame:
    """Repos entering the results per UTC day, by the topic of their first snapshot."""
    first = earliest_per_key(history.select("repo_id", "snapshot_at", "source_topic", "stars"),
                             ["repo_id"])
    return first.groupBy(utc_day().alias("day"), "source_topic").agg(
        F.count(F.lit(1)).alias("new_repos"), F.sum("stars").alias("new_stars"))


def language_share_shift(language_history: DataFrame) -> DataFrame:
    """Per repo and language seen at two or more times: share at the first and latest."""
    rows = language_history.distinct()
    ends = rows.groupBy("repo_id", "language").agg(
        F.min("snapshot_at").alias("first_at"), F.max("snapshot_at").alias("latest_at"),
        F.min_by("pct", "snapshot_at").alias("first_pct"),
        F.max_by("pct", "snapshot_at").alias("latest_pct"))
    return (ends.where(F.col("first_at") < F.col("latest_at"))
            .select("repo_id", "language", "first_at", "latest_at", "first_pct", "latest_pct",
                    from_hundredths(hundredths("latest_pct") - hundredths("first_pct")).alias("pct_change")))


def language_daily_usage(language_history: DataFrame) -> DataFrame:
    """Per UTC day and language, over each repo's last language batch of the day."""
    rows = language_history.distinct().withColumn("day", utc_day())
    newest = Window.partitionBy("repo_id", "day")
    last = (rows.withColumn("__newest", F.max("snapshot_at").over(newest))
            .where(F.col("snapshot_at") == F.col("__newest")))
    return last.groupBy("day", "language").agg(
        F.count(F.lit(1)).alias("repo_count"), F.sum("bytes").alias("total_bytes"),
        (F.sum(hundredths("pct")).cast("double") / (F.count(F.lit(1)) * 100).cast("double")).alias("avg_pct"))


def daily_language_ranking(history: DataFrame, language_history: DataFrame,
                           min_repos: int = 3) -> DataFrame:
    """The language ranking as it stood at the end of every day of the history.

    Recomputing the staging models once per day would scan the history once
    per day. Instead the job works on changes: a (repo, language) pair counts
    on day D when the language was first seen for the repo by D and the repo's
    newest row by D is unarchived. Counts change only on a pair's first day
    and on days a repo's archived state flips, so per-language running sums
    over those change events give every day's counts; each count is then
    spread over the days until the language's next change. Work grows with
    the changes and the output, not with days times history.
    """
    bounds = history.agg(F.to_date(F.min("snapshot_at")).alias("lo"),
                         F.to_date(F.max("snapshot_at")).alias("hi")).first()
    if bounds["lo"] is None:
        return language_history.sparkSession.createDataFrame(
            [], "day date, language string, repo_count bigint, rank bigint")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])

    daily = latest_per_key(history.select("repo_id", "snapshot_at", "is_archived")
                           .withColumn("day", utc_day()), ["repo_id", "day"])
    status = daily.select("repo_id", "day",
                          F.coalesce(F.col("is_archived") == F.lit(False), F.lit(False)).alias("active"))
    by_day = Window.partitionBy("repo_id").orderBy("day")
    flips = (status.withColumn("before", F.coalesce(F.lag("active").over(by_day), F.lit(False)))
             .where(F.col("active") != F.col("before")))

    pairs = (language_history.groupBy("repo_id", "language")
             .agg(F.to_date(F.min("snapshot_at")).alias("first_day")))

    # State of the repo on each pair's first day: the last flip on or before it.
    timeline = (flips.select("repo_id", "day", F.lit(None).cast("string").alias("language"),
                             "active", F.lit(0).alias("kind"))
                .unionByName(pairs.select("repo_id", F.col("first_day").alias("day"), "language",
                                          F.lit(None).cast("boolean").alias("active"),
                                          F.lit(1).alias("kind"))))
    upto = (Window.partitionBy("repo_id").orderBy("day", "kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    with_state = timeline.withColumn("state", F.last("active", ignorenulls=True).over(upto))
    start_events = (with_state.where(F.col("kind") == 1)
                    .select("language", "day",
                            F.when(F.coalesce("state", F.lit(False)), 1).otherwise(0).alias("delta")))
    later_flips = (flips.join(pairs, "repo_id", "inner").where(F.col("day") > F.col("first_day"))
                   .select("language", "day",
                           F.when(F.col("active"), 1).otherwise(-1).alias("delta")))
    events = (start_events.unionByName(later_flips).groupBy("language", "day")
              .agg(F.sum("delta").alias("delta")))
    per_lang = Window.partitionBy("language").orderBy("day")
    running = events.select(
        "language", "day",
        F.sum("delta").over(per_lang.rowsBetween(Window.unboundedPreceding, 0)).alias("repo_count"),
        F.lead("day").over(per_lang).alias("next_day"))
    spans = (running.where(F.col("repo_count") >= min_repos)
             .select("language", "repo_count",
                     F.greatest(F.col("day"), lo).alias("start"),
                     F.least(F.coalesce(F.date_sub("next_day", 1), hi), hi).alias("stop"))
             .where(F.col("start") <= F.col("stop")))
    days = spans.select("language", F.col("repo_count").cast("long").alias("repo_count"),
                        F.explode(F.sequence("start", "stop")).alias("day"))
    rank = Window.partitionBy("day").orderBy(F.col("repo_count").desc(), F.col("language"))
    return days.select("day", "language", "repo_count",
                       F.row_number().over(rank).cast("long").alias("rank"))


# Equivalent SQL, run by the tests against the same tables ------------------------

STAR_DELTAS_SQL = """
with r as (select distinct repo_id, snapshot_at, stars from repo_snapshots)
select repo_id, snapshot_at, stars,
       lag(snapshot_at) over w as prev_snapshot_at, lag(stars) over w as prev_stars,
       stars - lag(stars) over w as star_delta,
       date_diff('microsecond', lag(snapshot_at) over w, snapshot_at) / 3600e6 as hours_since_prev
from r window w as (partition by repo_id order by snapshot_at)
"""

DAILY_STAR_GAIN_LEADERS_SQL = """
with r as (select distinct repo_id, snapshot_at, stars, full_name from repo_snapshots),
d as (
  select * from (
    select *, cast(snapshot_at as date) as day,
           row_number() over (partition by repo_id, cast(snapshot_at as date) order by snapshot_at desc) as rn
    from r) where rn = 1
),
g as (
  select day, repo_id, full_name, stars, stars - lag(stars) over w as gain, lag(day) over w as prev_day
  from d window w as (partition by repo_id order by day)
)
select day, cast(rank as integer) as rank, repo_id, full_name, stars, gain, prev_day from (
  select *, row_number() over (partition by day order by gain desc, repo_id) as rank
  from g where prev_day is not null
) where rank <= 10
"""

TOPIC_GROWTH_LEADERS_SQL = f"""
with current_repos as ({staging.CURRENT_REPOS_SQL}),
r as (select distinct repo_id, snapshot_at, stars from repo_snapshots),
base as (
  select repo_id, stars as base_stars from (
    select r.repo_id, r.stars, row_number() over (partition by r.repo_id order by r.snapshot_at desc) as rn
    from r join current_repos c on r.repo_id = c.repo_id
    where r.snapshot_at <= c.snapshot_at - interval 30 day
  ) where rn = 1
),
g as (
  select c.source_topic, c.repo_id, c.full_name, c.stars, b.base_stars, c.stars - b.base_stars as gain
  from current_repos c join base b on c.repo_id = b.repo_id
)
select source_topic, cast(rank as integer) as rank, repo_id, full_name, stars, base_stars, gain from (
  select *, row_number() over (partition by source_topic order by gain desc, repo_id) as rank from g
) where rank <= 10
"""

REPO_ATTRIBUTE_HISTORY_SQL = """
with r as (select distinct repo_id, snapshot_at, full_name, description, primary_language, license, is_archived
           from repo_snapshots),
f as (
  select *, case when lag(snapshot_at) over w is null then 1
                 when lag(full_name) over w is distinct from full_name
                   or lag(description) over w is distinct from description
                   or lag(primary_language) over w is distinct from primary_language
                   or lag(license) over w is distinct from license
                   or lag(is_archived) over w is distinct from is_archived then 1 else 0 end as new_version
  from r window w as (partition by repo_id order by snapshot_at)
),
s as (select * from f where new_version = 1)
select repo_id, cast(row_number() over w as integer) as version, snapshot_at as valid_from,
       lead(snapshot_at) over w as valid_to, lead(snapshot_at) over w is null as is_current,
       full_name, description, primary_language, license, is_archived
from s window w as (partition by repo_id order by snapshot_at)
"""

RENAMED_REPOS_SQL = """
with r as (select distinct repo_id, snapshot_at, full_name from repo_snapshots),
l as (select *, lag(full_name) over w as old_full_name, lag(snapshot_at) over w as last_old_at
      from r window w as (partition by repo_id order by snapshot_at))
select repo_id, snapshot_at as first_new_at, old_full_name, full_name as new_full_name, last_old_at
from l where last_old_at is not null and old_full_name is distinct from full_name
"""

ARCHIVE_TRANSITIONS_SQL = """
with r as (select distinct repo_id, snapshot_at, is_archived, full_name from repo_snapshots where is_archived is not null),
l as (select *, lag(is_archived) over w as before_flag, lag(snapshot_at) over w as before_at
      from r window w as (partition by repo_id order by snapshot_at))
select repo_id, snapshot_at as changed_at, case when is_archived then 'archived' else 'unarchived' end as direction,
       before_at, full_name
from l where before_flag is not null and before_flag <> is_archived
"""

REPO_PRESENCE_SQL = """
select repo_id, min(snapshot_at) as first_seen_at, max(snapshot_at) as last_seen_at,
       count(distinct snapshot_at) as snapshot_count, count(distinct cast(snapshot_at as date)) as days_seen,
       count(distinct source_topic) as topic_count
from repo_snapshots group by repo_id
"""

DROPPED_REPOS_SQL = """
with l as (select * from (select *, row_number() over (partition by repo_id order by snapshot_at desc) as rn
                          from repo_snapshots) where rn = 1),
d as (select cast(max(snapshot_at) as date) as d from repo_snapshots)
select repo_id, full_name, stars, snapshot_at as last_seen_at,
       cast(d.d - cast(snapshot_at as date) as bigint) as days_absent
from l, d where cast(snapshot_at as date) < d.d
"""

REPOS_AS_OF_SQL = (
    staging.CURRENT_REPOS_SQL
    .replace("from repo_snapshots", "from repo_snapshots where snapshot_at <= timestamp '2024-04-01 00:00:00'")
    .replace("date '2024-07-01'", "date '2024-04-01'")
)

TIER_TRANSITIONS_SQL = f"""
with e as (
  select repo_id, min(snapshot_at) as first_at, max(snapshot_at) as latest_at,
         arg_min(stars, snapshot_at) as first_stars, arg_max(stars, snapshot_at) as latest_stars
  from repo_snapshots group by repo_id
)
select repo_id, {tier_sql('first_stars')} as first_tier, {tier_sql('latest_stars')} as latest_tier,
       first_stars, latest_stars, first_at, latest_at
from e where {tier_sql('first_stars')} <> {tier_sql('latest_stars')}
"""

NEW_REPOS_BY_DAY_SQL = """
with f as (select * from (select *, row_number() over (partition by repo_id order by snapshot_at) as rn
                          from repo_snapshots) where rn = 1)
select cast(snapshot_at as date) as day, source_topic, count(*) as new_repos, cast(sum(stars) as bigint) as new_stars
from f group by 1, 2
"""

LANGUAGE_SHARE_SHIFT_SQL = f"""
with r as (select distinct * from language_snapshots),
e as (
  select repo_id, language, min(snapshot_at) as first_at, max(snapshot_at) as latest_at,
         arg_min(pct, snapshot_at) as first_pct, arg_max(pct, snapshot_at) as latest_pct
  from r group by repo_id, language having count(distinct snapshot_at) >= 2
)
select *, cast({hundredths_sql('latest_pct')} - {hundredths_sql('first_pct')} as double) / 100 as pct_change from e
"""

LANGUAGE_DAILY_USAGE_SQL = f"""
with r as (select distinct *, cast(snapshot_at as date) as day from language_snapshots),
l as (select * from r where snapshot_at = (select max(snapshot_at) from r r2 where r2.repo_id = r.repo_id and r2.day = r.day))
select day, language, count(*) as repo_count, cast(sum(bytes) as bigint) as total_bytes,
       cast(sum({hundredths_sql('pct')}) as double) / (count(*) * 100) as avg_pct
from l group by day, language
"""

DAILY_LANGUAGE_RANKING_SQL = """
with bounds as (select cast(min(snapshot_at) as date) as lo, cast(max(snapshot_at) as date) as hi from repo_snapshots),
days as (select cast(unnest(range(lo, hi + interval 1 day, interval 1 day)) as date) as day from bounds),
repo_daily as (
  select repo_id, day, coalesce(is_archived = false, false) as active from (
    select repo_id, cast(snapshot_at as date) as day, is_archived,
           row_number() over (partition by repo_id, cast(snapshot_at as date) order by snapshot_at desc) as rn
    from repo_snapshots) where rn = 1
),
repo_ids as (select distinct repo_id from repo_daily),
grid as (select d.day, r.repo_id from days d cross join repo_ids r),
state as (select g.day, g.repo_id, s.active from grid g asof join repo_daily s
          on g.repo_id = s.repo_id and g.day >= s.day),
pairs as (select repo_id, language, cast(min(snapshot_at) as date) as first_day
          from language_snapshots group by repo_id, language),
counted as (
  select st.day, p.language, count(*) as repo_count
  from state st join pairs p on p.repo_id = st.repo_id and p.first_day <= st.day
  where st.active group by st.day, p.language having count(*) >= 3
)
select day, language, repo_count, row_number() over (partition by day order by repo_count desc, language) as rank
from counted
"""


def weekly_topic_growth(history: DataFrame, as_of=staging.DEFAULT_AS_OF) -> DataFrame:
    """Per finding topic of the current repos and ISO week: repos that moved and their star gain.

    Star changes between consecutive snapshots (star_deltas) are summed per
    repo and week first, which shrinks a heavily polled repo to one row per
    week before it meets the current repos; the week is that of the later
    snapshot, starting on Monday.
    """
    deltas = star_deltas(history).where(F.col("star_delta") != 0)
    weekly = (deltas.groupBy("repo_id", F.to_date(F.date_trunc("week", F.col("snapshot_at").cast("timestamp")))
                             .alias("week_start"))
              .agg(F.sum("star_delta").alias("gain")))
    current = staging.current_repos(history, as_of).select("repo_id", "source_topic")
    return (weekly.join(current, "repo_id", "inner").groupBy("source_topic", "week_start")
            .agg(F.count(F.lit(1)).alias("repos"), F.sum("gain").alias("star_gain")))


WEEKLY_TOPIC_GROWTH_SQL = f"""
with current_repos as ({staging.CURRENT_REPOS_SQL}),
r as (select distinct repo_id, snapshot_at, stars from repo_snapshots),
d as (select repo_id, snapshot_at, stars - lag(stars) over (partition by repo_id order by snapshot_at) as delta from r),
w as (select repo_id, cast(date_trunc('week', snapshot_at) as date) as week_start, sum(delta) as gain
      from d where delta <> 0 group by 1, 2)
select c.source_topic, w.week_start, count(*) as repos, cast(sum(w.gain) as bigint) as star_gain
from w join current_repos c using (repo_id) group by 1, 2
"""
