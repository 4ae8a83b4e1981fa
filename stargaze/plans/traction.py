"""What is gaining traction: star growth of repos, languages and topics against the stretch of days before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.repos import as_date, as_timestamp, topic_set
from stargaze.plans import staging, topics


def traction_report(repo_history: DataFrame, current: DataFrame, current_langs: DataFrame,
                    as_of=staging.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Growth over the last `days` days and over as many before, per current repo, language and topic.

    A repo's stars at a moment are those of its last snapshot before it. Repos
    without a snapshot before the last `days` days have no growth yet and are
    left out. A growth whose base is zero or unknown is null, and so is
    `gaining` then. Repeated snapshots change nothing.

    One aggregate finds a repo's stars at all three moments, reduced before the
    shuffle however often the repo was polled. Repos, languages and topics are
    then summed in one more.
    """
    moments = [F.lit(as_timestamp(as_date(as_of)) - dt.timedelta(days=days * back)).cast("timestamp_ntz") for back in range(3)]
    known = repo_history.where(F.col("snapshot_at") < moments[0]).groupBy("repo_id").agg(*[
        F.max_by("stars", F.when(F.col("snapshot_at") < moment, F.col("snapshot_at"))).alias(f"s{back}")
        for back, moment in enumerate(moments)])
    stars = ["s0", "s1", "s2"]
    repos = (current.select("repo_id", "full_name", topic_set("topics").alias("tags"))
             .join(known.where(F.col("s1").isNotNull()), "repo_id"))

    def named(kind, rows, item, name):
        return rows.select(F.lit(kind).alias("kind"), item.alias("item"), name.alias("name"), *stars)

    tagged = repos.select(F.explode("tags").alias("topic"), *stars)
    used = current_langs.select("repo_id", "language").join(repos.select("repo_id", *stars), "repo_id")
    items = (named("repo", repos, F.col("repo_id").cast("string"), F.col("full_name"))
             .unionAll(named("language", used, F.col("language"), F.col("language")))
             .unionAll(named("topic", tagged, F.col("topic"), F.col("topic"))))
    summed = items.groupBy("kind", "item", "name").agg(
        F.count(F.lit(1)).alias("repos"), F.sum("s0").alias("stars"), F.sum(F.col("s0") - F.col("s1")).alias("gain"),
        F.sum("s1").alias("base"), F.sum(F.col("s1") - F.col("s2")).alias("previous_gain"), F.sum("s2").alias("previous_base"))
    growth = F.try_divide("gain", "base")
    previous = F.try_divide("previous_gain", "previous_base")
    return summed.select("kind", "item", "name", "repos", "stars", "gain", growth.alias("growth"),
                         previous.alias("previous_growth"), (growth > previous).alias("gaining"))


# Equivalent SQL, run by the tests against the same tables ------------------------

TRACTION_REPORT_SQL = f"""
with current_repos as ({staging.CURRENT_REPOS_SQL}), used as ({staging.CURRENT_LANGUAGES_SQL}),
{topics.TAGS_CTES_SQL},
known as (
  select repo_id, arg_max(stars, snapshot_at) filter (snapshot_at < timestamp '2024-07-01') as s0,
         arg_max(stars, snapshot_at) filter (snapshot_at < timestamp '2024-06-01') as s1,
         arg_max(stars, snapshot_at) filter (snapshot_at < timestamp '2024-05-02') as s2
  from repo_snapshots group by 1
),
items as (
  select 'repo' as kind, repo_id, cast(repo_id as varchar) as item, full_name as name from current_repos
  union all select 'language', repo_id, language, language from used where repo_id in (select repo_id from current_repos)
  union all select 'topic', repo_id, topic, topic from clean_tags
),
summed as (
  select kind, item, name, count(*) as repos, sum(s0) as stars, sum(s0 - s1) as gain, sum(s1) as base,
         sum(s1 - s2) as previous_gain, sum(s2) as previous_base
  from items join known using (repo_id) where s1 is not null group by 1, 2, 3
),
growths as (
  select *, gain / nullif(base, 0) as growth, previous_gain / nullif(previous_base, 0) as previous_growth from summed
)
select kind, item, name, repos, cast(stars as bigint), cast(gain as bigint), growth, previous_growth, growth > previous_growth as gaining
from growths
"""
