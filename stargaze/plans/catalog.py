"""Search stand-in over a catalog of repos, and the repo extract built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze import schemas
from stargaze.functions.repos import timestamp_lit, topic_set
from stargaze.operators.latest import first_per_key, top_k_per_group
from stargaze.plans import extraction, staging

# A search returns one page of at most this many repos per topic.
MAX_PER_PAGE = 100

def top_repos_per_topic(catalog: DataFrame, topics: DataFrame, per_topic: int = 50,
                        min_stars: int = 100) -> DataFrame:
    """The min(per_topic, 100) most-starred catalog repos carrying each topic.

    A repo carries a topic when one of its comma-separated entries equals it
    after trimming and lower-casing. The per-topic top-k keeps k rows per map
    partition before its shuffle, so a topic carried by a large share of the
    catalog never lands whole in one task. Carries every catalog column.
    """
    k = min(per_topic, MAX_PER_PAGE)
    listed = topics.select("topic", "topic_position")
    tagged = (catalog.where(F.col("stars") >= min_stars)
              .select("*", F.explode(topic_set("topics")).alias("__tag")))
    hits = tagged.join(listed, tagged["__tag"] == listed["topic"], "inner").drop("__tag")
    return top_k_per_group(hits, ["topic"], [F.col("stars").desc(), F.col("repo_id")], k)


def top_repos_per_topic_report(catalog: DataFrame, topics: DataFrame, per_topic: int = 50,
                               min_stars: int = 100) -> DataFrame:
    """The per-topic top lists as (topic, position, rank, repo, name, stars)."""
    top = top_repos_per_topic(catalog, topics, per_topic, min_stars)
    return top.select("topic", "topic_position", F.col("rank").cast("int").alias("rank"), "repo_id",
                      "full_name", "stars")


def catalog_extract(catalog: DataFrame, topics: DataFrame, per_topic: int = 50, min_stars: int = 100,
                    batch_at="2024-07-01 08:00:00") -> DataFrame:
    """Per-topic top lists unioned in topic order, each repo once under its earliest topic.

    No refill: a repo taken by an earlier topic leaves a gap in later lists.
    """
    top = top_repos_per_topic(catalog, topics, per_topic, min_stars)
    first = first_per_key(top, ["repo_id"], [F.col("topic_position")])
    stamp = timestamp_lit(batch_at)
    return first.select(*[
        F.col("topic").alias("source_topic") if c == "source_topic"
        else stamp.alias("snapshot_at") if c == "snapshot_at" else F.col(c)
        for c in schemas.REPO_COLUMN_NAMES])


_TOP_SQL = f"""
catalog as ({staging.LATEST_REPO_SNAPSHOT_SQL}),
topic_list as ({extraction.PARSE_TOPIC_LIST_SQL}),
tagged as (
  select distinct c.*, lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) as tag
  from catalog c, unnest(string_split(coalesce(c.topics, ''), ',')) as u(t)
  where c.stars >= 100
),
ranked as (
  select t.topic, t.topic_position, g.* exclude (tag),
         row_number() over (partition by t.topic order by g.stars desc, g.repo_id) as rank
  from tagged g join topic_list t on g.tag = t.topic
),
top as (select * from ranked where rank <= 50)
"""

TOP_REPOS_PER_TOPIC_SQL = f"""with {_TOP_SQL}
select topic, topic_position, cast(rank as integer) as rank, repo_id, full_name, stars from top"""

CATALOG_EXTRACT_SQL = f"""with {_TOP_SQL},
first as (select * from (select *, row_number() over (partition by repo_id order by topic_position) as rn from top) where rn = 1)
select repo_id, name, full_name, owner_login, owner_type, description, primary_language, stars, forks,
       open_issues, watchers, is_fork, is_archived, created_at, pushed_at, topics, license, html_url,
       topic as source_topic, timestamp '2024-07-01 08:00:00' as snapshot_at
from first"""
