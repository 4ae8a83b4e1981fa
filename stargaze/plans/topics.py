"""Topic tags and languages of current repos: frequency, co-occurrence, communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.repos import topic_set
from stargaze.operators.graph import connected_components
from stargaze.operators.latest import top_k_per_group
from stargaze.operators.pairs import explode_pairs
from stargaze.operators.set_join import nearest_sets
from stargaze.plans import staging


def _tagged(current: DataFrame) -> DataFrame:
    return current.select("repo_id", "stars", topic_set("topics").alias("tags"))


def topic_frequency(current: DataFrame) -> DataFrame:
    """Per topic tag: current repos carrying it and their stars (partial aggregation map-side)."""
    tags = _tagged(current).select("stars", F.explode("tags").alias("topic"))
    return tags.groupBy("topic").agg(F.count(F.lit(1)).alias("repo_count"),
                                     F.sum("stars").alias("total_stars"))


def topic_cooccurrence(current: DataFrame) -> DataFrame:
    """Per unordered pair of tags held together: repos holding both and their stars."""
    pairs = explode_pairs(_tagged(current).select("stars", "tags"), "tags", "topic_a", "topic_b")
    return pairs.groupBy("topic_a", "topic_b").agg(
        F.count(F.lit(1)).alias("repo_count"), F.sum("stars").alias("total_stars"))


def language_cooccurrence(current: DataFrame, current_langs: DataFrame) -> DataFrame:
    """Per unordered pair of languages used together in a current repo: repos having both."""
    used = current_langs.join(current.select("repo_id"), "repo_id", "left_semi")
    sets = used.groupBy("repo_id").agg(F.array_sort(F.collect_set("language")).alias("langs"))
    pairs = explode_pairs(sets.select("langs"), "langs", "language_a", "language_b")
    return pairs.groupBy("language_a", "language_b").agg(
        F.count(F.lit(1)).alias("repo_count"))


def topic_clusters(current: DataFrame, min_repos: int = 5) -> DataFrame:
    """Connected components of the graph of tags co-occurring on at least `min_repos` repos."""
    nodes = topic_frequency(current).select(F.col("topic").alias("node"))
    edges = (topic_cooccurrence(current).where(F.col("repo_count") >= min_repos)
             .select(F.col("topic_a").alias("src"), F.col("topic_b").alias("dst")))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("topic"), F.col("label").alias("cluster"),
                                              "cluster_size")


_CURRENT = f"current_repos as ({staging.CURRENT_REPOS_SQL})"

TAGS_CTES_SQL = """tags as (
  select distinct repo_id, stars, lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) as topic
  from current_repos, unnest(string_split(coalesce(topics, ''), ',')) as u(t)
),
clean_tags as (select * from tags where topic <> '')"""

TOPIC_FREQUENCY_SQL = f"""with {_CURRENT}, {TAGS_CTES_SQL}
select topic, count(*) as repo_count, cast(sum(stars) as bigint) as total_stars from clean_tags group by topic"""

TOPIC_COOCCURRENCE_SQL = f"""with {_CURRENT}, {TAGS_CTES_SQL}
select a.topic as topic_a, b.topic as topic_b, count(*) as repo_count, cast(sum(a.stars) as bigint) as total_stars
from clean_tags a join clean_tags b on a.repo_id = b.repo_id and a.topic < b.topic
group by 1, 2"""

LANGUAGE_COOCCURRENCE_SQL = f"""with {_CURRENT}, current_languages as ({staging.CURRENT_LANGUAGES_SQL}),
used as (select distinct l.repo_id, l.language from current_languages l join current_repos r using (repo_id))
select a.language as language_a, b.language as language_b, count(*) as repo_count
from used a join used b on a.repo_id = b.repo_id and a.language < b.language group by 1, 2"""

TOPIC_CLUSTERS_SQL = f"""with recursive {_CURRENT}, {TAGS_CTES_SQL},
nodes as (select distinct topic from clean_tags),
edges as (
  select a.topic as src, b.topic as dst from clean_tags a join clean_tags b
  on a.repo_id = b.repo_id and a.topic < b.topic group by 1, 2 having count(*) >= 5
),
undirected as (select src, dst from edges union select dst, src from edges),
reach(topic, other) as (
  select topic, topic from nodes
  union
  select r.topic, u.dst from reach r join undirected u on u.src = r.other
),
labels as (select topic, min(other) as cluster from reach group by topic)
select topic, cluster, count(*) over (partition by cluster) as cluster_size from labels"""


def similar_repos_by_topic(current: DataFrame, min_topics: int = 3, threshold: float = 0.5,
                           k: int = 10) -> DataFrame:
    """For each current repo, the k other repos with the most similar topic sets (Jaccard).

    Repos with identical sets are grouped first: they are each other's best
    matches (Jaccard 1), and within a set only its k + 1 smallest repo ids can
    ever be chosen, so no set is expanded into pairs. Each distinct set then
    gets its k nearest others, exactly; a repo's neighbours lie in no further
    ones, as each has a repo that comes first. Each repo takes the best k of
    its own set's members and its neighbour sets' k smallest ids, by Jaccard
    descending and then repo id.
    """
    tagged = (current.select("repo_id", topic_set("topics").alias("tags"))
              .where(F.size("tags") >= min_topics).checkpoint())
    sets = tagged.groupBy("tags").agg(F.min("repo_id").alias("set_id")).checkpoint()
    members = tagged.join(sets, "tags", "inner").select("repo_id", "set_id")
    lowest = top_k_per_group(members, ["set_id"], [F.col("repo_id")], k + 1, "member_rank")

    nearest = nearest_sets(sets, "set_id", "tags", threshold, k)
    nearest_ids = lowest.where(F.col("member_rank") <= k).select(F.col("set_id").alias("t"),
                                                                F.col("repo_id").alias("candidate"))
    cross = nearest.join(nearest_ids, "t").select(F.col("s").alias("set_id"), "candidate", "jaccard")
    same = lowest.select("set_id", F.col("repo_id").alias("candidate"), F.lit(1.0).alias("jaccard"))
    per_set = top_k_per_group(same.unionByName(cross), ["set_id"],
                              [F.col("jaccard").desc(), F.col("candidate")], k + 1, "__r")
    expanded = (members.join(per_set.drop("__r"), "set_id")
                .where(F.col("candidate") != F.col("repo_id")))
    best = top_k_per_group(expanded, ["repo_id"], [F.col("jaccard").desc(), F.col("candidate")], k, "__r")
    return best.select("repo_id", F.col("candidate").alias("similar_repo_id"), "jaccard")


EXACT_SIMILAR_REPOS_SQL = f"""with {_CURRENT}, {TAGS_CTES_SQL},
sets as (select repo_id, list_sort(list(topic)) as tags from clean_tags group by repo_id having count(*) >= 3),
pairs as (
  select a.repo_id, b.repo_id as similar_repo_id,
         len(list_intersect(a.tags, b.tags)) / len(list_distinct(list_concat(a.tags, b.tags))) as jaccard
  from sets a join sets b on a.repo_id <> b.repo_id
)
select repo_id, similar_repo_id, jaccard from (
  select *, row_number() over (partition by repo_id order by jaccard desc, similar_repo_id) as rn
  from pairs where jaccard >= 0.5
) where rn <= 10"""
