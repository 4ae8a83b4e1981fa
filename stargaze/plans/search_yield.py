"""What each topic's search contributes: repos found, credited to it, and found by no other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.plans import extraction


def topic_search_yield(search: DataFrame) -> DataFrame:
    """Per topic searched in an accepted run: such runs, repos found, repos credited, repos nobody else finds.

    Everything follows from one row per repo with the topics that find it, at
    most as many as there are topics; topics are never compared in pairs.
    """
    judged = extraction.judge_search_payloads(search)
    accepted = extraction.run_acceptance(judged).where(F.col("accepted")).select("run_id")
    good = judged.join(accepted, "run_id", "left_semi")
    topics = good.groupBy("topic", "run_id").agg(F.count(F.lit(1))).groupBy("topic").agg(F.count(F.lit(1)).alias("runs"))
    hits = good.select("run_id", "payload_id", "topic", "topic_position", F.posexplode("items").alias("position", "item"))
    in_run = hits.groupBy("run_id", F.col("item.id").alias("repo_id")).agg(
        F.collect_set("topic").alias("found"),
        F.min_by("topic", F.struct("topic_position", "position", "payload_id")).alias("credited"))
    repos = in_run.select("repo_id", "credited", F.explode("found").alias("topic")).groupBy("repo_id").agg(
        F.collect_set("topic").alias("found"), F.collect_set("credited").alias("credited"))
    found = (repos.select("credited", (F.size("found") == 1).alias("alone"), F.explode("found").alias("topic"))
             .groupBy("topic").agg(F.count(F.lit(1)).alias("repos_found"),
                                   F.count_if(F.array_contains("credited", F.col("topic"))).alias("repos_credited"),
                                   F.count_if("alone").alias("repos_exclusive")))
    return topics.join(found, "topic", "left").na.fill(0, ["repos_found", "repos_credited", "repos_exclusive"])


# Equivalent SQL, run by the tests against the same tables ------------------------

TOPIC_SEARCH_YIELD_SQL = f"""with {extraction.EXTRACT_CTE_SQL},
topics as (select topic, count(distinct run_id) as runs from judged where run_id in (select run_id from accepted) group by 1),
finds as (select distinct topic, item.id as repo_id from hits)
select topic, runs, (select count(*) from finds f where f.topic = t.topic) as repos_found,
       (select count(distinct repo_id) from extracted e where e.source_topic = t.topic) as repos_credited,
       (select count(*) from finds f where f.topic = t.topic
          and not exists (select 1 from finds o where o.repo_id = f.repo_id and o.topic <> f.topic)) as repos_exclusive
from topics t
"""
