"""Publish the dashboard: both marts and every report, stored as tables that change together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.operators.latest import top_k_per_group
from stargaze.plans import refresh, reports, staging
from stargaze.sources.stored_tables import StoredTables

REPOS_FOR_TOPIC = "repos_for_topic"
CHOSEN = "chosen_topic"

#: Reports without a choice, each over the trending mart.
MART_REPORTS = {
    "summary_stats": reports.summary_stats,
    "top_repos": reports.top_repos,
    "tier_distribution": reports.tier_distribution,
    "all_repos": reports.all_repos,
    "topic_options": reports.topic_options,
    "engagement": reports.engagement,
}


def repos_for_all_topics(mart: DataFrame, k: int = 50) -> DataFrame:
    """`repos_for_topic` for every topic at once, with the topic it was chosen for.

    The marker keeps an empty topic apart from none where topics name folders.
    """
    best = top_k_per_group(mart.where(F.col("source_topic").isNotNull()), ["source_topic"],
                           [F.col("stars").desc(), F.col("repo_id")], k, "__rank")
    return best.drop("__rank").withColumn(CHOSEN, F.concat(F.lit("topic "), F.col("source_topic")))


def read_topic(tables: StoredTables, topic: str) -> DataFrame:
    """The stored report of one chosen topic; only that topic's folder is read."""
    return tables.read(REPOS_FOR_TOPIC).where(F.col(CHOSEN) == "topic " + topic).drop(CHOSEN)


def publish(repo_history: DataFrame, language_history: DataFrame, tables: StoredTables,
            as_of=staging.DEFAULT_AS_OF, made_from: str | None = None) -> DataFrame:
    """Store both marts, answer every report from them, and switch to all new tables at once.

    Returns the rows written per report and chosen topic. Whatever stops a run
    before its end leaves all tables as they were.
    """
    marts = refresh.stage_marts(repo_history, language_history, tables, as_of)
    trending = marts["mart_trending_repos"]
    written = {name: tables.stage(name, report(trending)) for name, report in MART_REPORTS.items()}
    written["language_overview"] = tables.stage("language_overview",
                                                reports.language_overview(marts["mart_language_trends"]))
    for_topics = tables.stage(REPOS_FOR_TOPIC, repos_for_all_topics(trending).hint("rebalance", CHOSEN), CHOSEN)
    none = F.lit(None).cast("string")
    counts = for_topics.groupBy(F.lit(REPOS_FOR_TOPIC).alias("report"), F.col("source_topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("rows"))
    for name, rows in written.items():
        counts = counts.unionAll(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name), none, "rows"))
    tables.publish(made_from)
    return counts

