"""Dashboard reports over the marts, and small summaries over current repos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.repos import date_lit, days_between, timestamp_lit
from stargaze.functions.rounding import half_up_ratio
from stargaze.functions.sql import half_up_sql
from stargaze.plans import marts, staging

TOP_REPO_COLUMNS = ["repo_name", "owner_login", "primary_language", "stars", "forks",
                    "stars_per_day", "popularity_tier", "html_url"]
ALL_REPO_COLUMNS = ["repo_name", "owner_login", "owner_type", "primary_language", "stars",
                    "forks", "open_issues", "fork_to_star_ratio", "stars_per_day",
                    "languages_used", "language_count", "popularity_tier", "source_topic",
                    "repo_age_days", "html_url", "description"]
ENGAGEMENT_COLUMNS = ["repo_name", "stars", "forks", "fork_to_star_ratio",
                      "primary_language", "popularity_tier"]
LANGUAGE_OVERVIEW_COLUMNS = ["language", "repo_count", "avg_language_pct", "star_weighted_pct",
                             "total_stars_in_repos", "avg_stars_per_repo", "top_repos_count",
                             "rank_by_repos"]


def _mean(total, count):
    return F.col(total).cast("double") / F.col(count).cast("double")


def summary_stats(mart: DataFrame) -> DataFrame:
    """One row: distinct repos, distinct owners, total stars, date of the newest snapshot."""
    return mart.agg(
        F.count_distinct("repo_id").alias("total_repos"),
        F.count_distinct("owner_login").alias("unique_owners"),
        F.sum("stars").alias("total_stars"),
        F.to_date(F.max("snapshot_at")).alias("last_updated"),
    )


def top_repos(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k most-starred repos, ties by repo_id; planned as a top-k, not a full sort."""
    return mart.orderBy(F.col("stars").desc(), F.col("repo_id")).limit(k).select(*TOP_REPO_COLUMNS)


def tier_distribution(mart: DataFrame) -> DataFrame:
    """Repos, stars and unrounded mean stars per popularity tier, most stars first."""
    return (mart.groupBy("popularity_tier")
            .agg(F.count(F.lit(1)).alias("repo_count"), F.sum("stars").alias("total_stars"))
            .select("popularity_tier", "repo_count", "total_stars",
                    _mean("total_stars", "repo_count").alias("avg_stars"))
            .orderBy(F.col("total_stars").desc(), F.col("popularity_tier")))


def all_repos(mart: DataFrame) -> DataFrame:
    """Every current repo, most-starred first."""
    return mart.orderBy(F.col("stars").desc(), F.col("repo_id")).select(*ALL_REPO_COLUMNS)


def topic_options(mart: DataFrame) -> DataFrame:
    """Distinct finding topics, ascending, NULL last."""
    return (mart.select(F.col("source_topic").alias("topic")).distinct()
            .orderBy(F.col("topic").asc_nulls_last()))


def repos_for_topic(mart: DataFrame, topic: str = "data-engineering", k: int = 50) -> DataFrame:
    """The k most-starred repos found by `topic`; the topic is bound as a value."""
    return (mart.where(F.col("source_topic") == F.lit(topic))
            .orderBy(F.col("stars").desc(), F.col("repo_id")).limit(k))


def repos_for_topic_sql(mart: DataFrame, topic: str = "data-engineering", k: int = 50) -> DataFrame:
    """repos_for_topic through Spark SQL, with the topic and limit bound as named parameters.

    The chosen topic never becomes part of the SQL text, so a dashboard value
    cannot change the query.
    """
    return mart.sparkSession.sql(
        "SELECT * FROM {mart} WHERE source_topic = :topic ORDER BY stars DESC, repo_id LIMIT :k",
        args={"topic": topic, "k": k}, mart=mart)


def engagement(mart: DataFrame, min_stars_exclusive: int = 500) -> DataFrame:
    """Stars against forks for repos with more than `min_stars_exclusive` stars."""
    return mart.where(F.col("stars") > min_stars_exclusive).select(*ENGAGEMENT_COLUMNS)


def language_overview(language_mart: DataFrame, top: int = 20) -> DataFrame:
    """The `top` languages by repo count, with shares, star weighting and rank."""
    return (language_mart.where(F.col("rank_by_repos") <= top)
            .orderBy(F.col("repo_count").desc(), F.col("language"))
            .select(*LANGUAGE_OVERVIEW_COLUMNS))


def owner_summary(current: DataFrame) -> DataFrame:
    """Per owner: repos, stars and the most-starred repo (ties by repo_id)."""
    best = F.min_by(F.struct("full_name", "owner_type"),
                    F.struct(-F.col("stars"), F.col("repo_id")))
    return (current.where(F.col("owner_login").isNotNull())
            .groupBy("owner_login")
            .agg(F.count(F.lit(1)).alias("repo_count"), F.sum("stars").alias("total_stars"),
                 best.alias("__top"))
            .select("owner_login", F.col("__top.owner_type").alias("owner_type"), "repo_count",
                    "total_stars", F.col("__top.full_name").alias("top_full_name")))


def topic_summary(current: DataFrame) -> DataFrame:
    """Per finding topic (NULL is its own group): repos, stars, mean stars, very-popular repos."""
    return (current.groupBy("source_topic")
            .agg(F.count(F.lit(1)).alias("repo_count"), F.sum("stars").alias("total_stars"),
                 F.count_if(F.col("popularity_tier") == "very-popular").alias("very_popular_count"))
            .select("source_topic", "repo_count", "total_stars",
                    _mean("total_stars", "repo_count").alias("avg_stars"), "very_popular_count"))


def license_breakdown(current: DataFrame) -> DataFrame:
    """Repos, stars and share of all current repos per license (NULL is its own row).

    The total comes from a window over the per-license rows, one row per
    license, after the partial aggregation has already shrunk the data.
    """
    per = current.groupBy("license").agg(F.count(F.lit(1)).alias("repo_count"),
                                         F.sum("stars").alias("total_stars"))
    total = F.sum("repo_count").over(Window.partitionBy())
    return per.select("license", "repo_count", "total_stars",
                      half_up_ratio(F.col("repo_count") * 100, total, 2).alias("share_pct"))


def repos_without_languages(current: DataFrame, current_langs: DataFrame) -> DataFrame:
    """Current repos with no language row at all."""
    return (current.join(current_langs.select("repo_id"), "repo_id", "left_anti")
            .select("repo_id", "full_name", "stars", "snapshot_at"))


def inactive_repos(current: DataFrame, as_of=staging.DEFAULT_AS_OF, stale_days: int = 90) -> DataFrame:
    """Current repos whose last push is older than `stale_days` before as_of."""
    cutoff = timestamp_lit(as_of) - F.expr(f"INTERVAL {int(stale_days)} DAYS")
    return (current.where(F.col("last_pushed_at") < cutoff)
            .select("repo_id", "full_name", "stars", "last_pushed_at",
                    days_between("last_pushed_at", date_lit(as_of)).alias("days_since_push")))


_TRENDING = marts.TRENDING_MART_CTES_SQL
_LANG = marts.LANGUAGE_MART_CTES_SQL

SUMMARY_STATS_SQL = f"""with {_TRENDING}
select count(distinct repo_id) as total_repos, count(distinct owner_login) as unique_owners,
       cast(sum(stars) as bigint) as total_stars, cast(max(snapshot_at) as date) as last_updated
from trending_repos_mart"""

TOP_REPOS_SQL = f"""with {_TRENDING}
select repo_name, owner_login, primary_language, stars, forks, stars_per_day, popularity_tier, html_url
from trending_repos_mart order by stars desc, repo_id limit 10"""

TIER_DISTRIBUTION_SQL = f"""with {_TRENDING}
select popularity_tier, count(*) as repo_count, cast(sum(stars) as bigint) as total_stars,
       cast(sum(stars) as double) / count(*) as avg_stars
from trending_repos_mart group by popularity_tier order by total_stars desc"""

ALL_REPOS_SQL = f"""with {_TRENDING}
select {', '.join(ALL_REPO_COLUMNS)} from trending_repos_mart order by stars desc, repo_id"""

TOPIC_OPTIONS_SQL = f"""with {_TRENDING}
select distinct source_topic as topic from trending_repos_mart order by topic nulls last"""

REPOS_FOR_TOPIC_SQL = f"""with {_TRENDING}
select * from trending_repos_mart where source_topic = 'data-engineering'
order by stars desc, repo_id limit 50"""

ENGAGEMENT_SQL = f"""with {_TRENDING}
select {', '.join(ENGAGEMENT_COLUMNS)} from trending_repos_mart where stars > 500"""

LANGUAGE_OVERVIEW_SQL = f"""with {_LANG}
select {', '.join(LANGUAGE_OVERVIEW_COLUMNS)} from language_trends_mart
where rank_by_repos <= 20 order by repo_count desc, language"""

_CURRENT = f"with current_repos as ({staging.CURRENT_REPOS_SQL})"

OWNER_SUMMARY_SQL = f"""{_CURRENT}
select owner_login, arg_min(owner_type, (-stars, repo_id)) as owner_type, count(*) as repo_count,
       cast(sum(stars) as bigint) as total_stars, arg_min(full_name, (-stars, repo_id)) as top_full_name
from current_repos where owner_login is not null group by owner_login"""

TOPIC_SUMMARY_SQL = f"""{_CURRENT}
select source_topic, count(*) as repo_count, cast(sum(stars) as bigint) as total_stars,
       cast(sum(stars) as double) / count(*) as avg_stars,
       count(*) filter (where popularity_tier = 'very-popular') as very_popular_count
from current_repos group by source_topic"""

LICENSE_BREAKDOWN_SQL = f"""{_CURRENT}
select license, count(*) as repo_count, cast(sum(stars) as bigint) as total_stars,
       {half_up_sql('count(*) * 100', '(select count(*) from current_repos)', 2)} as share_pct
from current_repos group by license"""

REPOS_WITHOUT_LANGUAGES_SQL = f"""with {marts.STAGING_CTES_SQL}
select repo_id, full_name, stars, snapshot_at from current_repos r
where not exists (select 1 from current_languages l where l.repo_id = r.repo_id)"""

INACTIVE_REPOS_SQL = f"""{_CURRENT}
select repo_id, full_name, stars, last_pushed_at,
       cast(date '2024-07-01' - cast(last_pushed_at as date) as bigint) as days_since_push
from current_repos where last_pushed_at < timestamp '2024-07-01 00:00:00' - interval 90 day"""
