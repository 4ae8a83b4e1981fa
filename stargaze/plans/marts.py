"""The two marts: trending repositories and language trends.

Both follow from the staging models alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.rounding import half_up_ratio, hundredths
from stargaze.functions.sql import half_up_sql, hundredths_sql
from stargaze.plans import staging

TRENDING_COLUMNS = [
    "repo_id", "repo_name", "full_name", "owner_login", "owner_type", "description",
    "primary_language", "stars", "forks", "open_issues", "watchers", "topics", "license",
    "html_url", "source_topic", "created_at", "last_pushed_at", "snapshot_at",
    "repo_age_days", "popularity_tier", "language_count", "languages_used",
    "fork_to_star_ratio", "stars_per_day",
]

LANGUAGE_TREND_COLUMNS = [
    "language", "repo_count", "avg_language_pct", "total_bytes", "star_weighted_pct",
    "total_stars_in_repos", "avg_stars_per_repo", "top_repos_count", "rank_by_repos",
    "rank_by_avg_pct",
]

MIN_REPOS_PER_LANGUAGE = 3


def repo_language_diversity(current_langs: DataFrame) -> DataFrame:
    """Per repo: number of languages and all of them joined by ', ', largest share first.

    Ties in share are broken by language name. After the staging reduction a
    language is unique per repo, so a plain count is the distinct count.
    """
    return current_langs.groupBy("repo_id").agg(
        F.count("language").alias("language_count"),
        F.expr("listagg(language, ', ') within group (order by language_pct desc, language)")
        .alias("languages_used"),
    )


def trending_repos_mart(current: DataFrame, current_langs: DataFrame) -> DataFrame:
    """Current repos with language diversity, fork-to-star ratio and stars per day.

    Repos without languages stay, with language_count 0 and no language list.
    Both sides are already clustered by repo_id, so the join reuses that
    partitioning instead of shuffling again.
    """
    diversity = repo_language_diversity(current_langs)
    joined = current.join(diversity, "repo_id", "left")
    return joined.select(
        *TRENDING_COLUMNS[:20],
        F.coalesce(F.col("language_count"), F.lit(0)).cast("long").alias("language_count"),
        "languages_used",
        half_up_ratio("forks", "stars", 4).alias("fork_to_star_ratio"),
        half_up_ratio("stars", "repo_age_days", 2).alias("stars_per_day"),
    )


def language_totals(current: DataFrame, current_langs: DataFrame) -> DataFrame:
    """Per language of current repos: the whole numbers that the language mart is worked out from."""
    repos = current.select("repo_id", "stars", "popularity_tier")
    pct_h = hundredths("language_pct")
    return current_langs.join(repos, "repo_id", "inner").groupBy("language").agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.sum(pct_h).alias("pct_h"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(pct_h.cast("decimal(19,0)") * F.col("stars").cast("decimal(19,0)")).cast("decimal(38,0)").alias("weighted"),
        F.sum("stars").alias("total_stars_in_repos"),
        F.count_if(F.col("popularity_tier") == "very-popular").alias("top_repos_count"),
    )


def changed_totals(totals: DataFrame, taken: DataFrame, given: DataFrame) -> DataFrame:
    """Language totals after some repos' old numbers are taken back and their new ones given."""
    sums = totals.columns[1:]
    minus = taken.select("language", *[(-F.col(name)).alias(name) for name in sums])
    summed = totals.unionByName(minus).unionByName(given).groupBy("language").agg(
        *[F.sum(name).cast(totals.schema[name].dataType).alias(name) for name in sums])
    return summed.where(F.col("repo_count") > 0)


def language_trends(totals: DataFrame, min_repos: int = MIN_REPOS_PER_LANGUAGE) -> DataFrame:
    """The language mart from its totals, for languages used by at least `min_repos` repos.

    Averages and the star-weighted share are computed from whole hundredths
    and whole stars, so they are exact before the half-up rounding. The two
    rankings run over one row per language, a small global window.
    """
    shaped = totals.where(F.col("repo_count") >= min_repos).select(
        "language", "repo_count",
        half_up_ratio("pct_h", F.col("repo_count") * 100, 2).alias("avg_language_pct"),
        "total_bytes",
        half_up_ratio("weighted", F.col("total_stars_in_repos") * 100, 2).alias("star_weighted_pct"),
        "total_stars_in_repos",
        half_up_ratio("total_stars_in_repos", "repo_count", 0).alias("avg_stars_per_repo"),
        "top_repos_count",
    )
    by_repos = Window.orderBy(F.col("repo_count").desc(), F.col("language"))
    by_pct = Window.orderBy(F.col("avg_language_pct").desc(), F.col("language"))
    return shaped.select(
        "*",
        F.row_number().over(by_repos).cast("long").alias("rank_by_repos"),
        F.row_number().over(by_pct).cast("long").alias("rank_by_avg_pct"),
    ).select(*LANGUAGE_TREND_COLUMNS)


def language_trends_mart(current: DataFrame, current_langs: DataFrame,
                         min_repos: int = MIN_REPOS_PER_LANGUAGE) -> DataFrame:
    """Language popularity over current repos, for languages used by at least `min_repos`."""
    return language_trends(language_totals(current, current_langs), min_repos)


STAGING_CTES_SQL = (
    f"current_repos as ({staging.CURRENT_REPOS_SQL}),\n"
    f"current_languages as ({staging.CURRENT_LANGUAGES_SQL})"
)

REPO_LANGUAGE_DIVERSITY_SQL = f"""
with current_languages as ({staging.CURRENT_LANGUAGES_SQL})
select repo_id, count(distinct language) as language_count,
       string_agg(language, ', ' order by language_pct desc, language) as languages_used
from current_languages group by repo_id
"""

TRENDING_MART_BODY_SQL = f"""
diversity as (
  select repo_id, count(distinct language) as language_count,
         string_agg(language, ', ' order by language_pct desc, language) as languages_used
  from current_languages group by repo_id
),
trending_repos_mart as (
  select r.repo_id, r.repo_name, r.full_name, r.owner_login, r.owner_type, r.description,
         r.primary_language, r.stars, r.forks, r.open_issues, r.watchers, r.topics, r.license,
         r.html_url, r.source_topic, r.created_at, r.last_pushed_at, r.snapshot_at,
         r.repo_age_days, r.popularity_tier,
         cast(coalesce(d.language_count, 0) as bigint) as language_count, d.languages_used,
         {half_up_sql('r.forks', 'r.stars', 4)} as fork_to_star_ratio,
         {half_up_sql('r.stars', 'r.repo_age_days', 2)} as stars_per_day
  from current_repos r left join diversity d on r.repo_id = d.repo_id
)
"""

TRENDING_MART_CTES_SQL = f"{STAGING_CTES_SQL},\n{TRENDING_MART_BODY_SQL}"

TRENDING_REPOS_MART_SQL = f"with {TRENDING_MART_CTES_SQL} select * from trending_repos_mart"

LANGUAGE_MART_BODY_SQL = f"""
joined as (
  select l.language, l.language_pct, l.bytes, r.stars, r.popularity_tier
  from current_languages l join current_repos r on l.repo_id = r.repo_id
),
agg as (
  select language, count(*) as repo_count,
         sum({hundredths_sql('language_pct')}) as pct_h,
         cast(sum(bytes) as bigint) as total_bytes,
         sum(cast({hundredths_sql('language_pct')} as hugeint) * stars) as weighted,
         cast(sum(stars) as bigint) as total_stars_in_repos,
         cast(count(*) filter (where popularity_tier = 'very-popular') as bigint) as top_repos_count
  from joined group by language having count(*) >= 3
),
shaped as (
  select language, repo_count,
         {half_up_sql('pct_h', 'repo_count * 100', 2)} as avg_language_pct,
         total_bytes,
         {half_up_sql('weighted', 'total_stars_in_repos * 100', 2)} as star_weighted_pct,
         total_stars_in_repos,
         {half_up_sql('total_stars_in_repos', 'repo_count', 0)} as avg_stars_per_repo,
         top_repos_count
  from agg
),
language_trends_mart as (
  select *,
         row_number() over (order by repo_count desc, language) as rank_by_repos,
         row_number() over (order by avg_language_pct desc, language) as rank_by_avg_pct
  from shaped
)
"""

LANGUAGE_MART_CTES_SQL = f"{STAGING_CTES_SQL},\n{LANGUAGE_MART_BODY_SQL}"

LANGUAGE_TRENDS_MART_SQL = f"with {LANGUAGE_MART_CTES_SQL} select * from language_trends_mart"


def language_share_by_topic(current: DataFrame, current_langs: DataFrame) -> DataFrame:
    """Per finding topic and language: repos using it, bytes and star-weighted share.

    The language mart split by the topic that found the repos; shares are
    exact sums of whole hundredths before the half-up rounding.
    """
    repos = current.select("repo_id", "stars", "source_topic")
    joined = current_langs.join(repos, "repo_id", "inner")
    pct_h = hundredths("language_pct")
    agg = joined.groupBy("source_topic", "language").agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(pct_h.cast("decimal(38,0)") * F.col("stars")).alias("__weighted"),
        F.sum("stars").alias("__stars"))
    return agg.select("source_topic", "language", "repo_count", "total_bytes",
                      half_up_ratio("__weighted", F.col("__stars") * 100, 2).alias("star_weighted_pct"))


LANGUAGE_SHARE_BY_TOPIC_SQL = f"""with {STAGING_CTES_SQL}
select r.source_topic, l.language, count(*) as repo_count, cast(sum(l.bytes) as bigint) as total_bytes,
       {half_up_sql('sum(cast(' + hundredths_sql('l.language_pct') + ' as hugeint) * r.stars)', 'sum(r.stars) * 100', 2)} as star_weighted_pct
from current_languages l join current_repos r on l.repo_id = r.repo_id
group by r.source_topic, l.language"""
