"""Staging models: the current state of every repository and language share.

"Current" is per key, not per day: a repository that left the search results
keeps its last row, and a language that vanished from a repository keeps its
last share (so a repository's shares may total over 100).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.repos import as_date, as_timestamp, popularity_tier, repo_age_days
from stargaze.operators.latest import latest_per_key

DEFAULT_AS_OF = "2024-07-01"

CURRENT_REPO_COLUMNS = [
    "repo_id", "repo_name", "full_name", "owner_login", "owner_type", "description",
    "primary_language", "stars", "forks", "open_issues", "watchers", "is_fork",
    "is_archived", "created_at", "last_pushed_at", "topics", "license", "html_url",
    "source_topic", "snapshot_at", "repo_age_days", "popularity_tier",
]


def latest_repo_snapshot(history: DataFrame) -> DataFrame:
    """Newest stored row of every repo, archived or not, columns unchanged."""
    return latest_per_key(history, ["repo_id"])


def current_repos(history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest row per repo, archived (or unknown-flag) repos removed.

    The archived filter runs after the reduction, so an older unarchived row
    never stands in for an archived repo.
    """
    latest = latest_repo_snapshot(history).where(F.col("is_archived") == F.lit(False))
    return latest.select(
        "repo_id",
        F.col("name").alias("repo_name"),
        "full_name", "owner_login", "owner_type", "description", "primary_language",
        "stars", "forks", "open_issues", "watchers", "is_fork", "is_archived", "created_at",
        F.col("pushed_at").alias("last_pushed_at"),
        "topics", "license", "html_url", "source_topic", "snapshot_at",
        repo_age_days("created_at", as_of).alias("repo_age_days"),
        popularity_tier("stars").alias("popularity_tier"),
    )


def repos_on_day(history: DataFrame, day="2024-06-30") -> DataFrame:
    """All stored repo rows whose snapshot_at falls on `day`, repeats kept as stored.

    The day is a half-open range on snapshot_at, so the predicate is pushed
    down to the Parquet scan (and prunes day partitions of a stored history).
    """
    start = as_timestamp(as_date(day))
    end = start + dt.timedelta(days=1)
    rows = history
    if "snapshot_date" in history.columns:
        # A stored history partitioned by day: prune to the one partition.
        rows = rows.where(F.col("snapshot_date") == F.lit(as_date(day))).drop("snapshot_date")
    return rows.where((F.col("snapshot_at") >= F.lit(start).cast("timestamp_ntz"))
                      & (F.col("snapshot_at") < F.lit(end).cast("timestamp_ntz")))


def register_views(history: DataFrame, language_history: DataFrame, as_of=DEFAULT_AS_OF,
                   prefix: str = "") -> None:
    """Name the staging models as temporary views (stg_repos, stg_languages) for SQL users."""
    current_repos(history, as_of).createOrReplaceTempView(f"{prefix}stg_repos")
    current_languages(language_history).createOrReplaceTempView(f"{prefix}stg_languages")


def current_languages(history: DataFrame) -> DataFrame:
    """Last known share of every (repo, language) over the whole language history."""
    latest = latest_per_key(history, ["repo_id", "language"])
    return latest.select(
        "repo_id", "full_name", "language", "bytes",
        F.col("pct").alias("language_pct"), "snapshot_at",
    )


LATEST_REPO_SNAPSHOT_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by repo_id order by snapshot_at desc) as rn
  from repo_snapshots
) where rn = 1
"""

CURRENT_REPOS_SQL = """
with latest as (
  select *, row_number() over (partition by repo_id order by snapshot_at desc) as rn
  from repo_snapshots
)
select repo_id, name as repo_name, full_name, owner_login, owner_type, description,
       primary_language, stars, forks, open_issues, watchers, is_fork, is_archived,
       created_at, pushed_at as last_pushed_at, topics, license, html_url, source_topic,
       snapshot_at,
       cast(date '2024-07-01' - cast(created_at as date) as bigint) as repo_age_days,
       case when stars >= 10000 then 'very-popular' when stars >= 1000 then 'popular'
            when stars >= 100 then 'growing' else 'niche' end as popularity_tier
from latest where rn = 1 and is_archived = false
"""

CURRENT_LANGUAGES_SQL = """
select repo_id, full_name, language, bytes, pct as language_pct, snapshot_at from (
  select *, row_number() over (partition by repo_id, language order by snapshot_at desc) as rn
  from language_snapshots
) where rn = 1
"""

REPOS_ON_DAY_SQL = """
select * from repo_snapshots
where snapshot_at >= timestamp '2024-06-30 00:00:00' and snapshot_at < timestamp '2024-07-01 00:00:00'
"""
