"""Keep both marts up to date by change, without rebuilding them from the histories.

Beside the marts, the newest row of every repo and of every repo's languages is
stored, and each language's sums. When days of the histories were replaced, only
repos with rows on these days, old or new, are looked at again:

* a newest row on a day that was not replaced stays valid, and competes with
  the repo's new rows;
* a newest row on a replaced day is taken back. Unless a new row is as recent,
  the other days are searched for the row that is now the repo's newest, the
  latest days first, so that few days are read for most repos;
* the trending rows of these repos are made anew, all others are copied;
* a language's sums lose what these repos gave before and gain what they give
  now; the language mart follows from the sums, one row per language.

The tables remember the versions of the histories that they stand for, and
change together. So upkeep also carries on after a stop, from whatever versions
the tables have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.operators.differences import row_changes
from stargaze.operators.latest import latest_per_key
from stargaze.plans import marts, quality, staging
from stargaze.plans.catch_up import files_by_day
from stargaze.plans.refresh import MART_NAMES
from stargaze.sources.history_store import SnapshotStore, _History
from stargaze.sources.stored_tables import StoredTables

TRENDING, LANGUAGES = MART_NAMES
LOG = ("landing_day date, repos_added bigint, repos_removed bigint, repos_changed bigint, languages_changed bigint, "
       "mart_repos bigint, mart_languages bigint")


def _versions(store: SnapshotStore) -> str:
    return f"{store.repos.versions.newest()} {store.languages.versions.newest()}"


def build(store: SnapshotStore, tables: StoredTables, as_of=staging.DEFAULT_AS_OF) -> None:
    """Build all kept tables in full from the histories."""
    repos = tables.stage("latest_repos", staging.latest_repo_snapshot(store.repo_history()))
    languages = tables.stage("latest_languages", latest_per_key(store.language_history(), ["repo_id", "language"]))
    current, shares = staging.current_repos(repos, as_of), staging.current_languages(languages)
    tables.stage(TRENDING, marts.trending_repos_mart(current, shares))
    tables.stage(LANGUAGES, marts.language_trends(tables.stage("language_totals", marts.language_totals(current, shares))))
    tables.stage("upkeep_log", store.spark.createDataFrame([], LOG))
    tables.publish(_versions(store))


# How many days are searched first for newest rows; each further search takes sixteen times as many.
_FIRST_SEARCHED = 12


def _search_back(lost: DataFrame, keys: list[str], history: _History, folders: dict) -> list[DataFrame]:
    """The newest rows of `lost` keys on the given days, in parts.

    The keys still searched for are held, so Spark knows their size: while they
    are few, they go to the history's rows and not the other way round.
    """
    found, held = [], [lost.persist()]
    days = sorted((day for day in folders if day), reverse=True) + [day for day in folders if not day]
    start, count = 0, _FIRST_SEARCHED
    try:
        while start < len(days) and held[-1].count():
            rows = history.rows_in([folders[day] for day in days[start:start + count]])
            found.append(latest_per_key(rows.join(held[-1], keys, "left_semi"), keys).checkpoint())
            held.append(held[-1].join(found[-1].select(*keys), keys, "left_anti").persist())
            start, count = start + count, count * 16
    finally:
        for rows in held:
            rows.unpersist()
    return found


def _newest_rows(kept: DataFrame, keys: list[str], history: _History, version: int) -> tuple[DataFrame, DataFrame]:
    """The newest rows of all repos with rows on days replaced since `version`, and the ids of these repos.

    `kept` has every newest row as of `version`.
    """
    before, now = history.folders(version), history.folders()
    replaced = [day for day in before.keys() | now.keys() if before.get(day) != now.get(day)]
    old, new = (history.rows_in([folders[day] for day in replaced if day in folders]) for folders in (before, now))
    repos = old.select("repo_id").union(new.select("repo_id")).distinct()
    given = latest_per_key(new, keys)
    mine = kept.join(repos, "repo_id", "left_semi")
    valid = mine.where(~F.to_date("snapshot_at").isin(replaced)) if replaced else mine
    newest = given.select(*keys, F.to_date("snapshot_at").alias("given"))
    lost = (mine.where(F.to_date("snapshot_at").isin(replaced)).select(*keys, F.to_date("snapshot_at").alias("taken"))
            .join(newest, keys, "left").where(F.col("given").isNull() | (F.col("given") < F.col("taken"))).select(*keys)
            if replaced else mine.limit(0).select(*keys))
    others = {day: folder for day, folder in now.items() if day not in replaced}
    rows = reduce(DataFrame.unionByName, _search_back(lost, keys, history, others), valid.unionByName(given))
    return latest_per_key(rows, keys), repos


def bring_up_to_date(store: SnapshotStore, tables: StoredTables, as_of=staging.DEFAULT_AS_OF, landing_day=None) -> None:
    """Make the kept tables equal to a full rebuild on the histories as they are now, and note what changed."""
    repo_version, language_version = map(int, tables.made_from(TRENDING).split())
    names = ("latest_repos", "latest_languages", "language_totals", TRENDING, LANGUAGES, "upkeep_log")
    old_repos, old_languages, totals, trending, by_language, log = tables.read_all(names)
    new_repos, of_repos = _newest_rows(old_repos, ["repo_id"], store.repos, repo_version)
    new_languages, of_languages = _newest_rows(old_languages, ["repo_id", "language"], store.languages, language_version)
    touched = of_repos.union(of_languages).distinct().persist()
    try:
        def merged(name, old, new, seen):
            return tables.stage(name, old.join(seen, "repo_id", "left_anti").unionByName(new))

        repos = merged("latest_repos", old_repos, new_repos, of_repos)
        languages = merged("latest_languages", old_languages, new_languages, of_languages)

        def state(repo_rows, language_rows):
            mine = [rows.join(touched, "repo_id", "left_semi") for rows in (repo_rows, language_rows)]
            return staging.current_repos(mine[0], as_of), staging.current_languages(mine[1])

        now = state(repos, languages)
        new_trending = merged(TRENDING, trending, marts.trending_repos_mart(*now), touched)
        new_totals = tables.stage("language_totals", marts.changed_totals(
            totals, marts.language_totals(*state(old_repos, old_languages)), marts.language_totals(*now)))
        new_by_language = tables.stage(LANGUAGES, marts.language_trends(new_totals))
        changes = [F.count_if(F.col("change") == change).alias(f"repos_{change}") for change in ("added", "removed", "changed")]
        noted = (row_changes(trending.join(touched, "repo_id", "left_semi"), new_trending.join(touched, "repo_id", "left_semi"),
                             "repo_id").agg(*changes)
                 .join(row_changes(by_language, new_by_language, "language").agg(F.count(F.lit(1)).alias("languages_changed")))
                 .join(new_trending.agg(F.count(F.lit(1)).alias("mart_repos")))
                 .join(new_by_language.agg(F.count(F.lit(1)).alias("mart_languages")))
                 .withColumn("landing_day", F.lit(landing_day).cast("date")))
        tables.stage("upkeep_log", log.unionByName(noted).coalesce(1))
        tables.publish(_versions(store))
    finally:
        touched.unpersist()


def maintain_marts(store: SnapshotStore, search: DataFrame, lookups: DataFrame, marts_root: str,
                   as_of=staging.DEFAULT_AS_OF) -> DataFrame:
    """Load each landing day not finished yet and bring the marts up to date after it; return what each load changed.

    A day is finished when the marts that follow it are published, its line of
    the log among them. After a stop, the next call takes up the first day that
    is not. A failed check raises before the marts change.
    """
    tables = StoredTables(store.spark, marts_root)
    if "upkeep_log" not in tables.folders():
        build(store, tables, as_of)
    done = {r.landing_day for r in tables.read("upkeep_log").select("landing_day").collect()}
    for day in sorted(files_by_day(search, lookups).keys() - done):
        landed = F.to_date("landed_at") == F.lit(day)
        store.load(search.where(landed), lookups.where(landed), load_id=f"landed-{day}")
        quality.assert_checks_pass(quality.raw_not_null_checks(store.repo_history(), store.language_history()))
        bring_up_to_date(store, tables, as_of, day)
    return tables.read("upkeep_log")
