"""Work off a backlog of landed files, one landing day after the other, on one lasting warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze.plans import quality, refresh, staging
from stargaze.sources.history_store import SnapshotStore
from stargaze.sources.versions import Versions

LOADED_DAYS = [T.StructField("landing_day", T.DateType()), T.StructField("files", T.LongType()),
               T.StructField("repo_version", T.LongType()), T.StructField("language_version", T.LongType())]
COLUMNS = ["landing_day", "files", "repo_rows", "language_rows", "tracked_repos"]


def files_by_day(search: DataFrame, lookups: DataFrame) -> dict:
    """How many files landed on each day; as many entries as the calendar has days."""
    landed = search.select("landed_at").unionAll(lookups.select("landed_at"))
    counted = landed.groupBy(F.to_date("landed_at").alias("day")).agg(F.count(F.lit(1)).alias("files"))
    return {r.day: r.files for r in counted.collect()}


def load_landed_days(store: SnapshotStore, search: DataFrame, lookups: DataFrame) -> Versions:
    """Load every landing day that the store has not loaded yet, in order; return the list of loaded days.

    The list names the versions of both histories after each load. A day joins
    it once its load is complete. After a stop, the next call begins with the
    first day that is missing; what its broken load left behind is written anew.
    """
    loaded = Versions(store.spark, f"{store.root}/landing_days", LOADED_DAYS)
    done = {r.landing_day for r in loaded.entries().select("landing_day").collect()}
    for day, files in sorted(files_by_day(search, lookups).items()):
        if day not in done:
            landed = F.to_date("landed_at") == F.lit(day)
            store.load(search.where(landed), lookups.where(landed), load_id=f"landed-{day}")
            loaded.add([(day, files, store.repos.versions.newest(), store.languages.versions.newest())])
    return loaded


def load_log(store: SnapshotStore, loaded: Versions) -> DataFrame:
    """Per loaded day: its files, and the size of both histories after it.

    Earlier states of the histories are still stored, so all sizes come from one
    pass over the repo ids at the end, not from one pass after each load.
    """
    log = sorted(loaded.entries().collect(), key=lambda r: r.version)
    numbered = store.spark.createDataFrame([(at, r.landing_day, r.files) for at, r in enumerate(log)],
                                           "at int, landing_day date, files bigint")
    repos = store.repos.sizes([r.repo_version for r in log], "repo_id").withColumnsRenamed(
        {"rows": "repo_rows", "distinct_values": "tracked_repos"})
    languages = store.languages.sizes([r.language_version for r in log], "repo_id").select(
        "at", F.col("rows").alias("language_rows"))
    return (numbered.join(repos, "at", "left").join(languages, "at", "left")
            .na.fill(0, ["repo_rows", "language_rows", "tracked_repos"]).select(*COLUMNS))


def catch_up_refresh(store: SnapshotStore, search: DataFrame, lookups: DataFrame, marts_root: str,
                     as_of=staging.DEFAULT_AS_OF) -> DataFrame:
    """Load all landing days, check the histories, rebuild both marts; return the log of the loads.

    A failed check raises before any mart changes.
    """
    loaded = load_landed_days(store, search, lookups)
    repos, languages = store.repo_history(), store.language_history()
    quality.assert_checks_pass(quality.raw_not_null_checks(repos, languages))
    refresh.build_marts(repos, languages, marts_root, as_of)
    return load_log(store, loaded)
