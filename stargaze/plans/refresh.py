"""The daily job: landed payloads into the histories, checks, then both marts.

Every step is a Spark job over DataFrames; only the check results (seven
rows) and the load counts come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze.operators.differences import row_changes
from stargaze.plans import extraction, marts, quality, staging
from stargaze.sources.history_store import LoadCounts, SnapshotStore
from stargaze.sources.stored_tables import StoredTables

LOAD_COUNT_SCHEMA = T.StructType([
    T.StructField("repos_loaded", T.LongType(), False),
    T.StructField("languages_loaded", T.LongType(), False),
])

EXPORT_SCHEMA = T.StructType([
    T.StructField("mart", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])

MART_NAMES = ("mart_trending_repos", "mart_language_trends")

# Rows per extract file handed to the reporting layer.
EXPORT_FILE_ROWS = 1_000_000


def extract_and_load(store: SnapshotStore, search: DataFrame, lookups: DataFrame) -> LoadCounts:
    """Land payloads into the store and rebuild the days they touch in both histories."""
    return store.load(search, lookups)


def record_load(store: SnapshotStore, counts: LoadCounts) -> None:
    """Append one row (rows loaded per history table, with the time) to the store's load report."""
    row = [("repo_snapshots", counts.repos_loaded), ("language_snapshots", counts.languages_loaded)]
    report = store.spark.createDataFrame(row, "table_name string, rows_loaded bigint")
    report.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(f"{store.root}/load_report")


def load_counts_frame(spark: SparkSession, counts: LoadCounts) -> DataFrame:
    return spark.createDataFrame([(counts.repos_loaded, counts.languages_loaded)], LOAD_COUNT_SCHEMA)


def stage_marts(repo_history: DataFrame, language_history: DataFrame, tables: StoredTables,
                as_of=staging.DEFAULT_AS_OF, names=MART_NAMES) -> dict[str, DataFrame]:
    """Build the named marts in full beside the current ones and return them read back.

    When both marts are built, the two staging models (one row per repo, and
    per repo and language) are persisted for the two writes and released
    after, so each history is reduced once. Nothing is held on the driver.
    """
    current = staging.current_repos(repo_history, as_of)
    langs = staging.current_languages(language_history)
    shared = len(names) > 1
    if shared:
        current, langs = current.persist(), langs.persist()
    builders = {"mart_trending_repos": marts.trending_repos_mart,
                "mart_language_trends": marts.language_trends_mart}
    try:
        return {name: tables.stage(name, builders[name](current, langs)) for name in names}
    finally:
        if shared:
            current.unpersist()
            langs.unpersist()


def build_marts(repo_history: DataFrame, language_history: DataFrame, marts_root: str,
                as_of=staging.DEFAULT_AS_OF, names=MART_NAMES, made_from: str | None = None) -> dict[str, DataFrame]:
    """Replace the named marts stored under `marts_root`, all at once, and return them."""
    tables = StoredTables(repo_history.sparkSession, marts_root)
    built = stage_marts(repo_history, language_history, tables, as_of, names)
    tables.publish(made_from)
    return built


def daily_refresh(store: SnapshotStore, search: DataFrame, lookups: DataFrame, marts_root: str,
                  as_of=staging.DEFAULT_AS_OF) -> tuple[DataFrame, LoadCounts]:
    """Load, check, rebuild the marts; return the trending mart and the load counts.

    A failed source check raises before any mart is written, so the marts
    stay as the previous run left them.
    """
    counts = extract_and_load(store, search, lookups)
    record_load(store, counts)
    repos, langs = store.repo_history(), store.language_history()
    quality.assert_checks_pass(quality.raw_not_null_checks(repos, langs))
    built = build_marts(repos, langs, marts_root, as_of)
    return built["mart_trending_repos"], counts


def mart_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The repos whose trending rows differ between two versions of the mart, with stars and tier of both."""
    return row_changes(before, after, "repo_id").select(
        "repo_id", "change", F.coalesce("after.full_name", "before.full_name").alias("full_name"),
        F.col("before.stars").alias("old_stars"), F.col("after.stars").alias("new_stars"),
        F.col("before.popularity_tier").alias("old_tier"), F.col("after.popularity_tier").alias("new_tier"))


def export_marts(marts_by_name: dict[str, DataFrame], export_root: str,
                 max_rows_per_file: int = EXPORT_FILE_ROWS) -> DataFrame:
    """Write each mart unfiltered as extract files and report the rows written."""
    spark = next(iter(marts_by_name.values())).sparkSession
    written = []
    for name in MART_NAMES:
        path = f"{export_root}/{name}"
        mart = marts_by_name[name]
        mart.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
        # Counted from the written files' footers.
        written.append((name, spark.read.schema(mart.schema).parquet(path).count()))
    return spark.createDataFrame(written, EXPORT_SCHEMA)


# Equivalent SQL, run by the tests against the same tables ------------------------

LOADED_HISTORIES_CTES_SQL = f"""{extraction.EXTRACT_LANGUAGES_CTE_SQL},
repo_newest as (
  select cast(snapshot_at as date) as day, max(snapshot_at) as newest
  from judged where run_id in (select run_id from accepted) group by 1
),
repo_batch as (
  select * exclude (run_id) from extracted where snapshot_at in (select newest from repo_newest)
),
loaded_repo_snapshots as (
  select * from repo_snapshots where cast(snapshot_at as date) not in (select day from repo_newest)
  union all select * from repo_batch
),
language_newest as (
  select cast(snapshot_at as date) as day, max(snapshot_at) as newest from language_extract group by 1
),
language_batch as (
  select * exclude (run_id) from language_extract where snapshot_at in (select newest from language_newest)
),
loaded_language_snapshots as (
  select * from language_snapshots where cast(snapshot_at as date) not in (select day from language_newest)
  union all select * from language_batch
)
"""

LOAD_REPO_SNAPSHOTS_SQL = f"with {LOADED_HISTORIES_CTES_SQL} select * from loaded_repo_snapshots"

LOAD_LANGUAGE_SNAPSHOTS_SQL = f"with {LOADED_HISTORIES_CTES_SQL} select * from loaded_language_snapshots"

EXTRACT_AND_LOAD_SQL = f"""with {LOADED_HISTORIES_CTES_SQL}
select (select count(*) from repo_batch) as repos_loaded,
       (select count(*) from language_batch) as languages_loaded"""

DAILY_REFRESH_SQL = (
    f"with {LOADED_HISTORIES_CTES_SQL},\n"
    + marts.TRENDING_MART_CTES_SQL.replace("from repo_snapshots", "from loaded_repo_snapshots")
    .replace("from language_snapshots", "from loaded_language_snapshots")
    + "\nselect * from trending_repos_mart"
)

EXPORT_MARTS_SQL = f"""with {marts.STAGING_CTES_SQL},
{marts.TRENDING_MART_BODY_SQL},
{marts.LANGUAGE_MART_BODY_SQL}
select 'mart_trending_repos' as mart, (select count(*) from trending_repos_mart) as rows
union all
select 'mart_language_trends', (select count(*) from language_trends_mart)"""

MART_CHANGE_FEED_SQL = f"""
with before as ({marts.TRENDING_REPOS_MART_SQL}), after as ({DAILY_REFRESH_SQL}),
-- What is in one of them only, row by row, with null equal to null.
gone as (select * from before except select * from after), came as (select * from after except select * from before)
select repo_id, case when g.repo_id is null then 'added' when c.repo_id is null then 'removed' else 'changed' end as change,
       case when c.repo_id is null then g.full_name else c.full_name end as full_name,
       g.stars as old_stars, c.stars as new_stars, g.popularity_tier as old_tier, c.popularity_tier as new_tier
from gone g full join came c using (repo_id)
"""
