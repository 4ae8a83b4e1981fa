"""Data-quality checks and repairs over the stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.repos import utc_day
from stargaze.functions.rounding import from_hundredths, half_up_ratio, hundredths
from stargaze.functions.sql import half_up_sql, hundredths_sql

# Columns that must never be NULL, per history table.
NOT_NULL_CHECKS = [
    ("repo_snapshots", ["repo_id", "full_name", "stars", "snapshot_at"]),
    ("language_snapshots", ["repo_id", "language", "pct"]),
]


class SourceCheckFailed(RuntimeError):
    """A source check found NULLs in a checked column."""


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "failures")
    return long.select(F.lit(table).alias("table_name"), "column_name",
                       F.col("failures").cast("long").alias("failures"))


def raw_not_null_checks(repo_history: DataFrame, language_history: DataFrame) -> DataFrame:
    """Seven rows: NULL count of each checked column over the whole history.

    Each table is scanned once; the counts are a single-row aggregate turned
    into one row per column.
    """
    (repo_table, repo_cols), (lang_table, lang_cols) = NOT_NULL_CHECKS
    both = _null_counts(repo_history, repo_table, repo_cols).unionByName(
        _null_counts(language_history, lang_table, lang_cols))
    return both.withColumn("passed", F.col("failures") == 0)


def assert_checks_pass(checks: DataFrame) -> None:
    """Raise SourceCheckFailed when any check has failures (reads the seven rows)."""
    failed = [r for r in checks.collect() if not r.passed]
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name}={r.failures}" for r in failed)
        raise SourceCheckFailed(f"not-null checks failed: {detail}")


def repeated_rows_by_day(repo_history: DataFrame, language_history: DataFrame) -> DataFrame:
    """Stored rows, distinct rows and extra copies per table and UTC day."""
    def per_day(df, table):
        distinct = (df.distinct().groupBy(utc_day().alias("day"))
                    .agg(F.count(F.lit(1)).alias("distinct_rows")))
        stored = df.groupBy(utc_day().alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        return (stored.join(distinct, "day", "inner")
                .select(F.lit(table).alias("table_name"), "day", "rows", "distinct_rows",
                        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies")))
    return per_day(repo_history, "repo_snapshots").unionByName(
        per_day(language_history, "language_snapshots"))


def daily_snapshot_counts(repo_history: DataFrame, language_history: DataFrame) -> DataFrame:
    """Per UTC day: batches, repo rows, distinct repos, repeated rows and language rows.

    Each distinct count is its own projection, deduplicated with map-side
    partial aggregation and then counted per day, instead of one aggregate
    with several distinct counts (which would multiply every row).
    """
    with_day = repo_history.withColumn("day", utc_day())

    def per_day(df, name):
        return df.groupBy("day").agg(F.count(F.lit(1)).alias(name))

    stored = per_day(with_day, "__stored")
    distinct_rows = per_day(with_day.distinct(), "__distinct")
    batches = per_day(with_day.select("day", "snapshot_at").distinct(), "batches")
    pairs = per_day(with_day.select("day", "repo_id", "snapshot_at").distinct(), "repo_rows")
    repos = per_day(with_day.select("day", "repo_id").distinct(), "distinct_repos")
    langs = per_day(language_history.distinct().withColumn("day", utc_day()), "language_rows")
    repo_side = stored.join(distinct_rows, "day").join(batches, "day").join(pairs, "day").join(repos, "day")
    zero = F.lit(0).cast("long")
    return (repo_side.join(langs, "day", "full")
            .select("day",
                    F.coalesce("batches", zero).alias("batches"),
                    F.coalesce("repo_rows", zero).alias("repo_rows"),
                    F.coalesce("distinct_repos", zero).alias("distinct_repos"),
                    F.coalesce(F.col("__stored") - F.col("__distinct"), zero).alias("repeated_rows"),
                    F.coalesce("language_rows", zero).alias("language_rows")))


LANGUAGE_SHARE_COLUMNS = ["repo_id", "snapshot_at", "language", "bytes", "batch_bytes", "pct"]


def language_share(language_history: DataFrame) -> DataFrame:
    """Every distinct stored language row with its share recomputed from bytes."""
    return recomputed_shares(language_history).select(*LANGUAGE_SHARE_COLUMNS)


def recomputed_shares(language_history: DataFrame) -> DataFrame:
    """Distinct language rows with the recomputed share and the stored one (`stored_pct`).

    The batch total is a window sum per (repo_id, snapshot_at): one repo's
    languages of one batch, a small group even for the most-polled repo.
    """
    rows = language_history.distinct()
    batch = Window.partitionBy("repo_id", "snapshot_at")
    with_total = rows.withColumn("batch_bytes", F.sum("bytes").over(batch))
    pct = F.when(F.col("bytes").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(half_up_ratio(F.col("bytes") * 100, "batch_bytes", 2), F.lit(0.0)))
    return with_total.select("repo_id", "snapshot_at", "language", "bytes", "batch_bytes",
                             pct.alias("pct"), F.col("pct").alias("stored_pct"))


def language_share_consistency(language_history: DataFrame) -> DataFrame:
    """Per language batch: rows, bytes, sum of stored shares and the largest share error."""
    shares = recomputed_shares(language_history)
    err_h = F.abs(hundredths("stored_pct") - hundredths("pct"))
    return shares.groupBy("repo_id", "snapshot_at").agg(
        F.count(F.lit(1)).alias("language_count"),
        F.sum("bytes").alias("batch_bytes"),
        from_hundredths(F.sum(hundredths("stored_pct"))).alias("pct_total"),
        from_hundredths(F.max(err_h)).alias("max_pct_error"),
    )


def dedupe(history: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once.

    Partial aggregation drops local copies before the shuffle.
    """
    return history.distinct()


NOT_NULL_CHECKS_SQL = """
select 'repo_snapshots' as table_name, c as column_name, cast(n as bigint) as failures, n = 0 as passed
from (
  select 'repo_id' as c, count(*) filter (where repo_id is null) as n from repo_snapshots union all
  select 'full_name', count(*) filter (where full_name is null) from repo_snapshots union all
  select 'stars', count(*) filter (where stars is null) from repo_snapshots union all
  select 'snapshot_at', count(*) filter (where snapshot_at is null) from repo_snapshots
)
union all
select 'language_snapshots', c, cast(n as bigint), n = 0
from (
  select 'repo_id' as c, count(*) filter (where repo_id is null) as n from language_snapshots union all
  select 'language', count(*) filter (where language is null) from language_snapshots union all
  select 'pct', count(*) filter (where pct is null) from language_snapshots
)
"""

REPEATED_ROWS_BY_DAY_SQL = """
with rs as (select cast(snapshot_at as date) as day, count(*) as n from repo_snapshots group by 1),
     rd as (select cast(snapshot_at as date) as day, count(*) as n from (select distinct * from repo_snapshots) group by 1),
     ls as (select cast(snapshot_at as date) as day, count(*) as n from language_snapshots group by 1),
     ld as (select cast(snapshot_at as date) as day, count(*) as n from (select distinct * from language_snapshots) group by 1)
select 'repo_snapshots' as table_name, day, rs.n as rows, rd.n as distinct_rows, rs.n - rd.n as extra_copies
from rs join rd using (day)
union all
select 'language_snapshots', day, ls.n, ld.n, ls.n - ld.n from ls join ld using (day)
"""

DAILY_SNAPSHOT_COUNTS_SQL = """
with r as (
  select cast(snapshot_at as date) as day, count(*) as stored, count(distinct snapshot_at) as batches,
         count(distinct (repo_id, snapshot_at)) as repo_rows, count(distinct repo_id) as distinct_repos
  from repo_snapshots group by 1
), d as (
  select cast(snapshot_at as date) as day, count(*) as n from (select distinct * from repo_snapshots) group by 1
), l as (
  select cast(snapshot_at as date) as day, count(*) as n from (select distinct * from language_snapshots) group by 1
)
select coalesce(r.day, l.day) as day, coalesce(r.batches, 0) as batches, coalesce(r.repo_rows, 0) as repo_rows,
       coalesce(r.distinct_repos, 0) as distinct_repos, coalesce(r.stored - d.n, 0) as repeated_rows,
       coalesce(l.n, 0) as language_rows
from r join d using (day) full join l on r.day = l.day
"""

LANGUAGE_SHARE_CTE_SQL = f"""
shares as (
  select repo_id, snapshot_at, language, bytes,
         cast(sum(bytes) over (partition by repo_id, snapshot_at) as bigint) as batch_bytes, pct as stored_pct
  from (select distinct * from language_snapshots)
),
recomputed as (
  select *, case when bytes is null then 0.0
                 else coalesce({half_up_sql('bytes * 100', 'batch_bytes', 2)}, 0.0) end as pct
  from shares
)
"""

LANGUAGE_SHARE_SQL = f"""with {LANGUAGE_SHARE_CTE_SQL}
select repo_id, snapshot_at, language, bytes, batch_bytes, pct from recomputed"""

LANGUAGE_SHARE_CONSISTENCY_SQL = f"""with {LANGUAGE_SHARE_CTE_SQL}
select repo_id, snapshot_at, count(*) as language_count, cast(sum(bytes) as bigint) as batch_bytes,
       cast(sum({hundredths_sql('stored_pct')}) as double) / 100 as pct_total,
       cast(max(abs({hundredths_sql('stored_pct')} - {hundredths_sql('pct')})) as double) / 100 as max_pct_error
from recomputed group by repo_id, snapshot_at"""

DEDUPE_REPO_SNAPSHOTS_SQL = "select distinct * from repo_snapshots"

DEDUPE_LANGUAGE_SNAPSHOTS_SQL = "select distinct * from language_snapshots"
