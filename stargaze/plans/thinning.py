"""Thin the old part of both histories, which grow with every run, without a change to the marts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.functions.repos import as_date
from stargaze.operators.differences import row_changes
from stargaze.operators.latest import latest_per_key
from stargaze.plans import marts, staging
from stargaze.sources.history_store import Replacement, SnapshotStore, _History

REPO_KEYS, LANGUAGE_KEYS = ["repo_id"], ["repo_id", "language"]


def _week() -> Column:
    """The Monday of a snapshot's week."""
    return F.trunc(F.to_date("snapshot_at"), "week")


def _thin(history: _History, keys: list[str], until: dt.date) -> Replacement:
    """Write the days before `until` anew with one row per key and week, the newest.

    Weeks that have no more than that already, as after an earlier thinning,
    are found from their keys alone and left as they are.
    """
    old = {day: folder for day, folder in history.folders().items() if day and day < until}
    crowded = (history.rows_in(old.values()).groupBy(*keys, _week().alias("week")).count().where(F.col("count") > 1)
               .select("week").distinct().collect())
    weeks = {row.week for row in crowded}
    days = {day for day in old if day - dt.timedelta(days=day.weekday()) in weeks}
    return history.stage(days, lambda rows: latest_per_key(rows.withColumn("__week", _week()), [*keys, "__week"]).drop("__week"))


def _sizes(history: _History, change: Replacement, prefix: str) -> DataFrame:
    """Per repo: its rows before and after, and the oldest of those left."""
    parts = (change.taken, 1, 0), (change.given, 0, 1), (change.kept, 1, 1)
    rows = reduce(DataFrame.unionAll, (
        history.rows_in(folders).select("repo_id", "snapshot_at", F.lit(before).alias("before"), F.lit(after).alias("after"))
        for folders, before, after in parts))
    return rows.groupBy("repo_id").agg(
        F.sum("before").alias(f"{prefix}_rows_before"), F.sum("after").alias(f"{prefix}_rows_after"),
        F.min(F.when(F.col("after") == 1, F.col("snapshot_at"))).alias(f"{prefix}_oldest_at"))


def _assert_same_marts(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame], as_of) -> None:
    states = [(staging.current_repos(repos, as_of), staging.current_languages(languages)) for repos, languages in (before, after)]
    for mart, key in (marts.trending_repos_mart, "repo_id"), (marts.language_trends_mart, "language"):
        if not row_changes(*(mart(*state) for state in states), key).isEmpty():
            raise ValueError(f"thinning would change {mart.__name__}; the histories stay as they were")


def thin_histories(store: SnapshotStore, as_of=staging.DEFAULT_AS_OF, keep_days: int = 30) -> DataFrame:
    """Keep one snapshot per repo (and language) and week of the days more than `keep_days` before `as_of`.

    The newest of the week stays, in a single copy; later days stay as stored,
    repeats included. The thinned days become current only after both marts
    have been worked out from them and found unchanged; otherwise this raises,
    and the histories are as before. Returns each repo's rows before and after,
    0 where a history has none. Thinning again removes nothing.
    """
    until = as_date(as_of) - dt.timedelta(days=keep_days)
    histories = store.repos, store.languages
    changes = [_thin(history, keys, until) for history, keys in zip(histories, (REPO_KEYS, LANGUAGE_KEYS))]
    if any(change.taken for change in changes):
        after = tuple(history.rows_in([*change.kept, *change.given]) for history, change in zip(histories, changes))
        _assert_same_marts((store.repo_history(), store.language_history()), after, as_of)
        for history, change in zip(histories, changes):
            history.publish(change)
    repos, languages = (_sizes(history, change, prefix) for history, change, prefix in zip(histories, changes, ("repo", "language")))
    counts = ["repo_rows_before", "repo_rows_after", "language_rows_before", "language_rows_after"]
    return (repos.join(languages, "repo_id", "full").na.fill(0, counts)
            .select("repo_id", *counts, F.col("repo_oldest_at").alias("oldest_at")))


# Equivalent SQL, run by the tests against the same tables ------------------------

def _kept_sql(table: str, keys: str) -> str:
    old = "snapshot_at < timestamp '2024-06-01'"
    return f"""select repo_id, snapshot_at, not ({old}) or row_number() over (
           partition by {keys}, date_trunc('week', snapshot_at), {old} order by snapshot_at desc) = 1 as kept from {table}"""


THIN_HISTORIES_SQL = f"""
with repo_rows as ({_kept_sql("repo_snapshots", "repo_id")}),
language_rows as ({_kept_sql("language_snapshots", "repo_id, language")}),
repos as (
  select repo_id, count(*) as n, count(*) filter (kept) as left_over, min(snapshot_at) filter (kept) as oldest_at
  from repo_rows group by 1
),
languages as (select repo_id, count(*) as n, count(*) filter (kept) as left_over from language_rows group by 1)
select repo_id, coalesce(r.n, 0), coalesce(r.left_over, 0), coalesce(l.n, 0), coalesce(l.left_over, 0), r.oldest_at
from repos r full join languages l using (repo_id)
"""
