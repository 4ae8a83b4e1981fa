"""Take back a run that was loaded by mistake, from the histories and from the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.plans import extraction, refresh, staging, upkeep
from stargaze.sources.history_store import SnapshotStore
from stargaze.sources.stored_tables import StoredTables


def newest_accepted_run(search: DataFrame) -> int | None:
    """The accepted run with the largest snapshot_at, then the largest run_id; none without accepted runs."""
    runs = extraction.run_acceptance(extraction.judge_search_payloads(search)).where(F.col("accepted"))
    newest = runs.orderBy(F.col("snapshot_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return newest and newest.run_id


def withdraw_run(store: SnapshotStore, marts_root: str, run_id: int | None = None, as_of=staging.DEFAULT_AS_OF) -> DataFrame:
    """Make histories and marts what they would be had no file of the run landed; return the changed trending rows.

    Without a run id the newest accepted run goes. Rejected and unknown runs
    change nothing. The stored marts are brought in line by change: only repos
    on the days that the run had filled are looked at. After a stop, calling
    this again with the same run id ends in the same state.
    """
    tables = StoredTables(store.spark, marts_root)
    if "upkeep_log" not in tables.folders():
        upkeep.build(store, tables, as_of)
    before = tables.read(upkeep.TRENDING)
    if run_id is None:
        run_id = newest_accepted_run(store.landed_search())
    if run_id is not None:
        store.withdraw(run_id)
    upkeep.bring_up_to_date(store, tables, as_of)
    return refresh.mart_change_feed(before, tables.read(upkeep.TRENDING))


# Equivalent SQL, run by the tests against the same tables ------------------------

_OTHER_FILES_SQL = """{table} as (
  select * from main.{table} where run_id is distinct from (select run_id from withdrawn)
)"""

WITHDRAW_RUN_SQL = f"""
with withdrawn as (
  with {extraction.EXTRACT_CTE_SQL}
  select run_id from judged where run_id in (select run_id from accepted) order by snapshot_at desc, run_id desc limit 1
),
before as ({refresh.DAILY_REFRESH_SQL}),
after as (
  with {_OTHER_FILES_SQL.format(table="search_results")}, {_OTHER_FILES_SQL.format(table="language_results")},
  {refresh.DAILY_REFRESH_SQL.removeprefix("with ")}
),
gone as (select * from before except select * from after), came as (select * from after except select * from before)
select repo_id, case when g.repo_id is null then 'added' when c.repo_id is null then 'removed' else 'changed' end as change,
       case when c.repo_id is null then g.full_name else c.full_name end as full_name,
       g.stars as old_stars, c.stars as new_stars, g.popularity_tier as old_tier, c.popularity_tier as new_tier
from gone g full join came c using (repo_id)
"""
