"""Runs taken back from a warehouse, and old snapshots thinned in it, against equivalent SQL and their laws."""

import pytest

from stargaze import jobs
from stargaze.plans import marts, refresh, staging, thinning
from stargaze.plans.withdrawal import newest_accepted_run
from stargaze.sources import tables
from stargaze.sources.history_store import SnapshotStore
from stargaze.sources.stored_tables import StoredTables

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir


def state(spark, warehouse):
    store = SnapshotStore(spark, warehouse)
    stored = StoredTables(spark, f"{warehouse}/marts")
    return [sorted(map(repr, rows_of_spark(rows))) for rows in (store.repo_history(), store.language_history(),
                                                               *(stored.read(name) for name in refresh.MART_NAMES))]


def test_withdraw_twice_and_load_again(spark, tmp_path):
    folder, warehouse = tables_dir("sf0.001"), str(tmp_path)
    search, lookups = tables.search_results(spark, folder), tables.language_results(spark, folder)
    assert jobs.withdraw_run(spark, folder, -1, warehouse=warehouse).count() == 0
    loaded = state(spark, warehouse)
    run_id = newest_accepted_run(search)
    assert jobs.withdraw_run(spark, folder, warehouse=warehouse).count() > 0
    without = state(spark, warehouse)
    con = duck_for(folder)
    for name in ("search_results", "language_results"):
        con.execute(f"create or replace view {name} as select * from read_parquet('{folder}/{name}.parquet') where run_id <> {run_id}")
    for rows, sql in zip(without, (refresh.LOAD_REPO_SNAPSHOTS_SQL, refresh.LOAD_LANGUAGE_SNAPSHOTS_SQL, refresh.DAILY_REFRESH_SQL)):
        assert len(rows) == len(rows_of_sql(con, sql))
    assert_same_rows(rows_of_spark(SnapshotStore(spark, warehouse).repo_history()), rows_of_sql(con, refresh.LOAD_REPO_SNAPSHOTS_SQL))
    assert_same_rows(rows_of_spark(SnapshotStore(spark, warehouse).language_history()),
                     rows_of_sql(con, refresh.LOAD_LANGUAGE_SNAPSHOTS_SQL))

    assert jobs.withdraw_run(spark, folder, run_id, warehouse=warehouse).count() == 0
    assert state(spark, warehouse) == without
    SnapshotStore(spark, warehouse).load(*(rows.where(rows.run_id == run_id) for rows in (search, lookups)))
    assert state(spark, warehouse)[:2] == loaded[:2]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_thinning_keeps_the_marts(spark, tmp_path, folder):
    root, warehouse = tables_dir(folder), str(tmp_path)
    assert_same_rows(rows_of_spark(jobs.thin_histories(spark, root, warehouse=warehouse)), rows_of_sql(duck_for(root), thinning.THIN_HISTORIES_SQL))
    store = SnapshotStore(spark, warehouse)
    current, languages = staging.current_repos(store.repo_history()), staging.current_languages(store.language_history())
    assert_same_rows(rows_of_spark(marts.trending_repos_mart(current, languages)), rows_of_sql(duck_for(root), marts.TRENDING_REPOS_MART_SQL))
    versions = store.repos.versions.newest(), store.languages.versions.newest()
    again = jobs.thin_histories(spark, root, warehouse=warehouse).collect()
    assert all((r.repo_rows_before, r.language_rows_before) == (r.repo_rows_after, r.language_rows_after) for r in again)
    assert (store.repos.versions.newest(), store.languages.versions.newest()) == versions


def test_a_changed_mart_stops_the_thinning(spark, tmp_path, monkeypatch):
    root, warehouse = tables_dir("sf0.001"), str(tmp_path)
    monkeypatch.setattr(thinning, "latest_per_key", lambda rows, keys: rows.limit(1))
    with pytest.raises(ValueError):
        jobs.thin_histories(spark, root, warehouse=warehouse)
    assert SnapshotStore(spark, warehouse).repo_history().count() == tables.repo_history(spark, root).count()
