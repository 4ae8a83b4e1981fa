"""A backlog loaded day by day equals one load of everything landed until each midnight, also after a stop."""

import pytest

from stargaze import jobs
from stargaze.plans import refresh
from stargaze.sources.history_store import SnapshotStore
from stargaze.sources.stored_tables import StoredTables

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir


def expected_log(folder):
    """The log from equivalent SQL over the files landed before each following midnight."""
    con = duck_for(folder)
    landed = "(select landed_at from search_results union all select landed_at from language_results)"
    days = con.execute(f"select cast(landed_at as date) as day, count(*) from {landed} group by 1 order by 1").fetchall()
    log = []
    for day, files in days:
        until = duck_for(folder)
        for name in ("search_results", "language_results"):
            until.execute(f"create or replace view {name} as select * from read_parquet('{folder}/{name}.parquet') "
                          f"where landed_at < date '{day}' + interval 1 day")
        repos, tracked = until.execute(f"select count(*), count(distinct repo_id) from ({refresh.LOAD_REPO_SNAPSHOTS_SQL})").fetchone()
        languages, = until.execute(f"select count(*) from ({refresh.LOAD_LANGUAGE_SNAPSHOTS_SQL})").fetchone()
        log.append((day, files, repos, languages, tracked))
    return log


def test_catch_up_stops_and_resumes(spark, tmp_path, monkeypatch):
    folder, warehouse = tables_dir("sf0.001"), str(tmp_path)
    want = expected_log(folder)
    load, loads = SnapshotStore.load, []

    def counted(store, *args, load_id, **kwargs):
        loads.append(load_id)
        result = load(store, *args, load_id=load_id, **kwargs)
        if len(loads) == 3:
            raise RuntimeError("stopped after the third load was written, before it was noted")
        return result

    monkeypatch.setattr(SnapshotStore, "load", counted)
    with pytest.raises(RuntimeError):
        jobs.catch_up_refresh(spark, folder, warehouse=warehouse)
    assert StoredTables(spark, f"{warehouse}/marts").folders() == {}
    log = sorted(map(tuple, jobs.catch_up_refresh(spark, folder, warehouse=warehouse).collect()))
    assert log == want
    assert loads == [f"landed-{day}" for day, *_ in want[:3]] + [f"landed-{day}" for day, *_ in want[2:]]

    store = SnapshotStore(spark, warehouse)
    con = duck_for(folder)
    assert_same_rows(rows_of_spark(store.repo_history()), rows_of_sql(con, refresh.LOAD_REPO_SNAPSHOTS_SQL))
    assert_same_rows(rows_of_spark(store.language_history()), rows_of_sql(con, refresh.LOAD_LANGUAGE_SNAPSHOTS_SQL))
    assert_same_rows(rows_of_spark(StoredTables(spark, f"{warehouse}/marts").read("mart_trending_repos")),
                     rows_of_sql(con, refresh.DAILY_REFRESH_SQL))
    # Nothing is left to load.
    assert sorted(map(tuple, jobs.catch_up_refresh(spark, folder, warehouse=warehouse).collect())) == want
    assert len(loads) == len(want) + 1
