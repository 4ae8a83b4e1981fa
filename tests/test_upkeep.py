"""Marts kept up to date by change against full rebuilds. Stars and languages are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from stargaze import jobs, schemas
from stargaze.plans import marts, refresh, staging, upkeep
from stargaze.sources.history_store import SnapshotStore
from stargaze.sources.stored_tables import StoredTables

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir

START = datetime(2024, 1, 1, 8)


def rows(spark, schema, filled):
    blank = dict.fromkeys(schema.fieldNames())
    return spark.createDataFrame([tuple((blank | row).values()) for row in filled], schema)


def histories(spark, rng, days):
    """Some repos on each day, some archived, with languages that come and go."""
    repos, languages = [], []
    for day in days:
        for repo in rng.sample(range(12), 7):
            at = START + timedelta(days=day, minutes=rng.randrange(3))
            repos.append({"repo_id": repo, "full_name": f"r{repo}", "stars": rng.choice([5, 500, 20000]), "forks": 1, "snapshot_at": at,
                          "is_archived": rng.random() < .2, "created_at": START})
            languages += [{"repo_id": repo, "full_name": f"r{repo}", "language": language, "bytes": 10, "pct": rng.choice([12.5, 99.99]),
                           "snapshot_at": at} for language in rng.sample(["A", "B", "C", "D"], 2)]
    return rows(spark, schemas.REPO_SNAPSHOTS, repos), rows(spark, schemas.LANGUAGE_SNAPSHOTS, languages)


def test_upkeep_equals_a_rebuild(spark, tmp_path):
    rng = random.Random(11)
    store = SnapshotStore(spark, str(tmp_path)).ensure(*histories(spark, rng, range(6)))
    tables = StoredTables(spark, f"{tmp_path}/marts")
    upkeep.build(store, tables)
    # A later day, days replaced (the newest too), days emptied, nothing at all.
    for written, touched in ([6], [6]), ([2, 6], [2, 6]), ([], [6]), ([3], [3, 5]), ([], []):
        replaced = {(START + timedelta(days=day)).date() for day in touched}
        for history, new in zip((store.repos, store.languages), histories(spark, rng, written)):
            history.replace_days(new, replaced, replaced)
        upkeep.bring_up_to_date(store, tables)
        full = refresh.build_marts(store.repo_history(), store.language_history(), f"{tmp_path}/full")
        for name, mart in full.items():
            assert_same_rows(rows_of_spark(tables.read(name)), rows_of_spark(mart))
    # The last step replaced nothing.
    assert (0, 0, 0, 0) in {tuple(r)[1:5] for r in tables.read("upkeep_log").collect()}


def test_few_days_are_read_to_replace_newest_rows(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path)).ensure(*histories(spark, random.Random(3), range(20)))
    kept, version = staging.latest_repo_snapshot(store.repo_history()), store.repos.versions.newest()
    last = {(START + timedelta(days=19)).date()}
    store.repos.replace_days(rows(spark, schemas.REPO_SNAPSHOTS, []), last, last)
    read, days_read = store.repos.rows_in, []
    monkeypatch.setattr(store.repos, "rows_in", lambda folders, *rest: days_read.append(len(folders)) or read(folders, *rest))
    newest, repos = upkeep._newest_rows(kept, ["repo_id"], store.repos, version)
    found = rows_of_spark(newest)
    monkeypatch.undo()
    assert len(found) == 7 and max(days_read) < 19
    assert_same_rows(found, rows_of_spark(staging.latest_repo_snapshot(store.repo_history()).join(repos, "repo_id", "left_semi")))


def expected_log(folder):
    """Per landing day: the differences between full rebuilds before and after it, by equivalent SQL."""
    con = duck_for(folder)
    days = rows_of_sql(con, "select distinct cast(landed_at as date) from (select landed_at from search_results union all "
                            "select landed_at from language_results) order by 1")
    language_sql = refresh.DAILY_REFRESH_SQL[:refresh.DAILY_REFRESH_SQL.rindex("select * from")]
    language_sql += f", {marts.LANGUAGE_MART_BODY_SQL} select * from language_trends_mart"
    language_sql = language_sql.replace(",\n, ", ",\n")
    before = [{r[0]: r for r in rows_of_sql(con, sql)} for sql in (marts.TRENDING_REPOS_MART_SQL, marts.LANGUAGE_TRENDS_MART_SQL)]
    log = []
    for day, in days:
        for name in ("search_results", "language_results"):
            con.execute(f"create or replace view {name} as select * from read_parquet('{folder}/{name}.parquet') "
                        f"where landed_at < date '{day}' + interval 1 day")
        after = [{r[0]: r for r in rows_of_sql(con, sql)} for sql in (refresh.DAILY_REFRESH_SQL, language_sql)]
        repos, old = after[0], before[0]
        log.append((day, len(repos.keys() - old.keys()), len(old.keys() - repos.keys()),
                    sum(repos[r] != old[r] for r in repos.keys() & old.keys()),
                    sum(after[1].get(name) != before[1].get(name) for name in after[1].keys() | before[1].keys()),
                    len(repos), len(after[1])))
        before = after
    return log


def test_maintained_marts_stop_and_resume(spark, tmp_path, monkeypatch):
    folder, warehouse = tables_dir("sf0.001"), str(tmp_path)
    update, calls = upkeep.bring_up_to_date, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped between a load and its marts")
        update(*args)

    monkeypatch.setattr(upkeep, "bring_up_to_date", stop)
    with pytest.raises(RuntimeError):
        jobs.maintain_marts(spark, folder, warehouse=warehouse)
    log = sorted(map(tuple, jobs.maintain_marts(spark, folder, warehouse=warehouse).collect()))
    assert log == expected_log(folder)


def test_change_feed_on_the_sample(spark):
    folder = tables_dir("sf0.001")
    assert_same_rows(rows_of_spark(jobs.mart_change_feed(spark, folder)),
                     rows_of_sql(duck_for(folder), refresh.MART_CHANGE_FEED_SQL))
