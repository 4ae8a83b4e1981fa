"""Histories kept in one warehouse over several runs. All payloads are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stargaze import jobs, schemas
from stargaze.plans import quality
from stargaze.sources.history_store import SnapshotStore, _History

from conftest import assert_same_rows, rows_of_spark, tables_dir


def repo_rows(spark, *rows):
    """History rows of (repo_id, day of January 2024, stars); other columns are null."""
    blank = dict.fromkeys(schemas.REPO_SNAPSHOTS.fieldNames())
    return spark.createDataFrame([tuple((blank | {"repo_id": repo, "snapshot_at": datetime(2024, 1, day),
                                                  "stars": stars}).values())
                                  for repo, day, stars in rows], schemas.REPO_SNAPSHOTS)


def stored(history):
    return sorted((r.repo_id, r.snapshot_at.day, r.stars) for r in history.read().collect())


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


def days(*numbers):
    return {datetime(2024, 1, n).date() for n in numbers}


def test_days_are_replaced_emptied_and_given_back(spark, store):
    history = store.repos
    history.ensure(repo_rows(spark, (1, 1, 10), (1, 2, 20)))
    history.ensure(repo_rows(spark, (9, 9, 90)))  # the table exists: nothing changes
    assert history.replace_days(repo_rows(spark, (2, 2, 5), (2, 3, 6)), days(2, 3)) == 2
    assert stored(history) == [(1, 1, 10), (2, 2, 5), (2, 3, 6)]
    history.replace_days(repo_rows(spark), days(1, 2, 3), days(1))
    assert stored(history) == [(1, 2, 20)]


def test_a_write_that_stops_halfway_changes_nothing(spark, store, monkeypatch):
    history = store.repos
    history.ensure(repo_rows(spark, (1, 1, 10), (1, 1, 10), (1, 2, 20)))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(_History, "_switch", stop)
        for write in (lambda: history.rewrite(quality.dedupe),
                      lambda: history.replace_days(repo_rows(spark, (2, 2, 5)), days(2))):
            with pytest.raises(RuntimeError):
                write()
    assert stored(history) == [(1, 1, 10), (1, 1, 10), (1, 2, 20)]
    history.rewrite(quality.dedupe)
    assert stored(history) == [(1, 1, 10), (1, 2, 20)]


def test_the_catalog_follows_later_loads(spark, store):
    store.repos.ensure(repo_rows(spark, (1, 1, 10), (1, 2, 20)))
    store.register_catalog("kept_raw")
    store.repos.replace_days(repo_rows(spark, (2, 2, 5), (2, 3, 6)), days(1, 2, 3), days(1))
    store.register_catalog("kept_raw")
    rows = spark.table("kept_raw.repos").select("repo_id", F.dayofmonth("snapshot_date"), "stars").collect()
    assert sorted(map(tuple, rows)) == [(2, 2, 5), (2, 3, 6)]


def test_a_second_load_goes_on_with_the_same_warehouse(spark, tmp_path):
    tables, warehouse = tables_dir("sf0.001"), str(tmp_path / "kept")
    first = rows_of_spark(jobs.load_repo_snapshots(spark, tables, warehouse))
    seeded = SnapshotStore(spark, warehouse).repos.days()
    again = rows_of_spark(jobs.load_repo_snapshots(spark, tables, warehouse))
    assert_same_rows(again, first)
    now = SnapshotStore(spark, warehouse).repos.days()
    assert any(now[day].generation == seeded[day].generation for day in now)  # other days were not copied
