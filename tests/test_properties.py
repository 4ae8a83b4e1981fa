"""Results do not depend on input order or partitioning; reloading changes nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stargaze import session
from stargaze.plans import history, marts, staging
from stargaze.sources import tables
from stargaze.sources.history_store import SnapshotStore

from conftest import assert_same_rows, rows_of_spark, tables_dir


def _layouts(df):
    yield df
    yield df.repartition(1)
    yield df.repartition(7, F.xxhash64(*df.columns)).sortWithinPartitions(F.rand(3))


@pytest.mark.parametrize("job", ["current_repos", "star_deltas", "repo_attribute_history",
                                 "daily_star_gain_leaders", "trending"])
def test_same_result_for_any_layout(spark, job):
    session.configure(spark)
    root = tables_dir("odd")
    langs = tables.language_history(spark, root)
    results = []
    for layout in _layouts(tables.repo_history(spark, root)):
        if job == "current_repos":
            df = staging.current_repos(layout)
        elif job == "trending":
            df = marts.trending_repos_mart(staging.current_repos(layout), staging.current_languages(langs))
        else:
            df = getattr(history, job)(layout)
        results.append(rows_of_spark(df))
    for other in results[1:]:
        assert_same_rows(other, results[0])


def test_loading_twice_equals_loading_once(spark):
    session.configure(spark)
    root = tables_dir("sf0.01")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="twice-")).ensure(
        tables.repo_history(spark, root), tables.language_history(spark, root))
    search, lookups = tables.search_results(spark, root), tables.language_results(spark, root)
    first = store.load(search, lookups)
    once = (rows_of_spark(store.repo_history()), rows_of_spark(store.language_history()))
    second = store.load(search, lookups)
    assert (first.repos_loaded, first.languages_loaded) == (second.repos_loaded, second.languages_loaded)
    assert_same_rows(rows_of_spark(store.repo_history()), once[0])
    assert_same_rows(rows_of_spark(store.language_history()), once[1])


def test_split_loads_in_reverse_order_equal_one_load(spark):
    session.configure(spark)
    root = tables_dir("sf0.01")
    repos, langs = tables.repo_history(spark, root), tables.language_history(spark, root)
    search, lookups = tables.search_results(spark, root), tables.language_results(spark, root)
    whole = SnapshotStore(spark, tempfile.mkdtemp(prefix="whole-")).ensure(repos, langs)
    whole.load(search, lookups)
    split = SnapshotStore(spark, tempfile.mkdtemp(prefix="split-")).ensure(repos, langs)
    runs = sorted(r.run_id for r in search.select("run_id").distinct().collect())
    half = runs[len(runs) // 2]
    # Newer runs and their lookups first, then the older ones, payloads split by id parity.
    for part in (F.col("run_id") >= half, F.col("run_id") < half):
        for parity in (0, 1):
            split.load(search.where(part & (F.col("payload_id") % 2 == parity)),
                       lookups.where(part & (F.col("lookup_id") % 2 == parity)))
    assert_same_rows(rows_of_spark(split.repo_history()), rows_of_spark(whole.repo_history()))
    assert_same_rows(rows_of_spark(split.language_history()), rows_of_spark(whole.language_history()))
