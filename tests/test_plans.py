"""Physical plans: top-1 reductions limited before the shuffle, pushdown, pruning, no Python."""

from __future__ import annotations

import pytest

from stargaze import jobs
from stargaze.plans import staging
from stargaze.sources import tables

from conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.01")


@pytest.mark.parametrize("name", ["current_repos", "current_languages", "top_repos_per_topic",
                                  "daily_star_gain_leaders"])
def test_window_group_limit_before_shuffle(spark, capsys, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root), capsys)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["current_repos", "summary_stats", "top_repos", "language_overview",
                                  "extract_search_results", "extract_languages", "star_deltas",
                                  "daily_language_ranking", "topic_cooccurrence", "repo_attribute_history",
                                  "star_forecast", "owner_summary"])
def test_no_python_evaluation(spark, capsys, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_day_filter_reaches_the_scan(spark, capsys, root):
    plan = plan_of(jobs.repos_on_day(spark, root), capsys)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(snapshot_at" in plan and "LessThan(snapshot_at" in plan


def test_columns_pruned_at_the_scan(spark, capsys, root):
    plan = plan_of(jobs.repo_presence(spark, root), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("description" not in line and "html_url" not in line for line in read)


def test_top_k_is_not_a_full_sort(spark, capsys, root):
    plan = plan_of(jobs.top_repos(spark, root), capsys)
    assert "TakeOrderedAndProject" in plan


def test_day_split_keeps_the_hot_repo_off_one_task(spark, capsys, root):
    # The previous-row comparison partitions its window by (repo, day), never by repo alone.
    plan = plan_of(jobs.star_deltas(spark, root), capsys)
    windows = [line for line in plan.splitlines() if line.strip().startswith("Arguments") and "lag(" in line]
    assert windows, plan
    assert all("__day" in line for line in windows)


def test_partition_pruning_on_the_stored_history(spark, capsys, tmp_path, root):
    from stargaze.sources.history_store import SnapshotStore
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.repos.ensure(tables.repo_history(spark, root))
    plan = plan_of(staging.repos_on_day(store.repos.read(with_day=True)), capsys)
    assert "PartitionFilters" in plan and "snapshot_date" in plan.split("PartitionFilters", 1)[1].splitlines()[0]
