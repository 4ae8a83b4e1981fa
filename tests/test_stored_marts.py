"""Marts and reports stored in one lasting place and replaced together."""

import pytest

from stargaze import jobs
from stargaze.plans import dashboard, marts, reports
from stargaze.sources.stored_tables import StoredTables
from stargaze.sources.versions import Versions

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir

REPORTS = {
    "mart_trending_repos": marts.TRENDING_REPOS_MART_SQL, "mart_language_trends": marts.LANGUAGE_TRENDS_MART_SQL,
    "summary_stats": reports.SUMMARY_STATS_SQL, "top_repos": reports.TOP_REPOS_SQL,
    "tier_distribution": reports.TIER_DISTRIBUTION_SQL, "all_repos": reports.ALL_REPOS_SQL,
    "topic_options": reports.TOPIC_OPTIONS_SQL, "engagement": reports.ENGAGEMENT_SQL,
    "language_overview": reports.LANGUAGE_OVERVIEW_SQL,
}


def test_tables_change_together(spark, tmp_path, monkeypatch):
    tables = StoredTables(spark, str(tmp_path))
    for value in (1, 2):
        tables.stage("a", spark.range(value))
        tables.stage("b", spark.range(value))
        if value == 2:
            with monkeypatch.context() as broken, pytest.raises(RuntimeError):
                broken.setattr(Versions, "add", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                tables.publish()
            assert StoredTables(spark, str(tmp_path)).read("a").count() == 1
        tables.publish(f"state {value}")
        tables.register_catalog("kept_marts")
        assert [tables.read(name).count() for name in "ab"] == [value, value]
        assert spark.table("kept_marts.a").count() == value
        assert tables.made_from("a") == f"state {value}"
    assert tables.made_from("c") is None


def test_published_reports_match_their_queries(spark, tmp_path):
    folder, warehouse = tables_dir("sf0.001"), str(tmp_path)
    con = duck_for(folder)
    for _ in range(2):  # publishing again changes nothing
        listed = {(r.report, r.topic): r.rows for r in jobs.publish_dashboard(spark, folder, warehouse=warehouse).collect()}
    tables = StoredTables(spark, f"{warehouse}/marts")
    topics = [t for t, in rows_of_sql(con, reports.TOPIC_OPTIONS_SQL) if t is not None]
    assert set(listed) == {(name, None) for name in REPORTS if not name.startswith("mart_")} | {("repos_for_topic", t) for t in topics}
    for name, sql in REPORTS.items():
        rows = rows_of_spark(tables.read(name))
        assert_same_rows(rows, rows_of_sql(con, sql))
        assert listed.get((name, None), len(rows)) == len(rows)
    chosen = dashboard.read_topic(tables, "data-engineering")
    assert_same_rows(rows_of_spark(chosen), rows_of_sql(con, reports.REPOS_FOR_TOPIC_SQL))
    assert chosen.count() == listed["repos_for_topic", "data-engineering"]
    assert_same_rows(rows_of_spark(jobs.top_repos(spark, folder, warehouse)), rows_of_sql(con, reports.TOP_REPOS_SQL))


def test_reports_use_the_stored_mart_until_the_histories_change(spark, tmp_path, monkeypatch):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("repo_snapshots", "language_snapshots"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = jobs.summary_stats(spark, str(folder)).first()
    with monkeypatch.context() as broken:
        broken.setattr(jobs.refresh, "build_marts", None)
        assert jobs.summary_stats(spark, str(folder)).first() == first
    repos = spark.read.parquet(f"{folder}/repo_snapshots.parquet")
    repos.limit(1).selectExpr("* except (repo_id)", "-1L as repo_id").select(*repos.columns).write.mode("append").parquet(
        f"{folder}/repo_snapshots.parquet")
    assert jobs.summary_stats(spark, str(folder)).first().total_repos in (first.total_repos, first.total_repos + 1)
    assert jobs.tables.state_of(spark, str(folder), ["repo_snapshots"]).startswith(
        str(len(list((folder / "repo_snapshots.parquet").glob("*.parquet")))))
