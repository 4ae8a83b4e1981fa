"""Sketch-based estimates stay within their allowed error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stargaze import jobs
from stargaze.plans import approx, staging

from conftest import duck_for, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_owners_within_five_percent(spark, folder):
    root = tables_dir(folder)
    got = {r.source_topic: (r.approx_owners, r.rows) for r in jobs.approx_distinct_owners_per_topic(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_for(root).execute(approx.EXACT_DISTINCT_OWNERS_PER_TOPIC_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for topic, (owners, rows) in exact.items():
        assert got[topic][1] == rows
        assert abs(got[topic][0] - owners) <= 0.05 * owners


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_repos_within_five_percent(spark, folder):
    root = tables_dir(folder)
    got = {r.day: (r.approx_repos, r.rows) for r in jobs.approx_daily_distinct_repos(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_for(root).execute(approx.EXACT_DAILY_DISTINCT_REPOS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for day, (repos, rows) in exact.items():
        assert got[day][1] == rows
        assert abs(got[day][0] - repos) <= 0.05 * repos


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_quantiles_within_rank_error(spark, folder):
    root = tables_dir(folder)
    got = {r.primary_language: r for r in jobs.approx_star_quantiles(spark, root).collect()}
    groups = {}
    for lang, stars in duck_for(root).execute(
            f"select primary_language, stars from ({staging.CURRENT_REPOS_SQL})").fetchall():
        groups.setdefault(lang, []).append(stars)
    assert got.keys() == groups.keys()
    for lang, values in groups.items():
        values.sort()
        n = len(values)
        row = got[lang]
        assert row.n == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            assert lo - slack <= exact_rank <= hi + slack


def test_distinct_over_spans_from_stored_days(spark, tmp_path):
    folder, path = tables_dir("sf0.01"), str(tmp_path / "days")
    history = spark.read.parquet(f"{folder}/repo_snapshots.parquet")
    # One day of the stored summaries is wrong at first, and replaced alone.
    approx.summarize_days(history.limit(1).withColumn("repo_id", -F.col("repo_id")), path)
    found = approx.approx_distinct_over_spans(history.where("cast(snapshot_at as date) <> '2024-03-05'"), path)
    exact = duck_for(folder).execute("""
      with rows as (select *, cast(snapshot_at as date) as seen from repo_snapshots where cast(snapshot_at as date) <> '2024-03-05'),
      days as (select unnest(generate_series(min(seen), max(seen), interval 1 day))::date as day from rows)
      select day, span, count(distinct repo_id), count(distinct owner_login), count(repo_id)
      from days cross join (values (7), (30), (90)) s(span) left join rows on seen > day - span and seen <= day group by 1, 2
    """).fetchall()
    exact = {(day, span): rest for day, span, *rest in exact}
    rows = found.collect()
    assert len(rows) == len(exact)
    for r in rows:
        repos, owners, count = exact[r.day, r.span_days]
        assert r.rows == count
        assert abs(r.approx_repos - repos) <= .05 * repos and abs(r.approx_owners - owners) <= .05 * owners
