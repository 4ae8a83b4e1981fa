"""The catalog jobs pass their limits and batch time on."""

from __future__ import annotations

import datetime as dt

from stargaze import jobs

from conftest import tables_dir


def test_catalog_jobs_take_limits_and_batch_time(spark):
    root = tables_dir("sf0.001")
    top = jobs.top_repos_per_topic(spark, root, per_topic=2, min_stars=500).collect()
    assert top and max(r["rank"] for r in top) <= 2 and min(r.stars for r in top) >= 500
    extract = jobs.catalog_extract(spark, root, per_topic=2, batch_at="2024-07-02 08:00:00").collect()
    assert {r.snapshot_at for r in extract} == {dt.datetime(2024, 7, 2, 8)}
