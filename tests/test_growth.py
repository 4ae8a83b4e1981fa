"""The strongest week of each repo against all pairs of snapshots, made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from stargaze.plans import growth

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir


def expected(rows, window):
    best = {}
    for repo, name, stars, at in rows:
        for other, _, before, start in rows:
            if other == repo and start < at <= start + window and stars > before:
                key = (-(stars - before), at, -start.timestamp())
                if repo not in best or key < best[repo][0]:
                    best[repo] = (key, (repo, name, stars - before, start, at, before))
    return sorted(row for _, row in best.values())


@pytest.mark.parametrize("days", [1, 2, 7])
def test_peak_growth_equals_all_pairs(spark, days):
    rng = random.Random(days)
    start = datetime(2024, 1, 1)
    # Whole hours and few different counts, so that window edges and ties are hit.
    rows = [(repo, f"r{repo}", rng.randrange(12), start + timedelta(hours=rng.randrange(24 * 20)))
            for repo in range(4) for _ in range(90)]
    rows = list({(r[0], r[3]): r for r in rows}.values())
    rows += [(9, "falls", 5 - i, start + timedelta(days=i)) for i in range(4)] + [(8, "once", 1, start)]
    rows += [(7, "far", stars, start + timedelta(days=at)) for stars, at in ((1, 0), (5, days), (90, days * 2 + 1))]
    history = spark.createDataFrame(rows + rows[:20], "repo_id long, full_name string, stars long, snapshot_at timestamp_ntz")
    assert sorted(map(tuple, growth.peak_growth_week(history, days).collect())) == expected(rows, timedelta(days=days))


def test_peak_growth_on_the_sample(spark):
    from stargaze import jobs
    folder = tables_dir("sf0.001")
    assert_same_rows(rows_of_spark(jobs.peak_growth_week(spark, folder)),
                     rows_of_sql(duck_for(folder), growth.PEAK_GROWTH_WEEK_SQL))
