"""Topic neighbours equal the exact answer, and the set join finds every similar pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from stargaze import session
from stargaze.operators.set_join import _around_subsets, nearest_sets, similar_sets
from stargaze.plans import staging, topics
from stargaze.sources import tables

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbours_equal_the_exact_answer(spark, folder):
    session.configure(spark)
    session.checkpoint_root(spark)
    root = tables_dir(folder)
    got = topics.similar_repos_by_topic(staging.current_repos(tables.repo_history(spark, root)))
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck_for(root), topics.EXACT_SIMILAR_REPOS_SQL), rel=1e-9)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.7, 1.0])
def test_set_join_equals_comparing_all_pairs(spark, threshold):
    session.checkpoint_root(spark)
    rng = random.Random(5)
    # Every set holds one of two very common items.
    found = {frozenset([rng.choice("ab"), *rng.choices("cdefghijkl", k=rng.randint(0, 9))]) for _ in range(150)}
    sets = dict(enumerate(sorted(found, key=sorted)))
    expected = [(s, t, len(sets[s] & sets[t]) / len(sets[s] | sets[t])) for s, t in combinations(sets, 2)]
    rows = spark.createDataFrame([(i, sorted(items)) for i, items in sets.items()], "id bigint, items array<string>")
    assert_same_rows(rows_of_spark(similar_sets(rows, "id", "items", threshold)),
                     [row for row in expected if row[2] >= threshold])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_nearest_sets_equal_sorting_all_pairs(spark, threshold):
    session.checkpoint_root(spark)
    rng = random.Random(7)
    # Small sets meet at subsets, large ones at their rarest items.
    found = {frozenset(rng.sample("abcdefghijkl", rng.choice([1, 2, 3, 3, 4, 4, 5, 9, 11]))) for _ in range(400)}
    sets = dict(enumerate(sorted(found, key=sorted)))
    expected = []
    for s in sets:
        scored = [(len(sets[s] & sets[t]) / len(sets[s] | sets[t]), t) for t in sets if t != s]
        nearest = sorted((-jaccard, t) for jaccard, t in scored if jaccard >= threshold)[:3]
        expected += [(s, t, -negative) for negative, t in nearest]
    rows = spark.createDataFrame([(i, sorted(items)) for i, items in sets.items()], "id bigint, items array<string>")
    assert_same_rows(rows_of_spark(nearest_sets(rows, "id", "items", threshold, 3)), expected)


def test_pairs_do_not_grow_with_the_number_of_similar_sets(spark):
    """Each set of three of 16 items is half like 39 others, but only the first around each shared pair are looked at."""
    session.checkpoint_root(spark)
    sets = list(enumerate(map(list, combinations("abcdefghijklmnop", 3))))
    rows = spark.createDataFrame(sets, "id bigint, items array<string>")
    assert similar_sets(rows, "id", "items", 0.5).count() == len(sets) * 39 // 2
    assert _around_subsets(rows, "id", "items", 0.5, 2).count() <= len(sets) * 3 * 3


def test_subsets_are_made_after_the_sets_are_shuffled(spark):
    """A set of n items has up to 2 ** n subsets, so these must not cross the network."""
    session.checkpoint_root(spark)
    rows = spark.createDataFrame(list(enumerate(map(list, combinations("abcdefgh", 4)))), "id bigint, items array<string>")
    plan = _around_subsets(rows, "id", "items", 0.5, 2)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("h1#" in line for line in exchanges)
