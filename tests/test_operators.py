"""Generic operators against brute-force versions on made-up rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from stargaze import session
from stargaze.functions.rounding import half_up_ratio
from stargaze.operators.changes import with_previous_split
from stargaze.operators.graph import connected_components
from stargaze.operators.pairs import explode_pairs


def _half_up(n, m, d):
    if m == 0:
        return None
    q = (Decimal(n) / Decimal(m)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP)
    return float(q)


def test_half_up_ratio_matches_decimal_rounding(spark):
    rng = random.Random(5)
    cases = [(1, 8, 2), (201, 200, 2), (-201, 200, 2), (67, 201, 4), (0, 7, 2), (5, 0, 2), (1, 3, 0),
             (2, 3, 0), (10**12, 7, 4), (-1, 2, 0)]
    cases += [(rng.randint(-10**9, 10**9), rng.randint(-10**6, 10**6), rng.choice([0, 2, 4])) for _ in range(300)]
    df = spark.createDataFrame(cases, "n long, m long, d int")
    got = {}
    for d in (0, 2, 4):
        for r in df.where(F.col("d") == d).select("n", "m", half_up_ratio("n", "m", d).alias("v")).collect():
            got[(r.n, r.m, d)] = r.v
    for n, m, d in cases:
        assert got[(n, m, d)] == _half_up(n, m, d), (n, m, d)


def test_previous_row_split_by_day_matches_sorting(spark):
    session.configure(spark)
    rng = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    rows = []
    # A made-up hot key polled every few minutes across days, plus sparse keys and NULL values.
    for i in range(900):
        rows.append((1, base + dt.timedelta(minutes=7 * i), rng.choice([None, rng.randint(0, 50)])))
    for key in range(2, 40):
        for j in rng.sample(range(60), rng.randint(1, 6)):
            rows.append((key, base + dt.timedelta(days=j, hours=rng.randint(0, 23)), rng.randint(0, 9)))
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v long")
    got = {(r.k, r.ts): (r.prev_ts, r.prev_v) for r in with_previous_split(df, ["k"], "ts", ["v"]).collect()}
    expected = {}
    by_key = {}
    for k, ts, v in rows:
        by_key.setdefault(k, []).append((ts, v))
    for k, seq in by_key.items():
        seq.sort()
        prev = (None, None)
        for ts, v in seq:
            expected[(k, ts)] = prev
            prev = (ts, v)
    assert got == expected


def test_pairs_of_a_sorted_set(spark):
    df = spark.createDataFrame([(1, ["a", "b", "c", "d"]), (2, ["x"]), (3, []), (4, None)], "id int, s array<string>")
    got = sorted(tuple(r) for r in explode_pairs(df, "s", "a", "b").collect())
    assert got == [(1, "a", "b"), (1, "a", "c"), (1, "a", "d"), (1, "b", "c"), (1, "b", "d"), (1, "c", "d")]


def test_connected_components_match_union_find(spark):
    session.checkpoint_root(spark)
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: r.label for r in got} == expected


def test_connected_components_follow_a_long_chain_to_its_end(spark):
    order = random.Random(3).sample(range(150), 150)
    edges = [(order[i], order[i + 1]) for i in range(149)]
    nodes = spark.createDataFrame([(n,) for n in range(151)], "node long")
    got = connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {(r.node, r.label) for r in got} == {(n, 0) for n in range(150)} | {(150, 150)}
