"""Vector codes against plain rounds that compare everything each time, on small vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from stargaze.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def _expected(rows, parts, entries, rounds, scale):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    whole = [[math.floor(scale * x) for x in r[1]] for r in rows]
    width = len(whole[0]) // parts
    cut = lambda v, i: v[i * width:(i + 1) * width]
    books = [[cut(v, i) for v in whole[:entries]] for i in range(parts)]

    def nearest(v, i):
        return min((sum((a - b) ** 2 for a, b in zip(cut(v, i), entry)), e) for e, entry in enumerate(books[i]))

    for _ in range(rounds):
        found = [[nearest(v, i)[1] for v in whole] for i in range(parts)]
        for i in range(parts):
            for e in range(len(books[i])):
                mine = [cut(v, i) for v, code in zip(whole, found[i]) if code == e]
                if mine:
                    books[i][e] = [sum(x) // len(mine) for x in zip(*mine)]
    coded = []
    for r, v in zip(rows, whole):
        best = [nearest(v, i) for i in range(parts)]
        coded.append((r[0], r[2], [e for _, e in best], sum(d for d, _ in best)))
    return coded, books


def _rows(n, length=16, step=0.25):
    rng = random.Random(n)
    # Few distinct values, so that many distances tie.
    rows = [(i * 3, [rng.randrange(-4, 5) * step for _ in range(length)], rng.choice([1, 2, None])) for i in range(n)]
    odd = [(1, None, 1), (2, [None] * length, 1), (4, [math.nan] + [0.0] * (length - 1), 2), (5, [math.inf] * length, 2)]
    return rows + odd + ([(1000, rows[0][1], 1)] * 2 if rows else [])


@pytest.mark.parametrize("n, block", [(300, 1 << 19), (120, 64), (5, 64)])
def test_codes_match_full_comparisons(spark, monkeypatch, n, block):
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", block)
    rows = _rows(n)
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    codes, books = vector_codes.encode(vectors, keep=["label"], parts=4, entries=6, rounds=4, scale=7)
    want, want_books = _expected(rows, 4, 6, 4, 7)
    assert [book.tolist() for book in books] == want_books
    assert sorted(map(tuple, codes.collect()), key=repr) == sorted(want, key=repr)
    totals = {(r.label, r.label_error) for r in vector_codes.with_total_error(codes, "label").collect()}
    assert totals == {(label, sum(w[3] for w in want if w[1] == label)) for label in {w[1] for w in want}}


def test_empty_tables_and_other_lengths(spark):
    empty, books = vector_codes.encode(spark.createDataFrame([], SCHEMA), keep=["label"])
    assert empty.columns == ["vec_id", "label", "code", "error"] and empty.count() == 0
    assert vector_codes.digest(books) == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    uneven = spark.createDataFrame([(1, [0.5] * 3), (2, [0.5] * 4), (3, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id for r in vector_codes.encode(uneven)[0].collect()} == {1, 3}
