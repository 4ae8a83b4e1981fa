"""The search for benchmark passages against full alignments, on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stargaze.llm import decontamination


def _fewest_edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def _edited(rng: random.Random, item: str, edits: int) -> str:
    chars = list(item)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        rng.choice([lambda: chars.pop(at), lambda: chars.insert(at, rng.choice("xyz")), lambda: chars.__setitem__(at, "q")])()
    return "".join(chars)


def test_passages_equal_those_of_full_alignments():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(rng.randrange(14, 30))) for i in range(12)]
    index = decontamination.PassageIndex(items, 0.1)
    texts = [f"{prose(rng.randrange(8))} {_edited(rng, rng.choice(items)[1], rng.randrange(14))} {prose(rng.randrange(8))}".strip()
             for _ in range(60)]
    texts += [_edited(rng, t, 3) for _, t in items] + ["", "a", items[0][1][9:], items[1][1][:-9]]
    for text, found in zip(texts, index.search(texts)):
        want = {i: _fewest_edits(t, text) for i, t in items}
        assert found == {i: e for (i, e), budget in zip(want.items(), index.budget) if e <= budget}


def test_short_items_stand_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So it is 42!", "own"), (2, "1427 sits", "own"), (3, None, None), (4, "It  IS here", None), (4, "42", None)],
                                 "doc_id long, text string, passages string")
    benchmark = spark.createDataFrame([(7, "42"), (8, "it is"), (None, "sits"), (9, ""), (10, None)], "item_id long, text string")
    found = decontamination.find(docs, benchmark).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 7, 0), (1, 8, 0), (2, None, 0), (4, 8, 0), (4, 7, 0)], key=str)
    clean = decontamination.keep_clean(docs, benchmark)
    assert clean.columns == docs.columns and [tuple(r) for r in clean.collect()] == [(3, None, None)]
    assert decontamination.keep_clean(docs.where(F.lit(False)), benchmark).count() == 0
    assert decontamination.keep_clean(docs, benchmark.limit(0)).count() == 5
