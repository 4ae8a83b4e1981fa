"""The audit of sources against exact arithmetic over all words, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from stargaze.llm import source_divergence, term_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def _expected(rows, least=3, top=200):
    counts, users = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(_lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        users[lang or ""].update(set(terms))
    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in users[lang].items() if n >= least]
        total = Counter()
        for (at, _), words in counts.items():
            if at == lang:
                total.update(words)

        def shares(words):
            whole = sum(words[t] for t in kept)
            return {t: 1 + 10 ** 9 * (words[t] + 1) // (whole + len(kept)) for t in kept}

        of_lang = shares(total)
        of = {source: shares(words) for (at, source), words in counts.items() if at == lang}
        for source, p in of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item.encode()) for item, q in of.items()
                     if item != source]
            terms = [(-((p[t] - of_lang[t]) ** 2 // of_lang[t]), t.encode()) for t in kept
                     if counts[lang, source][t] and p[t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank)
                          for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def _rows():
    rng = random.Random(5)
    words = "Sun moon RAIN snow été Ünder wind-mill o'clock fog7ice 雨 ÀB".split()
    make = lambda: rng.choice([" ", "\n", "\x1c", " 12, "]).join(rng.choices(words, range(1, 12), k=rng.randrange(40)))
    rows = [(make(), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "Z", None])) for _ in range(120)]
    return rows + [rows[0], rows[0], (None, "xx", "a"), ("", "xx", "b"), ("lonely words", "yy", None), ("sea " * 9000, "en", "a")]


def test_audit_matches_exact_arithmetic(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(i, *row, "clash", 1) for i, row in enumerate(rows)], SCHEMA).repartition(3)
    assert sorted(map(tuple, source_divergence.audit(docs).collect())) == _expected(rows)
    monkeypatch.setattr(term_counts, "HELD_COUNTS", 5)
    monkeypatch.setattr(term_counts, "STEP_BYTES", 7)
    monkeypatch.setattr(source_divergence, "STEP_PAIRS", 3)
    assert sorted(map(tuple, source_divergence.audit(docs, 2, 3).collect())) == _expected(rows, 2, 3)


def test_audit_of_an_empty_table_is_empty(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []
