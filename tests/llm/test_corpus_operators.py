"""Corpus operators against brute-force versions, on small texts made up for the test, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargaze import session
from stargaze.llm import (byte_bpe, decontamination, language_model, licenses, quality_rules, repeated_text, secret_scan,
                          simhash, token_files, toxicity)

WORDS = "river stone walks under quiet light while seven birds carry small green leaves over old walls near town".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, spans int"


def _texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    make = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)) + "."
    base = [make(rng.randrange(20, 90)) for _ in range(25)]
    near = base[0].replace(".", " end.")
    return [*base, base[0], base[0], near, base[1] + "\n" + base[2], None, "", " \n ", "é" * 60, "word " * 3000, make(6000)]


@pytest.fixture(scope="module")
def docs(spark):
    session.checkpoint_root(spark)
    rows = [(i, t, "en", None, None if t is None else len(t), "own", i) for i, t in enumerate(_texts())]
    rows += [rows[3], (None, "no id here at all", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_repeated_text_matches_a_scan_of_all_windows(docs, rows):
    first = {}
    order = lambda i: math.inf if i is None else i
    raw = [(i, t.encode()) for i, t in rows]
    for i, t in raw:
        for at in range(len(t) - 49):
            w = t[at:at + 50]
            first[w] = min(first.get(w, math.inf), order(i))
    want = []
    for i, t in raw:
        gone = bytearray(len(t))
        for at in range(len(t) - 49):
            if first[t[at:at + 50]] < order(i):
                gone[at:at + 50] = b"\1" * 50
        want.append((i, len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]),
                     bytes(c for c, g in zip(t, gone) if not g)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeated(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_groups_link_fingerprints_within_two_bits(docs, rows):
    prints = {i: simhash._fingerprint(t, 3) for i, t in rows}
    group = {i: i for i in prints if i is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    got = {r.doc_id: r.component_id for r in simhash.components(docs).collect() if r.doc_id is not None}
    assert got == group
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(group.values()))


def test_close_fingerprints_find_every_pair(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = {*base, *(b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for b in base for _ in range(6)),
              *(b ^ 7 << rng.randrange(61) for b in base)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2}
    assert {tuple(r) for r in found.collect()} == want


def test_repeated_words_are_counted_and_junk_is_rejected(docs, rows):
    judged = {(r.doc_id, r.n_words): r for r in quality_rules.judge(docs).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        r = judged[i, len(words)]
        assert (r.n_repeat_words, r.word_chars) == (len(covered), sum(map(len, words)))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert r.kept == (not r.base_failed)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_secrets_are_found_and_masked(spark):
    key = hashlib.sha1(b"made up for the test").hexdigest()
    text = f'é\U0001f600 Token = "{key}" secret=short1 token=abc, AKIA{"Q7" * 8} end'
    table = spark.createDataFrame([(1, text, 0), (2, None, None), (3, "plain words only", 16)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in secret_scan.scan(table).collect()}
    at = text.index(key)
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (2, 1, 1)
    assert f"hex:{at}:{at + 40}" in got[1].spans and f"assign:{text.index('Token')}:{at + 40}" in got[1].spans
    assert got[2].base_sha256 == got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in secret_scan.mask(table).collect()}
    assert key not in masked[1] and "AKIA" not in masked[1] and "token=abc" in masked[1]
    assert masked[2] is None and masked[3] == "plain words only"


def test_random_keys_of_every_alphabet_look_random(spark):
    rng = random.Random(3)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [lower + digits, upper + digits, lower + "234567", upper + "234567", lower + upper + digits + "+/"]
    keys = [(a, n, "".join(rng.choices(a, k=n))) for a in alphabets for n in (32, 64, 128) for _ in range(100)]  # made-up keys
    judged = spark.createDataFrame(keys, "alphabet string, n int, key string").withColumn(
        "evidence", secret_scan.randomness_evidence(F.col("key")))
    shares = judged.groupBy("alphabet", "n").agg(F.avg((F.coalesce("evidence", F.lit(0.0)) > 0).cast("int")).alias("share"))
    assert all(r.share >= 0.95 for r in shares.collect())


def test_false_finds_are_limited_over_all_tested_strings(spark):
    session.checkpoint_root(spark)
    rng = random.Random(5)
    key = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=n))
    keys = [(i, key(32 if i < 20 else 128)) for i in range(25)]  # made-up keys
    names = [(100 + i, " ".join(["Name" + "e" * 20 + "1"] * 50)) for i in range(100)]
    n_random = lambda rows: sum(r.n_random for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    # Among 5,025 strings, 32 characters are too few to tell a key from chance.
    assert n_random(keys) >= 15 and n_random(keys + names) == 5


def test_benchmark_passages_are_found_with_edits(spark, docs):
    rng = random.Random(8)
    item = " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(20))
    edited = item[:30] + "x" + item[33:80] + "yy" + item[80:]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "tiny")], "item_id long, text string")
    planted = spark.createDataFrame([(100, "before " + item.upper() + " after"), (101, "start\n" + edited), (102, item[:90])],
                                    "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(planted)
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find(both, benchmark).collect()}
    assert set(found) == {(100, 1), (101, 1)} and found[100, 1] == 0 and 0 < found[101, 1] <= 5
    assert decontamination.keep_clean(docs, benchmark).count() == docs.count()


def test_bpe_equals_the_reference_library(spark, docs, rows):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = docs.select("doc_id", "text", byte_bpe.encode(spark, ranks, "text").alias("ids"))
    for r in encoded.withColumn("back", byte_bpe.decode(spark, ranks, "ids")).collect():
        assert r.ids == reference.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    rng = random.Random(2)
    for _ in range(200):
        piece = "".join(rng.choice("abcdeé 've\n\t") for _ in range(rng.randrange(1, 90))).encode()
        assert byte_bpe.merge_long(piece, ranks) == byte_bpe.merge_short(piece, ranks)
    odd = "don't \x1c\x85 x　　y  z \n\n 've 12345 ...!?\t\tend  "
    assert np.frombuffer(byte_bpe.Encoder(ranks, byte_bpe.SPLIT_PATTERN).encode(odd), "<i4").tolist() == \
        reference.encode_ordinary(odd)


def test_token_files_give_every_document_its_place(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(docs, str(tmp_path / "files"), path, end_id=1)
    tokenizer = Tokenizer.from_file(path)
    start = 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in token_files.index(spark, str(tmp_path / "files")).orderBy("start").collect():
        assert (r.start, r.n_tokens) == (start, len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) + 1)
        start += r.n_tokens
    values = np.cumsum(np.random.default_rng(1).integers(0, 900, 500))
    packed = token_files.EliasFano.of(values)
    assert packed.values().tolist() == values.tolist() == [packed.select(i) for i in range(500)]


def test_language_model_base_score_is_exact(docs, rows):
    model, counted = language_model.learn(docs)
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", t) + ["\0"] for i, t in rows}
    counts = Counter(w for i, t in rows for w in re.findall(r"[^\x20\x09-\x0D]+", t) + ["\0"])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score(docs, model, counted).collect():
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]),) * 2 + (total,)
        assert r.base_score == pytest.approx(want) and r.score < 0


@pytest.mark.parametrize("share", [2.0 ** -20, 2.0 ** -9, 2.0 ** -6])
def test_every_word_pair_counts_at_any_size(docs, rows, monkeypatch, share):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
    tokens = [["\0", *re.findall(r"[^\x20\x09-\x0D]+", t), "\0"] for _, t in rows]
    words, pairs = Counter(w for t in tokens for w in t[1:]), Counter(p for t in tokens for p in zip(t, t[1:]))
    stepped = lambda n: math.ceil(2 ** (math.floor(2 * math.log2(n) + 1e-9) / 2) - 1e-9)  # two steps per doubling, rounded down
    pairs = {p: stepped(n) for p, n in pairs.items()}
    total, prior = sum(words.values()) + len(words) + 1, language_model.PRIOR_TOKENS
    want = {i: sum(math.log10((pairs[v, w] + prior * (words[w] + 1) / total) / (words[v] + prior)) for v, w in zip(t, t[1:]))
            for (i, _), t in zip(rows, tokens)}
    got = {r.doc_id: r.score for r in language_model.score(docs, *language_model.learn(docs)).collect()}
    assert got == pytest.approx(want, rel=1e-4)


def test_toxic_word_forms_are_learned(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(40)]
        if i % 5 == 0:  # an invented insult in a form that few other texts have
            words[rng.randrange(40)] = "grumbel" + rng.choice("abcdefghijklmnop") + rng.choice("aeiou")
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    held_out = table.where("doc_id >= 400").select("doc_id", "text").union(spark.createDataFrame([(-1, None)], "doc_id long, text string"))
    got = {r.doc_id: r.score for r in toxicity.score(held_out, model).collect()}
    assert all((s >= 0.3) == (i % 5 == 0 and i >= 0) for i, s in got.items())
    assert [s[:2] for s in toxicity.maximal_segments(np.array([1.0, -2, 3, -1, 2, -5, 1]))] == [(0, 1), (2, 5), (6, 7)]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    session.checkpoint_root(spark)
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING", licenses.TEMPLATES[5][1]),
             ("a/b/c/y.py", None), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0"), ("q/w.py", ""), (None, "x")]
    got = {r.path: (r.license, r.license_path) for r in
           licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"),
                   "a/b/c/y.py": ("GPL-3.0", "a/b/COPYING"), "a/b/z.py": ("Apache-2.0", "a/b/z.py"), "q/w.py": (None, None),
                   None: (None, None)}


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    for result in (simhash.components(none), secret_scan.scan(none), repeated_text.remove_repeated(none),
                   language_model.score(none, *language_model.learn(none))):
        assert result.count() == 0


def test_token_ids_equal_those_of_the_library_at_odd_separators(spark, tmp_path):
    from tokenizers import Tokenizer
    import zlib
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["ab\x1ccd", "one\x1d two\x1e\x1f", "a\x85b\u2003c\u3000d", "plain Words, it's 12", "", "\x0b\x0c x", "z" * 300]
    token_files.write(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "ids"), path, 1)
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_files.index(spark, str(tmp_path / "ids")).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert found[i] == (len(ids), zlib.crc32(ids.tobytes())), text


def test_remembered_words_are_compact_and_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    text = "Straße, naïve. don't we'll rock' 7th x2 R&D Ünïted½ ªº µm² a, a. A <|endoftext|> (brackets) ... ÿ! Straße,"
    for _ in range(2):
        assert words.encode(text) == np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    # Four bytes for each id, not an object.
    assert words.known and all(isinstance(ids, bytes) and len(ids) % 4 == 0 for ids in words.known.values())


def _all_maximal(scores):
    """Maximal runs by their definition: the highest sum first, then the same left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    right = [(x + b, y + b, s) for x, y, s in _all_maximal(scores[b:])]
    return [*_all_maximal(scores[:a]), (a, b, best[0]), *right]


def test_maximal_segments_are_complete_and_linear():
    rng = random.Random(2)
    for _ in range(200):
        # Powers of two in random order: no two sums are equal.
        scores = [rng.choice([-1, 1]) * 2.0 ** n for n in rng.sample(range(12), 9)]
        assert toxicity.maximal_segments(np.array(scores)) == _all_maximal(scores)
    falling = np.tile([1.0, -2.0], 200_000)
    assert len(toxicity.maximal_segments(falling)) == 200_000
    assert len(toxicity.maximal_segments(np.concatenate(([5.0], -falling[::-1], [9.0])))) >= 1
