"""The address filter against plain Python versions, on small pages made up for the test."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import pytest

from stargaze.llm import url_filter
from stargaze.llm.url_filter import Rule

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "org", "/x"), Rule("allow", "org", "/x")]
COUNTS = {"free": 50, "games": 30, "game": 40, "s": 5, "shop": 20, "for": 90, "forge": 4, "ge": 1}


def _ruled(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m.group().lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), r.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def _likelihood(words):
    total = sum(COUNTS.values())
    return sum(math.log10(COUNTS[w] / total) if w in COUNTS else -math.log10(total + 1) - len(w) for w in words)


@pytest.mark.parametrize("name", ["freegames", "gameshop", "forgeshop", "xfree", "qqq", "s"])
def test_best_split_is_the_likeliest_of_all(name):
    ways = []
    for cuts in itertools.product([0, 1], repeat=len(name) - 1):
        at = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(name)]
        ways.append([name[a:b] for a, b in zip(at, at[1:])])
    found = url_filter.best_split(name, COUNTS, sum(COUNTS.values()))
    assert "".join(found) == name
    assert math.isclose(_likelihood(found), max(map(_likelihood, ways)))


def _pages():
    rng = random.Random(3)
    hosts = ["example.com", "WWW.Example.com", "a.example.com", "notexample.com", "x.net", "net", "freegames.org", "gameshop.info"]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/1.html', '/EN/', '/es/?a=/en/', '/x#y', '?q', '#/'])}"
            for _ in range(150)]
    return urls + [None, "", "no address", "://", "a://b://c/d", "http://x\ny.com/en/\nz", "http://" + "free" * 5000 + "/", urls[0], urls[0]]


def test_judge_applies_rules_and_the_model(spark):
    urls = _pages()
    pages = spark.createDataFrame([(i, u, "p", "q", 1) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, verdict string, score int").repartition(3)
    texts = spark.createDataFrame([(" ".join(w for w, n in COUNTS.items() for _ in range(n)),), (None,)], "text string")
    rows = sorted(url_filter.judge(pages, RULES, texts).collect())
    assert [(r.page_id, r.host, r.path, r.rule) for r in rows] == [(i, *_ruled(u)[:3]) for i, u in enumerate(urls)]

    words = {"freegames": ["free", "games"], "gameshop": ["game", "shop"]}
    features = []
    for r in rows:
        of_host = [w for name in re.findall("[a-z]+", r.host) for w in words.get(name, [name])]
        if "freegames" in r.host or "gameshop" in r.host:
            assert r.host_words == of_host
        features.append(r.host_words + ["/" + w for w in re.findall("[a-z]+", r.path.lower())])
    verdicts = [_ruled(u)[3] for u in urls]
    counts = {v: Counter(w for f, of in zip(features, verdicts) if of == v for w in f) for v in ("allow", "block")}
    seen = len(counts["allow"] | counts["block"])
    for r, found, ruled in zip(rows, features, verdicts):
        score = math.log((verdicts.count("block") + 1) / (verdicts.count("allow") + 1))
        for w in found:
            score += math.log((counts["block"][w] + 1) / (counts["block"].total() + seen)
                              * (counts["allow"].total() + seen) / (counts["allow"][w] + 1))
        assert math.isclose(r.score, score, abs_tol=1e-9)
        assert r.verdict == (ruled or ("block" if score > 0 else "allow"))


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    texts = spark.createDataFrame([], "text string")
    assert url_filter.judge(pages, RULES, texts).collect() == []
    one = spark.createDataFrame([(1, "http://a.org/b")], "page_id long, url string")
    assert url_filter.judge(one, [], texts).first().verdict == "allow"
