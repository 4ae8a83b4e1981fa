"""Landed payloads are judged once, as they land. All payloads are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from stargaze import schemas, session
from stargaze.plans import extraction
from stargaze.sources.history_store import SnapshotStore

from test_edge_cases import at, item, lookup_frame, search_frame


def files(spark, run, hour, *repos, status=200):
    """One search response of a run of 7 January and a language lookup for each of its repos."""
    body = json.dumps({"items": [item(repo) for repo in repos]})
    search = [(run, run, "etl", 0, at(7, hour), at(7, hour, 5), status, body)]
    lookups = [(100 * run + repo, run, f"o/r{repo}", 200, at(7, hour), at(7, hour, 9), json.dumps({"Go": 10 * run + repo}))
               for repo in repos]
    return search_frame(spark, search), lookup_frame(spark, lookups)


def held(store):
    return (sorted(r.repo_id for r in store.repo_history().collect()),
            sorted((r.repo_id, r.bytes) for r in store.language_history().collect()))


@pytest.fixture
def store(spark, tmp_path):
    session.configure(spark)
    return SnapshotStore(spark, str(tmp_path / "warehouse"))


def test_a_later_load_of_a_day_parses_no_replaced_run_again(spark, store, tmp_path, monkeypatch):
    store.load(*files(spark, 1, 8, 1, 2))
    store.load(*files(spark, 2, 9, 3))
    parsed = str(tmp_path / "parsed")

    @F.udf("boolean")
    def seen(body):
        with open(parsed, "a") as out:
            out.write(f"{body}\n")
        return True

    monkeypatch.setattr(extraction, "is_json", seen)
    store.load(*files(spark, 3, 10, 4, 5))
    assert held(store) == ([4, 5], [(4, 34), (5, 35)])
    with open(parsed) as lines:
        bodies = set(lines.read().splitlines())
    search, lookups = files(spark, 3, 10, 4, 5)
    assert bodies == {r.body for r in search.select("body").union(lookups.select("body")).collect()}


def test_payloads_that_landed_without_findings_still_count(spark, store):
    for status, run, hour, repo in ((200, 1, 8, 1), (502, 2, 9, 2)):
        search, lookups = files(spark, run, hour, repo, status=status)
        store._land(search, store.landed_search_path, schemas.SEARCH_RESULTS, f"old-{run}")
        store._land(lookups, store.landed_language_path, schemas.LANGUAGE_RESULTS, f"old-{run}")
    # The first run is the day's only good one; the last, which lands now, is bad too.
    store.load(*files(spark, 3, 10, 3, status=502))
    assert held(store) == ([1], [(1, 11)])
    store.load(*files(spark, 4, 11, 4))
    assert held(store) == ([4], [(4, 44)])
