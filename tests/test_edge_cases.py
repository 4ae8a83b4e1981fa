"""Hand-worked cases: ties, rounding, stale rows, archived repos, payload faults, reloads.

Every repository, payload and response body here is made up for the tests,
including the deliberately broken bodies.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from stargaze import schemas, session
from stargaze.functions.repos import popularity_tier
from stargaze.plans import extraction, marts, quality, refresh, reports, staging
from stargaze.sources.stored_tables import StoredTables
from stargaze.sources.history_store import SnapshotStore

AS_OF = "2024-01-07"


def at(day, hour=8, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def repo_row(repo_id, day, stars, forks, archived, created, **over):
    row = dict(repo_id=repo_id, name=f"r{repo_id}", full_name=f"o/r{repo_id}", owner_login="o",
               owner_type="User", description=None, primary_language="Python", stars=stars, forks=forks,
               open_issues=0, watchers=stars, is_fork=False, is_archived=archived, created_at=created,
               pushed_at=at(day), topics="", license=None, html_url=f"https://example.com/o/r{repo_id}",
               source_topic="python", snapshot_at=at(day))
    row.update(over)
    return tuple(row[c] for c in schemas.REPO_COLUMN_NAMES)


def lang_row(repo_id, day, language, nbytes, pct):
    return (repo_id, f"o/r{repo_id}", language, nbytes, pct, at(day))


@pytest.fixture(scope="module")
def fixture_frames(spark):
    session.configure(spark)
    repos = [
        repo_row(1, 6, 9000, 900, False, dt.datetime(2023, 12, 28, 23, 59)),
        repo_row(1, 7, 10000, 1000, False, dt.datetime(2023, 12, 28, 23, 59)),
        repo_row(2, 7, 1000, 1, False, dt.datetime(2024, 1, 7, 0, 30)),
        repo_row(3, 6, 201, 67, False, dt.datetime(2023, 6, 21, 12, 0)),
        repo_row(4, 7, 0, 0, False, dt.datetime(2024, 1, 6, 23, 59)),
        repo_row(5, 6, 5000, 10, False, dt.datetime(2020, 1, 1)),
        repo_row(5, 7, 5000, 10, True, dt.datetime(2020, 1, 1)),
        repo_row(6, 7, 300, 3, None, dt.datetime(2020, 1, 1)),
        repo_row(6, 7, 300, 3, None, dt.datetime(2020, 1, 1)),  # an exact repeat
    ]
    langs = [
        lang_row(1, 6, "Python", 500, 50.0), lang_row(1, 6, "Perl", 500, 50.0),
        lang_row(1, 7, "Python", 700, 70.0), lang_row(1, 7, "SQL", 200, 20.0), lang_row(1, 7, "Shell", 100, 10.0),
        lang_row(2, 7, "Python", 50, 50.0), lang_row(2, 7, "SQL", 50, 50.0),
        lang_row(3, 6, "Go", 2, 66.67), lang_row(3, 6, "Python", 1, 33.33),
        lang_row(5, 7, "SQL", 10, 100.0),
    ]
    history = spark.createDataFrame(repos, schemas.REPO_SNAPSHOTS)
    language_history = spark.createDataFrame(langs, schemas.LANGUAGE_SNAPSHOTS)
    return history, language_history


def test_trending_mart_by_hand(fixture_frames):
    history, language_history = fixture_frames
    current = staging.current_repos(history, AS_OF)
    mart = marts.trending_repos_mart(current, staging.current_languages(language_history))
    got = {r.repo_id: (r.repo_age_days, r.popularity_tier, r.language_count, r.languages_used,
                       r.fork_to_star_ratio, r.stars_per_day) for r in mart.collect()}
    assert got == {
        1: (10, "very-popular", 4, "Python, Perl, SQL, Shell", 0.1, 1000.0),
        2: (0, "popular", 2, "Python, SQL", 0.001, None),
        3: (200, "growing", 2, "Go, Python", 0.3333, 1.01),
        4: (1, "niche", 0, None, None, 0.0),
    }


def test_language_mart_by_hand(fixture_frames):
    history, language_history = fixture_frames
    current = staging.current_repos(history, AS_OF)
    rows = marts.language_trends_mart(current, staging.current_languages(language_history)).collect()
    assert [tuple(r) for r in rows] == [("Python", 3, 51.11, 751, 67.56, 11201, 3734.0, 1, 1, 1)]


def test_tier_boundaries(spark):
    df = spark.createDataFrame([(s,) for s in (99, 100, 999, 1000, 9999, 10000, None)], "stars long")
    tiers = [r.t for r in df.select(popularity_tier("stars").alias("t")).collect()]
    assert tiers == ["niche", "growing", "growing", "popular", "popular", "very-popular", "niche"]


def test_engagement_excludes_500(fixture_frames, spark):
    history, language_history = fixture_frames
    extra = spark.createDataFrame([repo_row(7, 7, 500, 1, False, at(1)), repo_row(8, 7, 501, 1, False, at(1))],
                                  schemas.REPO_SNAPSHOTS)
    current = staging.current_repos(history.unionByName(extra), AS_OF)
    mart = marts.trending_repos_mart(current, staging.current_languages(language_history))
    names = {r.repo_name for r in reports.engagement(mart).collect()}
    assert "r8" in names and "r7" not in names


def test_summary_of_empty_mart(spark, fixture_frames):
    history, language_history = fixture_frames
    current = staging.current_repos(history.where(F.lit(False)), AS_OF)
    mart = marts.trending_repos_mart(current, staging.current_languages(language_history))
    assert [tuple(r) for r in reports.summary_stats(mart).collect()] == [(0, 0, None, None)]


# Landed payloads -------------------------------------------------------------------

def item(repo_id, stars=500, **over):
    it = {"id": repo_id, "node_id": "x", "name": f"r{repo_id}", "full_name": f"o/r{repo_id}", "private": False,
          "owner": {"login": "o", "type": "User"}, "description": "d", "fork": False,
          "html_url": f"https://example.com/o/r{repo_id}", "created_at": "2023-01-01T00:00:00Z",
          "pushed_at": "2024-01-05T10:00:00Z", "stargazers_count": stars, "watchers_count": stars,
          "forks_count": 1, "open_issues_count": 2, "archived": False, "language": "Go",
          "topics": ["python", "etl"], "license": {"key": "mit", "spdx_id": "MIT"}, "default_branch": "main"}
    it.update(over)
    return it


def payload(pid, run, topic, pos, body, status=200, day=7, landed_hour=9):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (pid, run, topic, pos, at(day), at(day, landed_hour), status, text)


def search_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_RESULTS)


def lookup_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LANGUAGE_RESULTS)


def test_earliest_topic_wins_and_missing_fields(spark):
    no_topics = item(3)
    no_topics.pop("topics")
    rows = [
        payload(1, 10, "data-engineering", 0, {"total_count": 2, "items": [item(1), item(2)]}),
        payload(2, 10, "python", 1, {"items": [item(2), no_topics | {"license": None}]}),
        payload(3, 10, "python", 1, {"items": [item(2), no_topics | {"license": None}]}),  # repeated landing
        payload(4, 10, "etl", 2, {"total_count": 0, "incomplete_results": False}),
    ]
    out = {r.repo_id: r for r in extraction.extract_search_results(search_frame(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[2].source_topic == "data-engineering"
    assert out[3].topics == "" and out[3].license is None
    assert out[1].topics == "python,etl" and out[1].created_at == dt.datetime(2023, 1, 1)


@pytest.mark.parametrize("bad,reason", [
    (payload(9, 20, "etl", 1, {"items": [{k: v for k, v in item(5).items() if k != "id"}]}), "missing_field"),
    (payload(9, 20, "etl", 1, '{"items": [{"id": 5, "name"'), "malformed"),  # cut off mid-text
    (payload(9, 20, "etl", 1, '{"message": "API rate limit exceeded"}', status=403), "status"),  # made-up error body
    (payload(9, 20, "etl", 1, None, status=502), "status"),
])
def test_a_bad_payload_rejects_its_whole_run(spark, bad, reason):
    rows = [payload(8, 20, "python", 0, {"items": [item(4)]}), bad]
    search = search_frame(spark, rows)
    assert extraction.extract_search_results(search).count() == 0
    assert [(r.payload_id, r.reason) for r in extraction.rejected_search_payloads(search).collect()] == [(9, reason)]


def test_language_lookups(spark):
    search = search_frame(spark, [payload(1, 30, "python", 0, {"items": [item(1), item(2), item(3), item(4)]})])
    repos = extraction.extract_search_results(search)
    lookups = lookup_frame(spark, [
        (100, 30, "o/r1", 200, at(7, 9), at(7, 9), '{"C": 0}'),
        (101, 30, "o/r2", 200, at(7, 9), at(7, 9), "{}"),
        (102, 30, "o/r3", 404, at(7, 9), at(7, 9), '{"message": "Not Found"}'),
        (103, 30, "o/r4", 200, at(7, 9), at(7, 9), '{"Go": 1, "Rust": 2}'),
        (104, 30, "o/r4", 200, at(7, 9), at(7, 10), '{"Go": 2, "Rust": 1}'),  # landed later: wins
        (105, 30, "O/R1", 200, at(7, 9), at(7, 9), '{"Go": 5}'),  # case differs: no repo
    ])
    rows = sorted((r.repo_id, r.language, r.bytes, r.pct) for r in extraction.extract_languages(repos, lookups).collect())
    assert rows == [(1, "C", 0, 0.0), (4, "Go", 2, 66.67), (4, "Rust", 1, 33.33)]
    failed = [(r.lookup_id, r.reason) for r in extraction.failed_language_lookups(lookups).collect()]
    assert failed == [(102, "status")]


# Loads ---------------------------------------------------------------------------------

def test_day_reload_and_empty_batch(spark):
    session.configure(spark)
    history = spark.createDataFrame([repo_row(1, 6, 10, 1, False, at(1)), repo_row(1, 7, 10, 1, False, at(1)),
                                     repo_row(2, 7, 20, 1, False, at(1))], schemas.REPO_SNAPSHOTS)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="edge-store-")).ensure(
        history, spark.createDataFrame([], schemas.LANGUAGE_SNAPSHOTS))
    empty = store.load(search_frame(spark, []), lookup_frame(spark, []))
    assert (empty.repos_loaded, empty.languages_loaded) == (0, 0)
    assert store.repo_history().count() == 3
    rerun = [payload(1, 40, "python", 0, {"items": [item(3)]}, day=7)]
    counts = store.load(search_frame(spark, rerun), lookup_frame(spark, []))
    assert counts.repos_loaded == 1
    kept = sorted((r.repo_id, r.snapshot_at.day) for r in store.repo_history().collect())
    assert kept == [(1, 6), (3, 7)]
    again = store.load(search_frame(spark, rerun), lookup_frame(spark, []))
    assert again.repos_loaded == 1
    assert sorted((r.repo_id, r.snapshot_at.day) for r in store.repo_history().collect()) == kept


def test_late_bad_payload_restores_the_day(spark):
    session.configure(spark)
    history = spark.createDataFrame([repo_row(1, 7, 10, 1, False, at(1))], schemas.REPO_SNAPSHOTS)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="edge-late-")).ensure(
        history, spark.createDataFrame([], schemas.LANGUAGE_SNAPSHOTS))
    store.load(search_frame(spark, [payload(1, 50, "python", 0, {"items": [item(3)]})]), lookup_frame(spark, []))
    assert [r.repo_id for r in store.repo_history().collect()] == [3]
    late = [payload(2, 50, "etl", 1, '{"items": [', landed_hour=23)]  # lands late and is cut off
    store.load(search_frame(spark, late), lookup_frame(spark, []))
    assert [r.repo_id for r in store.repo_history().collect()] == [1]


def test_failed_check_leaves_marts_untouched(spark, fixture_frames):
    session.configure(spark)
    history, language_history = fixture_frames
    root = tempfile.mkdtemp(prefix="edge-refresh-")
    store = SnapshotStore(spark, f"{root}/store").ensure(history, language_history)
    mart, _ = refresh.daily_refresh(store, search_frame(spark, []), lookup_frame(spark, []), f"{root}/marts", AS_OF)
    before = sorted(r.repo_id for r in mart.collect())
    report = spark.read.parquet(f"{root}/store/load_report").collect()
    assert sorted((r.table_name, r.rows_loaded) for r in report) == [("language_snapshots", 0), ("repo_snapshots", 0)]
    broken = spark.createDataFrame([repo_row(9, 7, None, 1, False, at(1))], schemas.REPO_SNAPSHOTS)
    bad_store = SnapshotStore(spark, f"{root}/bad").ensure(history.unionByName(broken), language_history)
    with pytest.raises(quality.SourceCheckFailed):
        refresh.daily_refresh(bad_store, search_frame(spark, []), lookup_frame(spark, []), f"{root}/marts", AS_OF)
    after = StoredTables(spark, f"{root}/marts").read("mart_trending_repos")
    assert sorted(r.repo_id for r in after.collect()) == before


def test_staging_views_answer_sql(spark, fixture_frames):
    history, language_history = fixture_frames
    staging.register_views(history, language_history, AS_OF, prefix="edge_")
    rows = spark.sql("""
        select r.repo_id, count(l.language) as n
        from edge_stg_repos r left join edge_stg_languages l on l.repo_id = r.repo_id
        group by r.repo_id order by r.repo_id""").collect()
    assert [(r.repo_id, r.n) for r in rows] == [(1, 4), (2, 2), (3, 2), (4, 0)]


def test_late_bad_payload_empties_a_day_the_history_lacked(spark):
    session.configure(spark)
    history = spark.createDataFrame([repo_row(1, 6, 10, 1, False, at(1)), repo_row(2, 8, 10, 1, False, at(1))],
                                    schemas.REPO_SNAPSHOTS)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="edge-empty-")).ensure(
        history, spark.createDataFrame([], schemas.LANGUAGE_SNAPSHOTS))
    store.load(search_frame(spark, [payload(1, 60, "python", 0, {"items": [item(3)]})]), lookup_frame(spark, []))
    assert sorted(r.repo_id for r in store.repo_history().collect()) == [1, 2, 3]
    late = [payload(2, 60, "etl", 1, None, status=502, landed_hour=23)]
    store.load(search_frame(spark, late), lookup_frame(spark, []))
    assert sorted((r.repo_id, r.snapshot_at.day) for r in store.repo_history().collect()) == [(1, 6), (2, 8)]


def test_current_state_upsert_ties_pieces_and_reruns(spark):
    from stargaze.sources.current_state import CurrentStateTable
    session.configure(spark)
    session.checkpoint_root(spark)
    seed = spark.createDataFrame([repo_row(1, 6, 10, 1, False, at(1)), repo_row(2, 7, 20, 1, False, at(1))],
                                 schemas.REPO_SNAPSHOTS)
    batch = spark.createDataFrame([
        repo_row(1, 6, 11, 1, False, at(1)),      # same time as the state row: the batch row wins
        repo_row(2, 5, 99, 1, False, at(1)),      # older than the state row: ignored
        repo_row(3, 7, 30, 1, False, at(1)),      # new repo
        repo_row(3, 8, 31, 1, False, at(1)),      # newer row of the new repo
    ], schemas.REPO_SNAPSHOTS)
    expected = [(1, 11), (2, 20), (3, 31)]
    whole = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-whole-"), buckets=4).ensure(seed)
    whole.upsert(batch)
    assert sorted((r.repo_id, r.stars) for r in whole.read().collect()) == expected
    whole.upsert(batch)
    assert sorted((r.repo_id, r.stars) for r in whole.read().collect()) == expected
    pieces = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-pieces-"), buckets=4).ensure(seed)
    for piece in reversed(batch.collect()):
        pieces.upsert(spark.createDataFrame([piece], schemas.REPO_SNAPSHOTS))
    assert sorted((r.repo_id, r.stars) for r in pieces.read().collect()) == expected


def test_upsert_that_stops_before_the_switch_changes_nothing(spark, monkeypatch):
    from stargaze.sources.current_state import CurrentStateTable
    session.configure(spark)
    seed = spark.createDataFrame([repo_row(1, 6, 10, 1, False, at(1))], schemas.REPO_SNAPSHOTS)
    batch = spark.createDataFrame([repo_row(1, 7, 11, 1, False, at(1)), repo_row(2, 7, 20, 1, False, at(1))],
                                  schemas.REPO_SNAPSHOTS)
    state = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-crash-"), buckets=2).ensure(seed)

    def stop(versions):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(state, "_switch", stop)
        with pytest.raises(RuntimeError):
            state.upsert(batch)
    assert [(r.repo_id, r.stars) for r in state.read().collect()] == [(1, 10)]
    state.upsert(batch)
    assert sorted((r.repo_id, r.stars) for r in state.read().collect()) == [(1, 11), (2, 20)]


def test_lookups_around_midnight_load_alike_in_one_or_two_loads(spark):
    session.configure(spark)
    search = search_frame(spark, [payload(1, 80, "python", 0, {"items": [item(3)]}, day=6)])
    lookups = [(1, 80, "o/r3", 200, at(6, 23, 59), at(6, 23, 59), '{"Go": 1}'),
               (2, 80, "o/r3", 200, at(7, 0, 1), at(7, 0, 1), '{"Perl": 1}')]
    for loads in ([lookups], [lookups[:1], lookups[1:]], [lookups[1:], lookups[:1]]):
        store = SnapshotStore(spark, tempfile.mkdtemp(prefix="edge-midnight-")).ensure()
        for part in loads:
            store.load(search, lookup_frame(spark, part))
        assert [(r.language, r.snapshot_at) for r in store.language_history().collect()] == [("Perl", at(7, 0, 1))]


def test_two_streams_into_one_store_keep_all_payloads(spark):
    from stargaze.streaming.ingest import incremental_snapshot_ingest
    session.configure(spark)
    root = tempfile.mkdtemp(prefix="edge-streams-")
    store = SnapshotStore(spark, f"{root}/store").ensure()
    lookup_frame(spark, []).write.parquet(f"{root}/lookups")
    for number, topic in enumerate(["python", "etl"]):
        rows = [payload(number, 90, topic, number, {"items": [item(number + 1)]})]
        search_frame(spark, rows).write.parquet(f"{root}/search{number}")
        history = incremental_snapshot_ingest(store, f"{root}/search{number}", f"{root}/lookups",
                                              f"{root}/checkpoint{number}")
    assert sorted(r.repo_id for r in history.collect()) == [1, 2]


def test_histories_registered_in_the_catalog(spark, fixture_frames):
    session.configure(spark)
    history, language_history = fixture_frames
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="edge-catalog-")).ensure(history, language_history)
    store.register_catalog("edge_raw")
    got = spark.sql("select count(*) as n, count(distinct snapshot_date) as d from edge_raw.repos").first()
    assert (got.n, got.d) == (history.count(), 2)
    langs = spark.sql("select count(*) as n from edge_raw.repo_languages where snapshot_date = date'2024-01-07'")
    assert langs.first().n == language_history.where(F.dayofmonth("snapshot_at") == 7).count()


def test_topic_report_binds_its_parameter(spark, fixture_frames):
    history, language_history = fixture_frames
    mart = marts.trending_repos_mart(staging.current_repos(history, AS_OF),
                                     staging.current_languages(language_history))
    assert [r.repo_id for r in reports.repos_for_topic_sql(mart, "python").collect()] == [1, 2, 3, 4]
    # A made-up hostile value is compared as text, not run as SQL.
    assert reports.repos_for_topic_sql(mart, "x' or '1'='1").count() == 0


def test_newest_accepted_run_without_items_empties_its_day(spark):
    session.configure(spark)
    history = spark.createDataFrame([repo_row(1, 7, 10, 1, False, at(1)), repo_row(2, 6, 10, 1, False, at(1))],
                                    schemas.REPO_SNAPSHOTS)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="edge-noitems-")).ensure(
        history, spark.createDataFrame([], schemas.LANGUAGE_SNAPSHOTS))
    counts = store.load(search_frame(spark, [payload(1, 70, "python", 0, {"total_count": 0})]), lookup_frame(spark, []))
    assert counts.repos_loaded == 0
    assert [(r.repo_id, r.snapshot_at.day) for r in store.repo_history().collect()] == [(2, 6)]
