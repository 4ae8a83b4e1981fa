"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the stored and landed tables from `tables_dir`
(Parquet files named after the tables), runs one job and returns its result
as a DataFrame. Jobs that write (loads, marts, exports, streams) write under
a fresh folder inside the session's shared checkpoint folder and return what
they read back. Loads and streams take a `warehouse` folder instead, to go on
with the histories (and the stream position) that earlier calls left there.
Reports are answered from stored marts, which are rebuilt when the histories change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stargaze import session
from stargaze.plans import (approx, catalog, catch_up, dashboard, extraction, growth, history, marts, models, payload_fields,
                            popularity, quality, refresh, reports, search_yield, staging, thinning, topics, traction, upkeep,
                            withdrawal)
from stargaze.sources.current_state import CurrentStateTable
from stargaze.sources.history_store import SnapshotStore
from stargaze.sources.stored_tables import StoredTables
from stargaze.sources import tables

AS_OF = staging.DEFAULT_AS_OF


def _ready(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def _current(spark, tables_dir, as_of=AS_OF):
    return staging.current_repos(tables.repo_history(spark, tables_dir), as_of)


def _current_languages(spark, tables_dir):
    return staging.current_languages(tables.language_history(spark, tables_dir))


def _trending(spark, tables_dir, as_of=AS_OF):
    return marts.trending_repos_mart(_current(spark, tables_dir, as_of),
                                     _current_languages(spark, tables_dir))


def _language_mart(spark, tables_dir, as_of=AS_OF):
    return marts.language_trends_mart(_current(spark, tables_dir, as_of),
                                      _current_languages(spark, tables_dir))


# Staging and marts -----------------------------------------------------------

def latest_repo_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored row of every repo, archived or not."""
    _ready(spark)
    return staging.latest_repo_snapshot(tables.repo_history(spark, tables_dir))


def current_repos(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Newest row of every unarchived repo with age and popularity tier."""
    _ready(spark)
    return _current(spark, tables_dir, as_of)


def repos_on_day(spark: SparkSession, tables_dir: str, day="2024-06-30") -> DataFrame:
    """All stored repo rows of one UTC day."""
    _ready(spark)
    return staging.repos_on_day(tables.repo_history(spark, tables_dir), day)


def current_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known share of every language of every repo."""
    _ready(spark)
    return _current_languages(spark, tables_dir)


def repo_language_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repo: language count and languages largest share first."""
    _ready(spark)
    return marts.repo_language_diversity(_current_languages(spark, tables_dir))


def trending_repos_mart_view(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The trending mart as a lazy view over the histories (nothing written)."""
    _ready(spark)
    return _trending(spark, tables_dir, as_of)


def language_trends_mart_view(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The language mart as a lazy view over the histories (nothing written)."""
    _ready(spark)
    return _language_mart(spark, tables_dir, as_of)


# Stored marts --------------------------------------------------------------------

TRENDING, LANGUAGES = refresh.MART_NAMES


def _marts_root(spark, tables_dir, warehouse=None):
    """The lasting place of the marts: in the warehouse, or one for each tables folder beside the checkpoints."""
    if warehouse:
        return f"{warehouse.rstrip('/')}/marts"
    place = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{session.checkpoint_root(spark)}/stargaze/marts/{place}"


def _histories(spark, tables_dir, warehouse=None):
    if warehouse:
        store = _seeded_store(spark, tables_dir, "", warehouse=warehouse)
        return store.repo_history(), store.language_history()
    return tables.repo_history(spark, tables_dir), tables.language_history(spark, tables_dir)


def _state(spark, tables_dir, as_of):
    return f"{tables.state_of(spark, tables_dir, ['repo_snapshots', 'language_snapshots'])} {as_of}"


def _stored_mart(spark, tables_dir, name, warehouse=None):
    """A stored mart; both are built first where there is none, or where it is older than the histories.

    In a warehouse, the jobs that load histories also rebuild the marts, so what
    is stored there is taken as it is.
    """
    stored = StoredTables(spark, _marts_root(spark, tables_dir, warehouse))
    state = None if warehouse else _state(spark, tables_dir, AS_OF)
    if name not in stored.folders() or stored.made_from(name) != state and not warehouse:
        return refresh.build_marts(*_histories(spark, tables_dir, warehouse), stored.root, AS_OF, made_from=state)[name]
    return stored.read(name)


# Reports -----------------------------------------------------------------------

def summary_stats(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headline numbers of the trending mart."""
    _ready(spark)
    return reports.summary_stats(_stored_mart(spark, tables_dir, TRENDING, warehouse))


def top_repos(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ten most-starred current repos."""
    _ready(spark)
    return reports.top_repos(_stored_mart(spark, tables_dir, TRENDING, warehouse))


def tier_distribution(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Repos and stars per popularity tier."""
    _ready(spark)
    return reports.tier_distribution(_stored_mart(spark, tables_dir, TRENDING, warehouse))


def all_repos(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every current repo, most-starred first."""
    _ready(spark)
    return reports.all_repos(_stored_mart(spark, tables_dir, TRENDING, warehouse))


def topic_options(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct finding topics of current repos."""
    _ready(spark)
    return reports.topic_options(_stored_mart(spark, tables_dir, TRENDING, warehouse))


def repos_for_topic(spark: SparkSession, tables_dir: str, topic: str = "data-engineering",
                    warehouse: str | None = None) -> DataFrame:
    """Fifty most-starred current repos found by one topic."""
    _ready(spark)
    return reports.repos_for_topic(_stored_mart(spark, tables_dir, TRENDING, warehouse), topic)


def engagement(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stars against forks for repos above 500 stars."""
    _ready(spark)
    return reports.engagement(_stored_mart(spark, tables_dir, TRENDING, warehouse))


def language_overview(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Twenty languages used by most current repos."""
    _ready(spark)
    return reports.language_overview(_stored_mart(spark, tables_dir, LANGUAGES, warehouse))


def owner_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: repos, stars and top repo."""
    _ready(spark)
    return reports.owner_summary(_current(spark, tables_dir))


def topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per finding topic: repos, stars and very-popular repos."""
    _ready(spark)
    return reports.topic_summary(_current(spark, tables_dir))


def license_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repos, stars and share per license."""
    _ready(spark)
    return reports.license_breakdown(_current(spark, tables_dir))


def repos_without_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current repos without any language breakdown."""
    _ready(spark)
    return reports.repos_without_languages(_current(spark, tables_dir),
                                           _current_languages(spark, tables_dir))


def inactive_repos(spark: SparkSession, tables_dir: str, as_of=AS_OF, stale_days: int = 90) -> DataFrame:
    """Current repos without a push for `stale_days` days."""
    _ready(spark)
    return reports.inactive_repos(_current(spark, tables_dir, as_of), as_of, stale_days)


# Landed responses --------------------------------------------------------------

def parse_topic_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered, clean topic list a run searches."""
    _ready(spark)
    return extraction.parse_topic_list(tables.tracked_topics(spark, tables_dir))


def extract_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat repo rows of accepted runs, earliest topic winning."""
    _ready(spark)
    return extraction.extract_search_results(tables.search_results(spark, tables_dir))


def extract_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language rows with shares for repos of accepted runs."""
    _ready(spark)
    repos = extraction.extract_search_results(tables.search_results(spark, tables_dir))
    return extraction.extract_languages(repos, tables.language_results(spark, tables_dir))


def rejected_search_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad search payloads with the reason they reject their run."""
    _ready(spark)
    return extraction.rejected_search_payloads(tables.search_results(spark, tables_dir))


def failed_language_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups that yield no language rows."""
    _ready(spark)
    return extraction.failed_language_lookups(tables.language_results(spark, tables_dir))


def search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every readable search response, before deduplication."""
    _ready(spark)
    return extraction.search_hits(tables.search_results(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload files that landed more than a day after their run."""
    _ready(spark)
    return extraction.late_landings(tables.search_results(spark, tables_dir),
                                    tables.language_results(spark, tables_dir))


def run_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extraction run: payloads, failures, acceptance and rows produced."""
    _ready(spark)
    return extraction.run_overview(tables.search_results(spark, tables_dir),
                                   tables.language_results(spark, tables_dir))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and field of search items: how many have it, with what types."""
    _ready(spark)
    session.checkpoint_root(spark)
    return payload_fields.payload_field_profile(tables.search_results(spark, tables_dir))


# Loads and the daily job ---------------------------------------------------------

def _seeded_store(spark: SparkSession, tables_dir: str, name: str, repos: bool = True,
                  languages: bool = True, warehouse: str | None = None) -> SnapshotStore:
    """The store in `warehouse`, or a new one; empty histories start as those in `tables_dir`.

    Only the histories a job touches are copied in, and only once.
    """
    store = SnapshotStore(spark, warehouse or session.new_work_dir(spark, name))
    if repos:
        store.repos.ensure(tables.repo_history(spark, tables_dir))
    if languages:
        store.languages.ensure(tables.language_history(spark, tables_dir))
    return store


def load_repo_snapshots(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the landed search payloads into the repo history; return the history."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "load_repo_snapshots", languages=False, warehouse=warehouse)
    store.load(tables.search_results(spark, tables_dir), tables.language_results(spark, tables_dir),
               languages=False)
    return store.repo_history()


def load_language_snapshots(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the landed lookups into the language history; return the history."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "load_language_snapshots", repos=False, warehouse=warehouse)
    store.load(tables.search_results(spark, tables_dir), tables.language_results(spark, tables_dir),
               repos=False)
    return store.language_history()


def extract_and_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land all payloads into both histories; return the rows each load wrote."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "extract_and_load", warehouse=warehouse)
    counts = refresh.extract_and_load(store, tables.search_results(spark, tables_dir),
                                       tables.language_results(spark, tables_dir))
    return refresh.load_counts_frame(spark, counts)


def daily_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """The whole daily job; returns the rebuilt trending mart."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "daily_refresh", warehouse=warehouse)
    trending, _ = refresh.daily_refresh(store, tables.search_results(spark, tables_dir),
                                         tables.language_results(spark, tables_dir),
                                         f"{store.root}/marts", as_of)
    return trending


def _rebuilt_mart(spark, tables_dir, name, as_of, warehouse):
    state = None if warehouse else _state(spark, tables_dir, as_of)
    return refresh.build_marts(*_histories(spark, tables_dir, warehouse), _marts_root(spark, tables_dir, warehouse),
                               as_of, (name,), state)[name]


def trending_repos_mart(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Replace the stored trending mart by a full rebuild; return it read back."""
    _ready(spark)
    return _rebuilt_mart(spark, tables_dir, TRENDING, as_of, warehouse)


def language_trends_mart(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Replace the stored language mart by a full rebuild; return it read back."""
    _ready(spark)
    return _rebuilt_mart(spark, tables_dir, LANGUAGES, as_of, warehouse)


def publish_dashboard(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Store both marts and every dashboard report, all replaced at once; return the rows per report."""
    _ready(spark)
    stored = StoredTables(spark, _marts_root(spark, tables_dir, warehouse))
    state = None if warehouse else _state(spark, tables_dir, as_of)
    return dashboard.publish(*_histories(spark, tables_dir, warehouse), stored, as_of, state)


def catch_up_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load every landing day not loaded yet, in order, then rebuild both marts; return the log of the loads."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "catch_up_refresh", warehouse=warehouse)
    return catch_up.catch_up_refresh(store, tables.search_results(spark, tables_dir),
                                     tables.language_results(spark, tables_dir), f"{store.root}/marts", as_of)


def maintain_marts(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load the landing days in order, each time changing only the mart rows it affects; return what each changed."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "maintain_marts", warehouse=warehouse)
    return upkeep.maintain_marts(store, tables.search_results(spark, tables_dir),
                                 tables.language_results(spark, tables_dir), f"{store.root}/marts", as_of)


def withdraw_run(spark: SparkSession, tables_dir: str, run_id: int | None = None, as_of=AS_OF,
                 warehouse: str | None = None) -> DataFrame:
    """Take back a loaded run, by default the newest; return what that changes in the trending mart.

    A warehouse without landed files loads those in `tables_dir` first.
    """
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "withdraw_run", warehouse=warehouse)
    if store.landed_search().isEmpty() and store.landed_lookups().isEmpty():
        store.load(tables.search_results(spark, tables_dir), tables.language_results(spark, tables_dir))
    return withdrawal.withdraw_run(store, f"{store.root}/marts", run_id, as_of)


def thin_histories(spark: SparkSession, tables_dir: str, as_of=AS_OF, keep_days: int = 30,
                   warehouse: str | None = None) -> DataFrame:
    """Thin the stored histories to one snapshot a week beyond `keep_days`; return each repo's rows before and after."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "thin_histories", warehouse=warehouse)
    return thinning.thin_histories(store, as_of, keep_days)


def mart_change_feed(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Which repos a daily refresh adds to the trending mart, removes from it or changes."""
    _ready(spark)
    before = _trending(spark, tables_dir, as_of)
    return refresh.mart_change_feed(before, daily_refresh(spark, tables_dir, as_of))


def export_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both marts as extract files; return the rows written per mart."""
    _ready(spark)
    stored = {name: _stored_mart(spark, tables_dir, name) for name in refresh.MART_NAMES}
    return refresh.export_marts(stored, session.new_work_dir(spark, "export_marts"))


def raw_not_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the seven checked history columns."""
    _ready(spark)
    return quality.raw_not_null_checks(tables.repo_history(spark, tables_dir),
                                       tables.language_history(spark, tables_dir))


def repeated_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per history table and day."""
    _ready(spark)
    return quality.repeated_rows_by_day(tables.repo_history(spark, tables_dir),
                                        tables.language_history(spark, tables_dir))


def daily_snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: batches, repo rows, distinct repos, repeats and language rows."""
    _ready(spark)
    return quality.daily_snapshot_counts(tables.repo_history(spark, tables_dir),
                                         tables.language_history(spark, tables_dir))


def language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored language row's share recomputed from bytes."""
    _ready(spark)
    return quality.language_share(tables.language_history(spark, tables_dir))


def language_share_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language batch: stored share total and largest share error."""
    _ready(spark)
    return quality.language_share_consistency(tables.language_history(spark, tables_dir))


def dedupe_repo_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the repo history without exact repeated rows; return it."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "dedupe_repo_snapshots", languages=False)
    store.repos.rewrite(quality.dedupe)
    return store.repo_history()


def dedupe_language_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the language history without exact repeated rows; return it."""
    _ready(spark)
    store = _seeded_store(spark, tables_dir, "dedupe_language_snapshots", repos=False)
    store.languages.rewrite(quality.dedupe)
    return store.language_history()


# History analytics ---------------------------------------------------------------

def star_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star change between consecutive snapshots of every repo."""
    _ready(spark)
    return history.star_deltas(tables.repo_history(spark, tables_dir))


def daily_star_gain_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest star gains per day."""
    _ready(spark)
    return history.daily_star_gain_leaders(tables.repo_history(spark, tables_dir))


def topic_growth_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest 30-day star gains per finding topic."""
    _ready(spark)
    return history.topic_growth_leaders(tables.repo_history(spark, tables_dir))


def repo_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each repo's descriptive attributes."""
    _ready(spark)
    return history.repo_attribute_history(tables.repo_history(spark, tables_dir))


def renamed_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rename or transfer seen in the history."""
    _ready(spark)
    return history.renamed_repos(tables.repo_history(spark, tables_dir))


def archive_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the archived flag."""
    _ready(spark)
    return history.archive_transitions(tables.repo_history(spark, tables_dir))


def repo_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, snapshots, days and topics per repo."""
    _ready(spark)
    return history.repo_presence(tables.repo_history(spark, tables_dir))


def dropped_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repos not seen on the newest day of the history."""
    _ready(spark)
    return history.dropped_repos(tables.repo_history(spark, tables_dir))


def repos_as_of(spark: SparkSession, tables_dir: str, at="2024-04-01 00:00:00") -> DataFrame:
    """Current repos as they stood at a past moment."""
    _ready(spark)
    return history.repos_as_of(tables.repo_history(spark, tables_dir), at)


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repos whose tier changed between first and newest snapshot."""
    _ready(spark)
    return history.tier_transitions(tables.repo_history(spark, tables_dir))


def new_repos_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repos entering the results per day and first topic."""
    _ready(spark)
    return history.new_repos_by_day(tables.repo_history(spark, tables_dir))


def language_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share change of each repo language between first and latest sighting."""
    _ready(spark)
    return history.language_share_shift(tables.language_history(spark, tables_dir))


def language_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and language: repos using it and bytes held."""
    _ready(spark)
    return history.language_daily_usage(tables.language_history(spark, tables_dir))


def weekly_topic_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly star gain of current repos per finding topic."""
    _ready(spark)
    return history.weekly_topic_growth(tables.repo_history(spark, tables_dir))


def language_share_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language use and star-weighted share per finding topic."""
    _ready(spark)
    return marts.language_share_by_topic(_current(spark, tables_dir), _current_languages(spark, tables_dir))


def daily_language_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language ranking at the end of every day of the history."""
    _ready(spark)
    return history.daily_language_ranking(tables.repo_history(spark, tables_dir),
                                          tables.language_history(spark, tables_dir))


def peak_growth_week(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Each repo's largest rise in stars within a week, and when it came."""
    _ready(spark)
    return growth.peak_growth_week(tables.repo_history(spark, tables_dir), window_days)


def repo_star_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repo's stars on each day since its first snapshot."""
    _ready(spark)
    return growth.repo_star_series(tables.repo_history(spark, tables_dir))


def language_popularity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how popular each language was, by the stars that its repos had then."""
    _ready(spark)
    return popularity.language_popularity_by_day(tables.repo_history(spark, tables_dir),
                                                 tables.language_history(spark, tables_dir))


def topic_search_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each topic's search contributes: repos found, credited to it, and found by no other."""
    _ready(spark)
    return search_yield.topic_search_yield(tables.search_results(spark, tables_dir))


def approx_distinct_over_spans(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Estimated distinct repos and owners over 7, 30 and 90 days, from stored daily summaries."""
    _ready(spark)
    root = warehouse or session.new_work_dir(spark, "approx_distinct_over_spans")
    return approx.approx_distinct_over_spans(tables.repo_history(spark, tables_dir), f"{root}/daily_distinct")


# Topics, catalog and sketches ------------------------------------------------------

def topic_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current repos and stars per topic tag."""
    _ready(spark)
    return topics.topic_frequency(_current(spark, tables_dir))


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of topic tags held together by current repos."""
    _ready(spark)
    return topics.topic_cooccurrence(_current(spark, tables_dir))


def language_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of languages used together in current repos."""
    _ready(spark)
    return topics.language_cooccurrence(_current(spark, tables_dir), _current_languages(spark, tables_dir))


def topic_clusters(spark: SparkSession, tables_dir: str, min_repos: int = 5) -> DataFrame:
    """Communities of topic tags that co-occur on enough current repos."""
    _ready(spark)
    session.checkpoint_root(spark)
    return topics.topic_clusters(_current(spark, tables_dir), min_repos)


def similar_repos_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten repos with the most similar topic tags for every current repo."""
    _ready(spark)
    session.checkpoint_root(spark)
    return topics.similar_repos_by_topic(_current(spark, tables_dir))


def _topic_list(spark, tables_dir):
    return extraction.parse_topic_list(tables.tracked_topics(spark, tables_dir))


def top_repos_per_topic(spark: SparkSession, tables_dir: str, per_topic: int = 50,
                        min_stars: int = 100) -> DataFrame:
    """Most-starred catalog repos per tracked topic."""
    _ready(spark)
    return catalog.top_repos_per_topic_report(latest_repo_snapshot(spark, tables_dir),
                                              _topic_list(spark, tables_dir), per_topic, min_stars)


def catalog_extract(spark: SparkSession, tables_dir: str, per_topic: int = 50, min_stars: int = 100,
                    batch_at="2024-07-01 08:00:00") -> DataFrame:
    """Whole repo extract against the catalog, each repo under its earliest topic."""
    _ready(spark)
    return catalog.catalog_extract(latest_repo_snapshot(spark, tables_dir), _topic_list(spark, tables_dir),
                                   per_topic, min_stars, batch_at)


def approx_distinct_owners_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct owners ever found by each topic."""
    _ready(spark)
    return approx.approx_distinct_owners_per_topic(tables.repo_history(spark, tables_dir))


def approx_star_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate star percentiles of current repos per language."""
    _ready(spark)
    return approx.approx_star_quantiles(_current(spark, tables_dir))


def approx_daily_distinct_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct repos snapshotted per day."""
    _ready(spark)
    return approx.approx_daily_distinct_repos(tables.repo_history(spark, tables_dir))


def merge_current_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the extracted repo rows into a current-state table; return the state."""
    _ready(spark)
    state = CurrentStateTable(spark, session.new_work_dir(spark, "merge_current_repos") + "/current_repos")
    state.ensure(tables.repo_history(spark, tables_dir))
    batch = extraction.extract_search_results(tables.search_results(spark, tables_dir)).drop("run_id")
    state.upsert(batch)
    return state.read()


# Streams ---------------------------------------------------------------------------

def _stream_root(spark, name, warehouse):
    """Where a stream keeps its result and its position: for good in a warehouse, else in a new folder."""
    return f"{warehouse.rstrip('/')}/{name}" if warehouse else session.new_work_dir(spark, name)


def incremental_snapshot_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream the landed payload files into both histories; return the repo history."""
    _ready(spark)
    from stargaze.streaming import ingest
    store = _seeded_store(spark, tables_dir, "incremental_snapshot_ingest", warehouse=warehouse)
    return ingest.incremental_snapshot_ingest(
        store, tables.table_glob(tables_dir, "search_results"),
        tables.table_glob(tables_dir, "language_results"), f"{store.root}/_stream_checkpoint")


def stream_language_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream landed payloads into language rows of accepted runs; return the rows written."""
    _ready(spark)
    from stargaze.streaming import ingest
    landing = SnapshotStore(spark, _stream_root(spark, "stream_language_ingest", warehouse))
    return ingest.stream_language_ingest(
        landing, tables.table_glob(tables_dir, "search_results"),
        tables.table_glob(tables_dir, "language_results"), f"{landing.root}/language_rows",
        f"{landing.root}/_stream_checkpoint")


def stream_latest_repos(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream the repo history into a current-state table; return the final state."""
    _ready(spark)
    from stargaze.streaming import state as state_stream
    root = _stream_root(spark, "stream_latest_repos", warehouse)
    table = CurrentStateTable(spark, f"{root}/current_repos")
    return state_stream.stream_latest_repos(spark, tables.table_glob(tables_dir, "repo_snapshots"),
                                            table, f"{root}/_stream_checkpoint")


def hourly_landing_counts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream landed files into per-hour arrival counts; return the counts."""
    _ready(spark)
    from stargaze.streaming import monitor
    root = _stream_root(spark, "hourly_landing_counts", warehouse)
    return monitor.hourly_landing_counts(spark, tables.table_glob(tables_dir, "search_results"),
                                         tables.table_glob(tables_dir, "language_results"),
                                         f"{root}/counts", f"{root}/_stream_checkpoint")


def stream_rejected_payloads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream bad search payloads into a quarantine table; return its rows."""
    _ready(spark)
    from stargaze.streaming import monitor
    root = _stream_root(spark, "stream_rejected_payloads", warehouse)
    return monitor.stream_rejected_payloads(spark, tables.table_glob(tables_dir, "search_results"),
                                            f"{root}/quarantine", f"{root}/_stream_checkpoint")


def stream_complete_runs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream landed search responses; return the runs whose every configured topic has landed."""
    _ready(spark)
    from stargaze.streaming import completeness
    root = _stream_root(spark, "stream_complete_runs", warehouse)
    return completeness.stream_complete_runs(spark, tables.table_glob(tables_dir, "search_results"),
                                             _topic_list(spark, tables_dir), f"{root}/landed_topics",
                                             f"{root}/_stream_checkpoint")


def traction_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Star growth of repos, languages and topics over the last days against as many before."""
    _ready(spark)
    return traction.traction_report(tables.repo_history(spark, tables_dir), _current(spark, tables_dir, as_of),
                                    _current_languages(spark, tables_dir), as_of, days)


# Learned views -----------------------------------------------------------------------

def star_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast stars at each repo's newest snapshot from its earlier trend."""
    _ready(spark)
    return models.star_forecast(tables.repo_history(spark, tables_dir))


def archive_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each current repo is archived within 30 days."""
    _ready(spark)
    session.checkpoint_root(spark)
    return models.archive_risk_model(tables.repo_history(spark, tables_dir))


def language_mix_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical technology stacks: current repos clustered by language shares."""
    _ready(spark)
    session.checkpoint_root(spark)
    return models.language_mix_clusters(_current(spark, tables_dir), _current_languages(spark, tables_dir))
