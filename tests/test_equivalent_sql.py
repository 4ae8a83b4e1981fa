"""Each job against its equivalent SQL, on the sample tables and the dirty copy."""

from __future__ import annotations

import pytest

from stargaze import jobs
from stargaze.streaming import completeness, monitor
from stargaze.plans import (catalog, extraction, growth, history, marts, popularity, quality, refresh, reports, search_yield,
                            staging, thinning, topics, traction, withdrawal)

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir

CASES = {
    "latest_repo_snapshot": (jobs.latest_repo_snapshot, staging.LATEST_REPO_SNAPSHOT_SQL),
    "current_repos": (jobs.current_repos, staging.CURRENT_REPOS_SQL),
    "current_languages": (jobs.current_languages, staging.CURRENT_LANGUAGES_SQL),
    "repos_on_day": (jobs.repos_on_day, staging.REPOS_ON_DAY_SQL),
    "repo_language_diversity": (jobs.repo_language_diversity, marts.REPO_LANGUAGE_DIVERSITY_SQL),
    "trending_repos_mart_view": (jobs.trending_repos_mart_view, marts.TRENDING_REPOS_MART_SQL),
    "language_trends_mart_view": (jobs.language_trends_mart_view, marts.LANGUAGE_TRENDS_MART_SQL),
    "summary_stats": (jobs.summary_stats, reports.SUMMARY_STATS_SQL),
    "top_repos": (jobs.top_repos, reports.TOP_REPOS_SQL),
    "tier_distribution": (jobs.tier_distribution, reports.TIER_DISTRIBUTION_SQL),
    "all_repos": (jobs.all_repos, reports.ALL_REPOS_SQL),
    "topic_options": (jobs.topic_options, reports.TOPIC_OPTIONS_SQL),
    "repos_for_topic": (jobs.repos_for_topic, reports.REPOS_FOR_TOPIC_SQL),
    "engagement": (jobs.engagement, reports.ENGAGEMENT_SQL),
    "language_overview": (jobs.language_overview, reports.LANGUAGE_OVERVIEW_SQL),
    "owner_summary": (jobs.owner_summary, reports.OWNER_SUMMARY_SQL),
    "topic_summary": (jobs.topic_summary, reports.TOPIC_SUMMARY_SQL),
    "license_breakdown": (jobs.license_breakdown, reports.LICENSE_BREAKDOWN_SQL),
    "repos_without_languages": (jobs.repos_without_languages, reports.REPOS_WITHOUT_LANGUAGES_SQL),
    "inactive_repos": (jobs.inactive_repos, reports.INACTIVE_REPOS_SQL),
    "parse_topic_list": (jobs.parse_topic_list, extraction.PARSE_TOPIC_LIST_SQL),
    "extract_search_results": (jobs.extract_search_results, extraction.EXTRACT_SEARCH_RESULTS_SQL),
    "extract_languages": (jobs.extract_languages, extraction.EXTRACT_LANGUAGES_SQL),
    "rejected_search_payloads": (jobs.rejected_search_payloads, extraction.REJECTED_SEARCH_PAYLOADS_SQL),
    "failed_language_lookups": (jobs.failed_language_lookups, extraction.FAILED_LANGUAGE_LOOKUPS_SQL),
    "search_hits": (jobs.search_hits, extraction.SEARCH_HITS_SQL),
    "late_landings": (jobs.late_landings, extraction.LATE_LANDINGS_SQL),
    "run_overview": (jobs.run_overview, extraction.RUN_OVERVIEW_SQL),
    "load_repo_snapshots": (jobs.load_repo_snapshots, refresh.LOAD_REPO_SNAPSHOTS_SQL),
    "load_language_snapshots": (jobs.load_language_snapshots, refresh.LOAD_LANGUAGE_SNAPSHOTS_SQL),
    "extract_and_load": (jobs.extract_and_load, refresh.EXTRACT_AND_LOAD_SQL),
    "daily_refresh": (jobs.daily_refresh, refresh.DAILY_REFRESH_SQL),
    "trending_repos_mart": (jobs.trending_repos_mart, marts.TRENDING_REPOS_MART_SQL),
    "language_trends_mart": (jobs.language_trends_mart, marts.LANGUAGE_TRENDS_MART_SQL),
    "export_marts": (jobs.export_marts, refresh.EXPORT_MARTS_SQL),
    "raw_not_null_checks": (jobs.raw_not_null_checks, quality.NOT_NULL_CHECKS_SQL),
    "repeated_rows_by_day": (jobs.repeated_rows_by_day, quality.REPEATED_ROWS_BY_DAY_SQL),
    "daily_snapshot_counts": (jobs.daily_snapshot_counts, quality.DAILY_SNAPSHOT_COUNTS_SQL),
    "language_share": (jobs.language_share, quality.LANGUAGE_SHARE_SQL),
    "language_share_consistency": (jobs.language_share_consistency, quality.LANGUAGE_SHARE_CONSISTENCY_SQL),
    "dedupe_repo_snapshots": (jobs.dedupe_repo_snapshots, quality.DEDUPE_REPO_SNAPSHOTS_SQL),
    "dedupe_language_snapshots": (jobs.dedupe_language_snapshots, quality.DEDUPE_LANGUAGE_SNAPSHOTS_SQL),
    "star_deltas": (jobs.star_deltas, history.STAR_DELTAS_SQL),
    "daily_star_gain_leaders": (jobs.daily_star_gain_leaders, history.DAILY_STAR_GAIN_LEADERS_SQL),
    "topic_growth_leaders": (jobs.topic_growth_leaders, history.TOPIC_GROWTH_LEADERS_SQL),
    "repo_attribute_history": (jobs.repo_attribute_history, history.REPO_ATTRIBUTE_HISTORY_SQL),
    "renamed_repos": (jobs.renamed_repos, history.RENAMED_REPOS_SQL),
    "archive_transitions": (jobs.archive_transitions, history.ARCHIVE_TRANSITIONS_SQL),
    "repo_presence": (jobs.repo_presence, history.REPO_PRESENCE_SQL),
    "dropped_repos": (jobs.dropped_repos, history.DROPPED_REPOS_SQL),
    "repos_as_of": (jobs.repos_as_of, history.REPOS_AS_OF_SQL),
    "tier_transitions": (jobs.tier_transitions, history.TIER_TRANSITIONS_SQL),
    "new_repos_by_day": (jobs.new_repos_by_day, history.NEW_REPOS_BY_DAY_SQL),
    "language_share_shift": (jobs.language_share_shift, history.LANGUAGE_SHARE_SHIFT_SQL),
    "language_daily_usage": (jobs.language_daily_usage, history.LANGUAGE_DAILY_USAGE_SQL),
    "daily_language_ranking": (jobs.daily_language_ranking, history.DAILY_LANGUAGE_RANKING_SQL),
    "topic_frequency": (jobs.topic_frequency, topics.TOPIC_FREQUENCY_SQL),
    "topic_cooccurrence": (jobs.topic_cooccurrence, topics.TOPIC_COOCCURRENCE_SQL),
    "language_cooccurrence": (jobs.language_cooccurrence, topics.LANGUAGE_COOCCURRENCE_SQL),
    "topic_clusters": (jobs.topic_clusters, topics.TOPIC_CLUSTERS_SQL),
    "top_repos_per_topic": (jobs.top_repos_per_topic, catalog.TOP_REPOS_PER_TOPIC_SQL),
    "catalog_extract": (jobs.catalog_extract, catalog.CATALOG_EXTRACT_SQL),
    "merge_current_repos": (jobs.merge_current_repos, extraction.MERGE_CURRENT_REPOS_SQL),
    "weekly_topic_growth": (jobs.weekly_topic_growth, history.WEEKLY_TOPIC_GROWTH_SQL),
    "language_share_by_topic": (jobs.language_share_by_topic, marts.LANGUAGE_SHARE_BY_TOPIC_SQL),
    "incremental_snapshot_ingest": (jobs.incremental_snapshot_ingest, refresh.LOAD_REPO_SNAPSHOTS_SQL),
    "stream_language_ingest": (jobs.stream_language_ingest, extraction.EXTRACT_LANGUAGES_SQL),
    "stream_latest_repos": (jobs.stream_latest_repos, staging.LATEST_REPO_SNAPSHOT_SQL),
    "hourly_landing_counts": (jobs.hourly_landing_counts, monitor.HOURLY_LANDING_COUNTS_SQL),
    "stream_complete_runs": (jobs.stream_complete_runs, completeness.COMPLETE_RUNS_SQL),
    "peak_growth_week": (jobs.peak_growth_week, growth.PEAK_GROWTH_WEEK_SQL),
    "repo_star_series": (jobs.repo_star_series, growth.REPO_STAR_SERIES_SQL),
    "language_popularity_by_day": (jobs.language_popularity_by_day, popularity.LANGUAGE_POPULARITY_BY_DAY_SQL),
    "topic_search_yield": (jobs.topic_search_yield, search_yield.TOPIC_SEARCH_YIELD_SQL),
    "traction_report": (jobs.traction_report, traction.TRACTION_REPORT_SQL),
    "thin_histories": (jobs.thin_histories, thinning.THIN_HISTORIES_SQL),
    "withdraw_run": (jobs.withdraw_run, withdrawal.WITHDRAW_RUN_SQL),
    "mart_change_feed": (jobs.mart_change_feed, refresh.MART_CHANGE_FEED_SQL),
    "stream_rejected_payloads": (jobs.stream_rejected_payloads, extraction.REJECTED_SEARCH_PAYLOADS_SQL),
}

ORDERED = {"top_repos", "all_repos", "topic_options", "language_overview", "repos_for_topic"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, name, folder):
    job, sql = CASES[name]
    root = tables_dir(folder)
    actual = rows_of_spark(job(spark, root))
    expected = rows_of_sql(duck_for(root), sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
