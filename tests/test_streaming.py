"""Streams over landed files end where the batch jobs end, for any batching and across restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stargaze import jobs, session
from stargaze.plans import extraction, staging
from stargaze.sources import tables
from stargaze.sources.current_state import CurrentStateTable
from stargaze.sources.history_store import SnapshotStore
from stargaze.streaming import ingest, monitor
from stargaze.streaming import state as state_stream

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir

CHUNKS = 4


def _chunks(df, order_cols):
    numbered = df.withColumn("__chunk", F.ntile(CHUNKS).over(Window.orderBy(*order_cols)))
    return [numbered.where(F.col("__chunk") == i).drop("__chunk") for i in range(1, CHUNKS + 1)]


def _land(chunks, folder):
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.01")


def test_incremental_ingest_equals_batch_load_across_restart(spark, root):
    session.configure(spark)
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    search = _chunks(tables.search_results(spark, root), ["landed_at", "payload_id"])
    lookups = _chunks(tables.language_results(spark, root), ["landed_at", "lookup_id"])
    store = SnapshotStore(spark, f"{work}/store").ensure(tables.repo_history(spark, root),
                                                          tables.language_history(spark, root))
    ckpt = f"{work}/checkpoint"
    _land(search[:2], f"{work}/search")
    _land(lookups[:1], f"{work}/lookups")
    ingest.incremental_snapshot_ingest(store, f"{work}/search", f"{work}/lookups", ckpt, 1)
    _land(search[2:], f"{work}/search")
    _land(lookups[1:], f"{work}/lookups")
    repos = ingest.incremental_snapshot_ingest(store, f"{work}/search", f"{work}/lookups", ckpt, 1)

    batch_repos = jobs.load_repo_snapshots(spark, root)
    batch_langs = jobs.load_language_snapshots(spark, root)
    assert_same_rows(rows_of_spark(repos), rows_of_spark(batch_repos))
    assert_same_rows(rows_of_spark(store.language_history()), rows_of_spark(batch_langs))


def test_stream_language_ingest_equals_extract(spark, root):
    session.configure(spark)
    work = tempfile.mkdtemp(prefix="stream-langs-")
    # Lookups land before the search payloads of their runs.
    _land(_chunks(tables.language_results(spark, root), ["landed_at", "lookup_id"]), f"{work}/lookups")
    search = _chunks(tables.search_results(spark, root), ["landed_at", "payload_id"])
    landing = SnapshotStore(spark, f"{work}/landing")
    ckpt = f"{work}/checkpoint"
    _land(search[:1], f"{work}/search")
    ingest.stream_language_ingest(landing, f"{work}/search", f"{work}/lookups", f"{work}/out", ckpt, 1)
    _land(search[1:], f"{work}/search")
    got = ingest.stream_language_ingest(landing, f"{work}/search", f"{work}/lookups", f"{work}/out", ckpt, 1)
    expected = rows_of_sql(duck_for(root), extraction.EXTRACT_LANGUAGES_SQL)
    assert_same_rows(rows_of_spark(got), expected)


def test_stream_latest_repos_equals_latest_snapshot(spark, root):
    session.configure(spark)
    work = tempfile.mkdtemp(prefix="stream-latest-")
    history = tables.repo_history(spark, root)
    # Stored order is not time order: shuffle the chunks so older rows arrive late.
    chunks = _chunks(history.withColumn("__r", F.xxhash64("repo_id", "snapshot_at")), ["__r"])
    chunks = [c.drop("__r") for c in chunks]
    table = CurrentStateTable(spark, f"{work}/state", buckets=8)
    ckpt = f"{work}/checkpoint"
    _land(chunks[:2], f"{work}/history")
    state_stream.stream_latest_repos(spark, f"{work}/history", table, ckpt, 1)
    _land(chunks[2:], f"{work}/history")
    got = state_stream.stream_latest_repos(spark, f"{work}/history", table, ckpt, 1)
    expected = rows_of_sql(duck_for(root), staging.LATEST_REPO_SNAPSHOT_SQL)
    assert_same_rows(rows_of_spark(got), expected)


def test_quarantine_and_hourly_counts(spark, root):
    session.configure(spark)
    work = tempfile.mkdtemp(prefix="stream-monitor-")
    _land(_chunks(tables.search_results(spark, root), ["landed_at", "payload_id"]), f"{work}/search")
    _land(_chunks(tables.language_results(spark, root), ["landed_at", "lookup_id"]), f"{work}/lookups")
    quarantined = monitor.stream_rejected_payloads(spark, f"{work}/search", f"{work}/q", f"{work}/qc", 1)
    con = duck_for(root)
    assert_same_rows(rows_of_spark(quarantined), rows_of_sql(con, extraction.REJECTED_SEARCH_PAYLOADS_SQL))
    counts = monitor.hourly_landing_counts(spark, f"{work}/search", f"{work}/lookups", f"{work}/h",
                                           f"{work}/hc", 1)
    assert_same_rows(rows_of_spark(counts), rows_of_sql(con, monitor.HOURLY_LANDING_COUNTS_SQL))


def test_monitors_resume_from_their_checkpoints(spark, root):
    session.configure(spark)
    work = tempfile.mkdtemp(prefix="stream-monitor-restart-")
    search = _chunks(tables.search_results(spark, root), ["landed_at", "payload_id"])
    lookups = _chunks(tables.language_results(spark, root), ["landed_at", "lookup_id"])
    _land(search[:2], f"{work}/search")
    _land(lookups[:2], f"{work}/lookups")
    monitor.stream_rejected_payloads(spark, f"{work}/search", f"{work}/q", f"{work}/qc", 1)
    monitor.hourly_landing_counts(spark, f"{work}/search", f"{work}/lookups", f"{work}/h", f"{work}/hc", 1)
    _land(search[2:], f"{work}/search")
    _land(lookups[2:], f"{work}/lookups")
    quarantined = monitor.stream_rejected_payloads(spark, f"{work}/search", f"{work}/q", f"{work}/qc", 1)
    counts = monitor.hourly_landing_counts(spark, f"{work}/search", f"{work}/lookups", f"{work}/h", f"{work}/hc", 1)
    con = duck_for(root)
    assert_same_rows(rows_of_spark(quarantined), rows_of_sql(con, extraction.REJECTED_SEARCH_PAYLOADS_SQL))
    assert_same_rows(rows_of_spark(counts), rows_of_sql(con, monitor.HOURLY_LANDING_COUNTS_SQL))
