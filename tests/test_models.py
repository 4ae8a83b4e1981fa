"""Learned views: held-out accuracy, no look-ahead, and complete scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stargaze import jobs, session
from stargaze.plans import models, staging
from stargaze.sources import tables

from conftest import tables_dir


def _median_errors(history):
    forecast = models.star_forecast(history)
    joined = (models.star_forecast_actuals(history, forecast)
              .join(models.star_forecast_baseline(history), "repo_id"))
    rel = lambda c: F.abs(F.col(c) - F.col("actual_stars")) / F.greatest(F.col("actual_stars"), F.lit(1))
    return joined.select(F.median(rel("predicted_stars")).alias("model"),
                         F.median(rel("baseline_stars")).alias("baseline"), F.count("*").alias("n")).first()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_forecast_beats_last_value(spark, folder):
    session.configure(spark)
    errors = _median_errors(tables.repo_history(spark, tables_dir(folder)))
    assert errors.n > 0
    assert errors.model <= 0.025
    assert errors.model <= errors.baseline


def test_star_forecast_uses_only_rows_before_cutoff(spark):
    session.configure(spark)
    history = tables.repo_history(spark, tables_dir("sf0.01"))
    cutoff = F.lit(models.DEFAULT_CUTOFF).cast("timestamp_ntz")
    # Stars after the cutoff replaced by a made-up constant: forecasts must not move.
    blinded = history.withColumn("stars", F.when(F.col("snapshot_at") >= cutoff, F.lit(1)).otherwise(F.col("stars")))
    a = {r.repo_id: r.predicted_stars for r in models.star_forecast(history).collect()}
    b = {r.repo_id: r.predicted_stars for r in models.star_forecast(blinded).collect()}
    assert a == b


def test_archive_risk_scores_every_current_repo(spark):
    root = tables_dir("sf0.01")
    scored = jobs.archive_risk_model(spark, root).collect()
    current = staging.current_repos(tables.repo_history(spark, root)).select("repo_id").collect()
    assert sorted(r.repo_id for r in scored) == sorted(r.repo_id for r in current)
    assert all(0.0 <= r.archive_risk <= 1.0 for r in scored)


def test_archive_labels_cover_each_archiving_and_leave_out_the_last_days(spark):
    # Active on 1 January, archived on the 10th, active on the 20th, archived on the 25th, active from 1 March on.
    days = [("2024-01-01", False), ("2024-01-10", True), ("2024-01-20", False), ("2024-01-25", True),
            ("2024-03-01", False), ("2024-03-20", False), ("2024-03-31", False)]
    daily = spark.createDataFrame([(1, day, archived) for day, archived in days],
                                  "repo_id bigint, day string, is_archived boolean").withColumn("day", F.to_date("day"))
    for name in models.RISK_FEATURES:
        daily = daily.withColumn(name, F.lit(0.0))
    labelled = models.archive_training_set(daily, 30).select(F.col("day").cast("string"), "label")
    assert {tuple(r) for r in labelled.collect()} == {("2024-01-01", 1.0), ("2024-01-20", 1.0), ("2024-03-01", 0.0)}


def test_archive_risk_holdout_auc(spark):
    session.configure(spark)
    session.checkpoint_root(spark)
    history = tables.repo_history(spark, tables_dir("sf0.1"))
    assert models.archive_model_holdout_auc(history, "2024-05-01") > 0.6


def test_language_clusters_cover_repos_with_languages(spark):
    root = tables_dir("sf0.01")
    clusters = jobs.language_mix_clusters(spark, root).collect()
    current = staging.current_repos(tables.repo_history(spark, root))
    langs = staging.current_languages(tables.language_history(spark, root))
    expected = {r.repo_id for r in langs.join(current, "repo_id", "left_semi").select("repo_id").distinct().collect()}
    assert sorted(r.repo_id for r in clusters) == sorted(expected)
    sizes = {}
    for r in clusters:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(r.cluster_size == sizes[r.cluster] for r in clusters)
