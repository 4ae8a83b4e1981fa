"""Learned views of the histories: star forecasts, archive risk and language stacks.

All fitting runs on Spark: the star trend is a per-repo least-squares line
computed from partial sums (map-side aggregation, so a heavily polled repo is
reduced before any shuffle), and the classifier and clustering use Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.repos import timestamp_lit, utc_day
from stargaze.operators.latest import latest_per_key
from stargaze.plans import staging

DEFAULT_CUTOFF = "2024-06-16 00:00:00"


def _days(ts) -> F.Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col.cast("timestamp")).cast("double") / F.lit(86_400e6)


def star_forecast(history: DataFrame, cutoff=DEFAULT_CUTOFF, fit_days: float | None = None,
                  min_points: int = 3) -> DataFrame:
    """Forecast each repo's stars at its newest snapshot from snapshots before `cutoff`.

    The trend is the least-squares slope of stars over time through the
    repo's snapshots before the cutoff (only those of the last `fit_days`
    before it, when given), anchored at the last known stars. Repos need
    `min_points` distinct snapshot times before the cutoff and one at or
    after it.

    Times are measured from the cutoff, a constant, so the regression sums
    are one grouped aggregation over the history: partial sums are formed on
    the map side and a heavily polled repo is reduced before the shuffle.
    Nothing joins the history itself.
    """
    when = cutoff if not isinstance(cutoff, str) else dt.datetime.fromisoformat(cutoff)
    c = timestamp_lit(when)
    rows = history.select("repo_id", "snapshot_at", "stars").distinct()
    x = _days("snapshot_at") - _days(c)
    before = rows.where(F.col("snapshot_at") < c).withColumn("x", x)
    if fit_days is not None:
        before = before.where(F.col("x") >= -float(fit_days))
    y = F.col("stars").cast("double")
    fitted = before.groupBy("repo_id").agg(
        F.count_distinct("snapshot_at").alias("points"),
        F.max("snapshot_at").alias("last_at"),
        F.max_by("stars", "snapshot_at").alias("last_stars"),
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(y).alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * y).alias("sxy"))
    targets = (rows.where(F.col("snapshot_at") >= c).groupBy("repo_id")
               .agg(F.max("snapshot_at").alias("target_at")))
    n, sx, sy, sxx, sxy = (F.col(k) for k in ("n", "sx", "sy", "sxx", "sxy"))
    den = n * sxx - sx * sx
    slope = F.when(F.abs(den) > F.lit(1e-12), (n * sxy - sx * sy) / den).otherwise(F.lit(0.0))
    horizon = _days("target_at") - _days("last_at")
    predicted = F.greatest(F.col("last_stars") + slope * horizon, F.lit(0.0))
    return (fitted.where(F.col("points") >= min_points).join(targets, "repo_id", "inner")
            .select("repo_id", "target_at", predicted.cast("double").alias("predicted_stars")))


def star_forecast_actuals(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecasts next to the actual stars at the target time (for evaluation)."""
    actual = history.select("repo_id", F.col("snapshot_at").alias("target_at"),
                            F.col("stars").alias("actual_stars")).distinct()
    return forecast.join(actual, ["repo_id", "target_at"], "inner")


def star_forecast_baseline(history: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Last stars before the cutoff, as the naive forecast to beat."""
    c = timestamp_lit(cutoff if not isinstance(cutoff, str) else dt.datetime.fromisoformat(cutoff))
    last = latest_per_key(history.where(F.col("snapshot_at") < c).select("repo_id", "snapshot_at", "stars"),
                          ["repo_id"])
    return last.select("repo_id", F.col("stars").cast("double").alias("baseline_stars"))


# Archive risk ----------------------------------------------------------------------

RISK_FEATURES = ["days_since_push", "log_stars", "gain_30d", "issues_per_star", "forks_per_star",
                 "age_days", "is_fork_num"]


def _daily_features(history: DataFrame) -> DataFrame:
    """One row per repo and UTC day (its last snapshot of the day) with risk features."""
    rows = history.select("repo_id", "snapshot_at", "stars", "forks", "open_issues", "is_fork",
                          "is_archived", "created_at", "pushed_at").distinct()
    daily = latest_per_key(rows.withColumn("day", utc_day()), ["repo_id", "day"])
    by_day = Window.partitionBy("repo_id").orderBy(F.col("day").cast("timestamp").cast("long")) \
        .rangeBetween(-30 * 86400, -1)
    stars = F.col("stars").cast("double")
    return daily.select(
        "repo_id", "day", "snapshot_at", "is_archived",
        F.datediff("day", F.to_date("pushed_at")).cast("double").alias("days_since_push"),
        F.log1p(F.greatest(stars, F.lit(0.0))).alias("log_stars"),
        (stars - F.coalesce(F.first("stars").over(by_day), F.col("stars"))).cast("double").alias("gain_30d"),
        (F.col("open_issues") / F.greatest(stars, F.lit(1.0))).alias("issues_per_star"),
        (F.col("forks") / F.greatest(stars, F.lit(1.0))).alias("forks_per_star"),
        F.datediff("day", F.to_date("created_at")).cast("double").alias("age_days"),
        F.col("is_fork").cast("double").alias("is_fork_num"),
    )


def archive_training_set(daily: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Active repo-days, labelled 1 when the repo is archived on one of the next `horizon_days` days.

    `daily` holds one row per repo and day. The last `horizon_days` days are
    left out, as their outcome is not known in full yet.
    """
    day = F.col("day").cast("timestamp").cast("long")
    ahead = Window.partitionBy("repo_id").orderBy(day).rangeBetween(86400, horizon_days * 86400)
    archived = F.max(F.coalesce("is_archived", F.lit(False)).cast("double")).over(ahead)
    newest = daily.agg(F.max("day").alias("newest"))
    labelled = daily.withColumn("label", F.coalesce(archived, F.lit(0.0))).where(~F.col("is_archived"))
    return (labelled.join(F.broadcast(newest), F.datediff("newest", "day") >= horizon_days).drop("newest")
            .na.fill(0.0, RISK_FEATURES))


def fit_archive_model(training: DataFrame):
    """Fit a standardised logistic regression on the risk features (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw", handleInvalid="keep"),
              StandardScaler(inputCol="raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0001)]
    return Pipeline(stages=stages).fit(training)


def archive_risk_model(history: DataFrame, as_of=staging.DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    """Score every current repo with its probability of being archived within `horizon_days`."""
    from pyspark.ml.functions import vector_to_array

    daily = _daily_features(history).checkpoint()
    model = fit_archive_model(archive_training_set(daily, horizon_days))
    current = staging.current_repos(history, as_of).select("repo_id", "full_name")
    newest = latest_per_key(daily, ["repo_id"]).join(current, "repo_id", "inner")
    scored = model.transform(newest.na.fill(0.0, RISK_FEATURES))
    return scored.select("repo_id", "full_name", "days_since_push",
                         vector_to_array("probability")[1].alias("archive_risk"))


# Language stacks -------------------------------------------------------------------

def language_mix_clusters(current: DataFrame, current_langs: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster current repos by their language share vectors (k-means, Spark ML).

    Every language is a dimension; a repo's shares are normalised to sum to
    one. Only the language names and the k cluster centers reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    used = current_langs.join(current.select("repo_id"), "repo_id", "left_semi")
    names = sorted(r.language for r in used.where("language is not null").select("language").distinct().collect())
    if not names:
        return used.select("repo_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("cluster_size"),
                           F.lit("").alias("cluster_profile")).distinct()
    shares = used.groupBy("repo_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("language").isNotNull(),
                                                 F.struct("language", "language_pct")))).alias("share"),
        F.sum("language_pct").alias("total"))
    mix = F.transform(F.lit(names), lambda name: F.coalesce(
        F.try_divide(F.try_element_at("share", name), "total"), F.lit(0.0)))
    points = shares.select("repo_id", array_to_vector(mix).alias("features")).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    profiles = []
    for cluster, center in enumerate(model.clusterCenters()):
        largest = sorted(zip(-center, names))[:3]
        profiles.append((cluster, ", ".join(f"{name} {-share * 100:.0f}%" for share, name in largest
                                            if -share > 0.005)))
    clustered = model.transform(points).select("repo_id", "cluster")
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    described = sizes.join(current.sparkSession.createDataFrame(profiles, "cluster int, cluster_profile string"),
                           "cluster")
    return clustered.join(F.broadcast(described), "cluster").select("repo_id", "cluster", "cluster_size",
                                                                   "cluster_profile")


def archive_model_holdout_auc(history: DataFrame, split_day, horizon_days: int = 30) -> float:
    """Area under the ROC curve on repo-days after `split_day` of a model fitted on earlier days."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = archive_training_set(_daily_features(history).checkpoint(), horizon_days)
    split = F.lit(split_day if not isinstance(split_day, str) else dt.date.fromisoformat(split_day))
    model = fit_archive_model(data.where(F.col("day") < F.date_sub(split, horizon_days)))
    scored = model.transform(data.where(F.col("day") >= split))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
