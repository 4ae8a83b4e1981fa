"""Approximate distinct counts and quantiles, sketched with map-side partial aggregation.

HyperLogLog++ sketches (approx_count_distinct) and quantile summaries
(percentile_approx) are built per task and merged, so a topic or day that
holds a large share of the rows never has its values gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.repos import utc_day

# Relative standard error of the distinct-count sketches: 1%, so an error
# above 5% is a five-sigma event.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_owners_per_topic(history: DataFrame) -> DataFrame:
    """Per finding topic over the whole history: estimated distinct owners and exact rows."""
    return (history.where(F.col("source_topic").isNotNull()).groupBy("source_topic")
            .agg(F.approx_count_distinct("owner_login", DISTINCT_RSD).cast("double").alias("approx_owners"),
                 F.count(F.lit(1)).alias("rows")))


def approx_star_quantiles(current: DataFrame) -> DataFrame:
    """Per primary language: repo count and approximate 50th, 90th and 99th star percentiles."""
    q = F.percentile_approx("stars", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (current.groupBy("primary_language")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("primary_language", "n",
                    F.col("__q")[0].cast("long").alias("p50"),
                    F.col("__q")[1].cast("long").alias("p90"),
                    F.col("__q")[2].cast("long").alias("p99")))


def approx_daily_distinct_repos(history: DataFrame) -> DataFrame:
    """Per UTC day: estimated distinct repos snapshotted and exact stored rows."""
    return (history.groupBy(utc_day().alias("day"))
            .agg(F.approx_count_distinct("repo_id", DISTINCT_RSD).cast("double").alias("approx_repos"),
                 F.count(F.lit(1)).alias("rows")))


# Exact answers, for checking the estimates within their allowed error.

EXACT_DISTINCT_OWNERS_PER_TOPIC_SQL = """
select source_topic, count(distinct owner_login) as owners, count(*) as rows
from repo_snapshots where source_topic is not null group by source_topic
"""

EXACT_DAILY_DISTINCT_REPOS_SQL = """
select cast(snapshot_at as date) as day, count(distinct repo_id) as repos, count(*) as rows
from repo_snapshots group by 1
"""


# Distinct counts over any span of days, from stored daily summaries ----------------

#: Sketches of 2**14 counters: a relative standard error below 1%.
SKETCH_LOG_SIZE = 14
SPANS = (7, 30, 90)
SUMMARIES = "day date, repos binary, owners binary, rows bigint"


def summarize_days(history: DataFrame, path: str) -> None:
    """Store one summary per day of `history`: its rows, and mergeable sketches of its repos and owners.

    Only days that have rows in `history` are replaced, so after a day was
    loaded again, its rows alone are enough.
    """
    summaries = history.groupBy(F.to_date("snapshot_at").alias("day")).agg(
        F.hll_sketch_agg("repo_id", SKETCH_LOG_SIZE).alias("repos"),
        F.hll_sketch_agg("owner_login", SKETCH_LOG_SIZE).alias("owners"), F.count(F.lit(1)).alias("rows"))
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def distinct_over_spans(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Estimated distinct repos and owners, and exact rows, of the `spans` days that end with each calendar day.

    A day's summary goes to every span that it lies in: the work grows with the
    calendar, not with the history.
    """
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    spark = summaries.sparkSession
    sizes = spark.createDataFrame([(span,) for span in spans], "span_days int")
    lies_in = F.explode(F.sequence("day", F.least(F.date_add("day", F.col("span_days") - 1), F.lit(last).cast("date"))))
    merged = (summaries.join(sizes).select("span_days", "repos", "owners", "rows", lies_in.alias("day"))
              .groupBy("day", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("repos")).cast("double").alias("approx_repos"),
                                               F.hll_sketch_estimate(F.hll_union_agg("owners")).cast("double").alias("approx_owners"),
                                               F.sum("rows").alias("rows")))
    days = spark.range(1).where(F.lit(first).isNotNull()).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")).join(sizes)
    return (days.join(merged, ["day", "span_days"], "left")
            .na.fill(0, ["approx_repos", "approx_owners", "rows"]))


def approx_distinct_over_spans(history: DataFrame, path: str) -> DataFrame:
    """Store the daily summaries of a history under `path`, and answer every span from them alone."""
    summarize_days(history, path)
    return distinct_over_spans(history.sparkSession.read.schema(SUMMARIES).parquet(path))

