"""Which extraction runs are complete: every configured topic has landed a response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze import schemas
from stargaze.plans import extraction
from stargaze.streaming.ingest import load_batches
from stargaze.streaming.landing import file_stream

LANDED_TOPICS = "run_id bigint, topic string, first_landed timestamp_ntz, bad boolean, load_id string"


def landed_topics(search: DataFrame) -> DataFrame:
    """Per run and topic: when its first response landed, and whether any response was bad."""
    judged = extraction.judge_search_payloads(search)
    return judged.groupBy("run_id", "topic").agg(F.min("landed_at").alias("first_landed"),
                                                 F.max(F.col("reason").isNotNull()).alias("bad"))


def complete_runs(landed: DataFrame, topics: DataFrame) -> DataFrame:
    """The runs that have all of `topics`, when each became complete, and whether it is accepted.

    `landed` may hold several rows for a run and topic, from different batches.
    Any bad response rejects a run, also one of another topic or after it was complete.
    """
    wanted = topics.select("topic").distinct()
    count = wanted.count()
    merged = landed.groupBy("run_id", "topic").agg(F.min("first_landed").alias("first_landed"), F.max("bad").alias("bad"))
    marked = merged.join(wanted.withColumn("listed", F.lit(True)), "topic", "left")
    runs = marked.groupBy("run_id").agg(F.count("listed").alias("found"), F.max(F.when(F.col("listed"), F.col("first_landed")))
                                        .alias("complete_at"), (~F.max("bad")).alias("accepted"))
    return runs.where((F.col("found") == count) & (F.lit(count) > 0)).select("run_id", "complete_at", "accepted")


def stream_complete_runs(spark: SparkSession, search_path: str, topics: DataFrame, landed_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every waiting search file, then return the complete runs.

    The stream's state is a table with a row per batch, run and topic, small
    beside the responses. A batch only adds its own rows, in a folder named
    after it that a retry overwrites, so neither batch boundaries nor restarts
    nor late files matter: minima and maxima over all rows stay the same.
    """
    stream = file_stream(spark, search_path, schemas.SEARCH_RESULTS, max_files_per_trigger)

    def add(batch: DataFrame, load_id: str) -> None:
        (landed_topics(batch).withColumn("load_id", F.lit(load_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(landed_path))

    spark.createDataFrame([], LANDED_TOPICS).write.mode("append").parquet(landed_path)
    load_batches(stream, checkpoint, add)
    return complete_runs(spark.read.schema(LANDED_TOPICS).parquet(landed_path), topics)


# Equivalent SQL, run by the tests against the same tables ------------------------

COMPLETE_RUNS_SQL = f"""with {extraction.JUDGED_SEARCH_CTE_SQL},
wanted as (select topic from ({extraction.PARSE_TOPIC_LIST_SQL})),
runs as (select run_id, count(reason) = 0 as accepted from judged group by run_id),
firsts as (
  select run_id, topic, min(landed_at) as landed_at from judged where topic in (select topic from wanted) group by all
)
select f.run_id, max(f.landed_at) as complete_at, any_value(r.accepted) as accepted
from firsts f join runs r using (run_id)
group by f.run_id having count(*) = (select count(*) from wanted)
"""
