"""Landed payload files read as one Structured Streaming source.

Search responses and language lookups land as Parquet files in two folders.
Both are read as file streams with fixed schemas and unioned into one
envelope, so a single query (one writer) sees every landed file in order of
arrival; each micro-batch is split back into its two kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze import schemas

ENVELOPE = ["kind", "id", "run_id", "topic", "topic_position", "full_name", "status",
            "snapshot_at", "landed_at", "body"]


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_stream(spark: SparkSession, search_path: str, lookup_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landed folders as one stream of envelope rows."""
    search = file_stream(spark, search_path, schemas.SEARCH_RESULTS, max_files_per_trigger)
    lookups = file_stream(spark, lookup_path, schemas.LANGUAGE_RESULTS, max_files_per_trigger)
    s = search.select(F.lit("search").alias("kind"), F.col("payload_id").alias("id"), "run_id", "topic",
                      "topic_position", F.lit(None).cast("string").alias("full_name"), "status",
                      "snapshot_at", "landed_at", "body")
    lk = lookups.select(F.lit("language").alias("kind"), F.col("lookup_id").alias("id"), "run_id",
                        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("topic_position"),
                        "full_name", "status", "snapshot_at", "landed_at", "body")
    return s.unionByName(lk)


def split_envelope(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A micro-batch of envelope rows back as (search payloads, language lookups)."""
    search = batch.where(F.col("kind") == "search").select(
        F.col("id").alias("payload_id"), "run_id", "topic", "topic_position", "snapshot_at",
        "landed_at", "status", "body")
    lookups = batch.where(F.col("kind") == "language").select(
        F.col("id").alias("lookup_id"), "run_id", "full_name", "status", "snapshot_at", "landed_at", "body")
    return search, lookups
