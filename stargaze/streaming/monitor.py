"""Streaming monitors of the landing folders: arrival counts and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze import schemas
from stargaze.plans import extraction
from stargaze.streaming.ingest import run_to_completion
from stargaze.streaming.landing import file_stream, landed_stream

HOURLY_COUNTS = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("hour_start", T.TimestampNTZType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("files", T.LongType(), True),
])


def hourly_landing_counts(spark: SparkSession, search_path: str, lookup_path: str, output_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files per source, hour of arrival and status, kept up to date by a stream.

    The counts live in the stream's state store (restored from the
    checkpoint); there is no watermark, so a file landing late still counts
    in the hour it landed. Every micro-batch rewrites the small result table.
    """
    stream = landed_stream(spark, search_path, lookup_path, max_files_per_trigger)
    hour = F.date_trunc("hour", F.col("landed_at").cast("timestamp")).cast("timestamp_ntz")
    counts = (stream.groupBy(F.col("kind").alias("source"), hour.alias("hour_start"), "status")
              .agg(F.count(F.lit(1)).alias("files")))

    def each(batch: DataFrame, epoch_id: int) -> None:
        batch.select(*HOURLY_COUNTS.fieldNames()).write.mode("overwrite").parquet(output_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.schema(HOURLY_COUNTS).parquet(output_path)


def stream_rejected_payloads(spark: SparkSession, search_path: str, output_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every bad search payload, with its reason, to a quarantine table as it lands.

    Each payload is judged on its own, so this is a stateless stream into the
    exactly-once file sink.
    """
    stream = file_stream(spark, search_path, schemas.SEARCH_RESULTS, max_files_per_trigger)
    rejected = extraction.rejected_search_payloads(stream)
    query = (rejected.writeStream.format("parquet").option("path", output_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)
    schema = T.StructType([f for f in rejected.schema.fields])
    return spark.read.schema(schema).parquet(output_path)


HOURLY_LANDING_COUNTS_SQL = """
select 'search' as source, date_trunc('hour', landed_at) as hour_start, status, count(*) as files
from search_results group by all
union all
select 'language', date_trunc('hour', landed_at), status, count(*) from language_results group by all
"""
