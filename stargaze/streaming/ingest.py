"""Streaming ingestion of landed payload files.

Each micro-batch is handed to the same loader as a batch load: payloads are
landed, and every day (or run) they touch is rebuilt from everything landed
for it. The micro-batch only tells which days or runs to rebuild, so the end
state is the same for any batch boundaries, for files that land late, and
after a stop and restart from the stream checkpoint; no state store is
needed. A load is named after its stream, whose id is kept in the checkpoint,
and its epoch: a retried epoch overwrites its own landed files, and never
those of another stream.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stargaze.plans import extraction
from stargaze.sources.history_store import SnapshotStore, rows_of_runs
from stargaze.streaming.landing import landed_stream, split_envelope

RUN_PARTITION = "run_partition"


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def load_batches(stream: DataFrame, checkpoint: str, load: Callable[[DataFrame, str], None]) -> None:
    """Hand every waiting micro-batch and its load id to `load`, then stop."""
    started = Future()

    def each(batch: DataFrame, epoch_id: int) -> None:
        load(batch, f"{started.result().id}-{epoch_id}")

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    started.set_result(query)
    run_to_completion(query)


def incremental_snapshot_ingest(store: SnapshotStore, search_path: str, lookup_path: str,
                                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file into both histories, then stop; return the repo history.

    Restartable: a new call with the same checkpoint resumes after the last
    completed micro-batch.
    """
    spark = store.spark
    stream = landed_stream(spark, search_path, lookup_path, max_files_per_trigger)

    def load(batch: DataFrame, load_id: str) -> None:
        batch = batch.persist()
        try:
            search, lookups = split_envelope(batch)
            store.load(search, lookups, load_id)
        finally:
            batch.unpersist()

    load_batches(stream, checkpoint, load)
    return store.repo_history()


LANGUAGE_OUTPUT = T.StructType(
    [T.StructField(n, t, True) for n, t in
     [("run_id", T.LongType()), ("repo_id", T.LongType()), ("full_name", T.StringType()),
      ("language", T.StringType()), ("bytes", T.LongType()), ("pct", T.DoubleType()),
      ("snapshot_at", T.TimestampNTZType())]]
    + [T.StructField(RUN_PARTITION, T.LongType(), True)])


def read_language_output(spark: SparkSession, path: str) -> DataFrame:
    """The written language rows; a rebuilt run that yields no rows leaves only a placeholder."""
    try:
        rows = spark.read.schema(LANGUAGE_OUTPUT).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LANGUAGE_OUTPUT).drop(RUN_PARTITION)
    return rows.where(F.col("language").isNotNull()).drop(RUN_PARTITION)


def rebuild_language_runs(landing: SnapshotStore, runs: DataFrame, output_path: str) -> None:
    """Recompute the language rows of `runs` from everything landed and overwrite their partitions.

    Every rebuilt run also gets one placeholder row (NULL language), so a run
    that has become rejected replaces its old rows with nothing.
    """
    search = rows_of_runs(landing.landed_search(), runs).drop("snapshot_date", "load_id")
    lookups = rows_of_runs(landing.landed_lookups(), runs).drop("snapshot_date", "load_id")
    repos = extraction.extract_search_results(search)
    rows = extraction.extract_languages(repos, lookups)
    markers = runs.distinct().select(
        "run_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in LANGUAGE_OUTPUT.fields
                    if f.name not in ("run_id", RUN_PARTITION)])
    out = rows.unionByName(markers).withColumn(RUN_PARTITION, F.col("run_id"))
    (out.hint("rebalance", RUN_PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_PARTITION).parquet(output_path))


def stream_language_ingest(landing: SnapshotStore, search_path: str, lookup_path: str, output_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Language rows of accepted runs as payload files land; return the written rows.

    A lookup produces rows only once the landed search payloads of its run
    accept it; when a later payload changes a run's verdict, the run's rows
    are rebuilt, so each row ends up written exactly once.
    """
    spark = landing.spark
    stream = landed_stream(spark, search_path, lookup_path, max_files_per_trigger)

    def load(batch: DataFrame, load_id: str) -> None:
        batch = batch.persist()
        try:
            search, lookups = split_envelope(batch)
            landing.land(search, lookups, load_id)
            rebuild_language_runs(landing, batch.select("run_id"), output_path)
        finally:
            batch.unpersist()

    load_batches(stream, checkpoint, load)
    return read_language_output(spark, output_path)
