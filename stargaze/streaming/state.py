"""Streaming upsert of the newest row of every repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stargaze import schemas
from stargaze.sources.current_state import CurrentStateTable
from stargaze.streaming.landing import file_stream
from stargaze.streaming.ingest import load_batches


def stream_latest_repos(spark: SparkSession, history_path: str, state: CurrentStateTable, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the repo history as a file stream and upsert each micro-batch into `state`.

    Rows may arrive older than rows already seen, and repeated; the upsert
    keeps the newest row per repo, so the final state is the same for any
    batch boundaries and after a restart from the checkpoint.
    """
    state.ensure()
    stream = file_stream(spark, history_path, schemas.REPO_SNAPSHOTS, max_files_per_trigger)

    load_batches(stream, checkpoint, lambda batch, load_id: state.upsert(batch))
    return state.read()
