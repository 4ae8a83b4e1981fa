"""Cut lineage between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the session's checkpoint folder and read from there.

    Its shuffle files are of no more use then and are removed at once, so that
    an operator's steps don't add up on the executors' disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(_CLEANUP, before)
