"""Reading the stored and landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A path pattern for streaming a table, whether it is one Parquet file or a folder of them.

    File streams need a folder or a pattern, not a single file.
    """
    return f"{table_path(root, name)}*"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root` against its fixed schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def state_of(spark: SparkSession, root: str, names: list[str]) -> str:
    """A short text that changes whenever a file of these tables does; the files are listed, not opened."""
    files = spark.read.format("binaryFile").load([table_path(root, name) for name in names])
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return "-".join(str(value) for value in files.agg(F.count(F.lit(1)), F.sum(state)).first())


def repo_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_snapshots")


def language_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "language_snapshots")


def search_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_results")


def language_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "language_results")


def tracked_topics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_topics")
