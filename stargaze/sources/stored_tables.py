"""Named tables in one lasting place, replaced in full and all together.

`stage` writes a table's new rows beside the current ones. `publish` then makes
all staged tables current with one small file, so that readers see either the
old tables or the new ones, never some of each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from stargaze.sources.versions import Versions


class StoredTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = Versions(spark, f"{self.root}/versions", [T.StructField("name", T.StringType()),
                                                                  T.StructField("generation", T.StringType()),
                                                                  T.StructField("made_from", T.StringType())])
        self._staged: dict[str, str] = {}

    def _current(self) -> dict[str, Row]:
        return {entry["name"]: entry for entry in self.versions.until()}

    def folders(self) -> dict[str, str]:
        """The folder that holds each table now."""
        return {name: f"{self.root}/{name}/{entry.generation}" for name, entry in self._current().items()}

    def made_from(self, name: str) -> str | None:
        """What the table's publisher said it was made from; null for no table."""
        entry = self._current().get(name)
        return entry and entry.made_from

    def stage(self, name: str, rows: DataFrame, *partitions: str) -> DataFrame:
        """Write a table's new rows and return them read back; readers still see the old ones."""
        generation = uuid.uuid4().hex
        folder = f"{self.root}/{name}/{generation}"
        rows.write.partitionBy(*partitions).parquet(folder)
        self._staged[name] = generation
        return self.spark.read.schema(rows.schema).parquet(folder)

    def publish(self, made_from: str | None = None) -> None:
        """Make all staged tables the current ones; `made_from` may name the state of their sources."""
        if self._staged:
            self.versions.add([(*staged, made_from) for staged in self._staged.items()])
            self._staged = {}

    def read(self, name: str) -> DataFrame:
        return self.read_all([name])[0]

    def read_all(self, names: Iterable[str]) -> list[DataFrame]:
        """Several tables of the same moment."""
        folders = self.folders()
        return [self.spark.read.parquet(folders[name]) for name in names]

    def register_catalog(self, database: str) -> None:
        """Give every table a lasting name in the catalog; call again after publishing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, folder in self.folders().items():
            table = f"`{database}`.`{name}`"
            if self.spark.catalog.tableExists(table):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            else:
                self.spark.catalog.createTable(table, path=folder, source="parquet")
            self.spark.catalog.refreshTable(table)
