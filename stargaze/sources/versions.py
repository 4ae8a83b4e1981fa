"""Lists that say which generation of each part of a table is current.

A write puts new rows into new folders first. Adding one small file to such a
list then makes all of them current at once; a write that stops before leaves
everything as it was. One writer at a time is assumed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


class Versions:
    def __init__(self, spark: SparkSession, path: str, fields: list[T.StructField]):
        self.spark = spark
        self.path = path
        self.schema = T.StructType([*fields, T.StructField("version", T.LongType())])

    def entries(self) -> DataFrame:
        """All entries ever added; those of the largest version count."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return self._rows([])

    def until(self, version: int | None = None) -> list[Row]:
        """All entries up to a version, oldest first: one for each part and write, however many rows the table has."""
        entries = self.entries().collect()
        return sorted((e for e in entries if version is None or e.version <= version), key=lambda e: e.version)

    def newest(self) -> int:
        """The last version added, 0 for an empty list."""
        return max((e.version for e in self.entries().select("version").collect()), default=0)

    def add(self, entries: list[tuple], after: int | None = None) -> int:
        """Add entries as one version, `after` the newest one where that is known; return its number."""
        version = 1 + (self.newest() if after is None else after)
        rows = [dict(zip(self.schema.fieldNames(), (*entry, version))) for entry in entries]
        self._rows(rows).coalesce(1).write.mode("append").parquet(self.path)
        return version

    def _rows(self, rows: list[dict]) -> DataFrame:
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, schema=to_arrow_schema(self.schema)), self.schema)
