"""A current-state table keyed by repository, upserted bucket by bucket.

Rows live in Parquet, split by a hash bucket of the key. An upsert reads only
the buckets its batch touches, keeps the newest row per key (a batch row wins
a tie) and writes those buckets to a new generation folder. One small file
then names the generation of every bucket. A run that stops before that file
is written leaves the state as it was. Merging is a maximum over
(snapshot_at, batch-first), so merging the same rows again, or in pieces in any
order, gives the same state. One writer at a time is assumed. Replaced
generations stay on disk until the table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze import schemas
from stargaze.operators.latest import first_per_key
from stargaze.sources.versions import Versions

BUCKET = "key_bucket"
BUCKETS = [T.StructField(BUCKET, T.IntegerType()), T.StructField("generation", T.StringType())]


class CurrentStateTable:
    def __init__(self, spark: SparkSession, path: str, key: str = "repo_id", ts: str = "snapshot_at",
                 schema: T.StructType = schemas.REPO_SNAPSHOTS, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.key = key
        self.ts = ts
        self.schema = schema
        self.columns = schema.fieldNames()
        self.buckets = buckets
        self.versions = Versions(spark, f"{path}/versions", BUCKETS)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _generations(self) -> dict[int, str]:
        """The generation folder that holds each bucket now (at most `buckets` entries)."""
        newest = self.versions.entries().groupBy(BUCKET).agg(F.max_by("generation", "version").alias("generation"))
        return {r[BUCKET]: r.generation for r in newest.collect()}

    def _rows(self, generations: dict[int, str]) -> DataFrame:
        if not generations:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/rows/{generation}/{BUCKET}={bucket}" for bucket, generation in generations.items()]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame) -> None:
        """Write whole buckets to a new generation, then make it the current one of these buckets."""
        generation = uuid.uuid4().hex
        folder = f"{self.path}/rows/{generation}"
        (rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
         .write.partitionBy(BUCKET).parquet(folder))
        written = self.spark.read.schema(T.StructType([BUCKETS[0]])).parquet(folder).select(BUCKET).distinct().collect()
        self._switch([(row[BUCKET], generation) for row in written])

    def _switch(self, entries: list[tuple]) -> None:
        self.versions.add(entries)

    def read(self) -> DataFrame:
        return self._rows(self._generations())

    def exists(self) -> bool:
        return bool(self._generations())

    def ensure(self, seed: DataFrame | None = None) -> "CurrentStateTable":
        """Create the table if absent, from the newest row per key of `seed`."""
        if self.exists():
            return self
        if seed is not None:
            self._write(first_per_key(seed.select(*self.columns), [self.key], [F.col(self.ts).desc()]))
        return self

    def upsert(self, batch: DataFrame) -> None:
        """Merge `batch` into the state: the newest row per key wins, a batch row wins a tie."""
        self.ensure()
        incoming = batch.select(*self.columns)
        touched = {r[0] for r in incoming.select(self._bucket()).distinct().collect()}
        if not touched:
            return
        stored = self._rows({bucket: g for bucket, g in self._generations().items() if bucket in touched})
        candidates = (incoming.withColumn("__batch", F.lit(1))
                      .unionByName(stored.withColumn("__batch", F.lit(0))))
        self._write(first_per_key(candidates, [self.key], [F.col(self.ts).desc(), F.col("__batch").desc()])
                    .drop("__batch"))
