"""The stored snapshot histories, with whole-day replacement.

A store is one warehouse folder holding

* ``repo_snapshots`` and ``language_snapshots``: the histories, Parquet
  partitioned by the UTC day of ``snapshot_at`` (``snapshot_date``). Each write
  adds a generation folder; one small file then names the days it replaces, so
  a write that stops halfway changes nothing, and no rows are ever deleted;
* ``landed/search_results`` and ``landed/language_results``: every landed
  payload the store has been given, partitioned by day and load, and a list of
  the runs that were withdrawn. Payloads are judged as they land, and what was
  found is stored with them, so that a later load of the same day parses no
  bodies but those of the run that the day will hold.

Loading never edits rows. Each load first appends its payloads to the landed
tables, then rebuilds every day the payloads touch from *all* payloads landed
for that day: the day's rows become those of its newest accepted run. Because
a day is always rebuilt from everything landed for it, the result does not
depend on how payloads are split into loads, in what order they arrive, or on
reruns; a run that a late bad payload rejects gives its day back the rows it
held before it was first replaced. Other days stay exactly as stored. One
writer at a time is assumed.

Lists of affected days are collected to the driver: they are bounded by the
days of the calendar, not by the number of rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze import schemas
from stargaze.plans import extraction
from stargaze.sources.versions import Versions

DAY = "snapshot_date"
LOAD = "load_id"


def _with_day(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(DAY, T.DateType(), True)])


def _with_day_and_load(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(DAY, T.DateType(), True),
                                               T.StructField(LOAD, T.StringType(), True)])


DAYS = [T.StructField(DAY, T.DateType()), T.StructField("generation", T.StringType()),
        T.StructField("loaded", T.BooleanType())]


# A run whose files of one load no longer count, or count again.
WITHDRAWALS = [schemas.SEARCH_RESULTS["run_id"], T.StructField(LOAD, T.StringType()),
               T.StructField("withdrawn", T.BooleanType())]


# Landed payloads with what was found in them; null in files that landed before findings were noted.
FINDINGS = [T.StructField("judged", T.BooleanType()), T.StructField("reason", T.StringType())]
FOUND_ITEM = T.StructType([schemas.SEARCH_ITEM["id"], schemas.SEARCH_ITEM["full_name"]])
NOTED_SEARCH = T.StructType([*schemas.SEARCH_RESULTS.fields, *FINDINGS, T.StructField("items", T.ArrayType(FOUND_ITEM))])
NOTED_LOOKUPS = T.StructType([*schemas.LANGUAGE_RESULTS.fields, *FINDINGS, T.StructField("languages", schemas.LANGUAGE_BODY)])


class Day(NamedTuple):
    """A day's current generation (None: no rows), if a load wrote it, and the newest one that no load wrote."""
    generation: str | None
    loaded: bool
    original: str | None
    version: int


@dataclass
class LoadCounts:
    repos_loaded: int
    languages_loaded: int


@dataclass
class Replacement:
    """Rows written to take the place of some days, but not current yet; folders of all days by what becomes of them."""
    taken: list[str]
    given: list[str]
    kept: list[str]
    entries: list[tuple]
    days: dict[object, Day]


def _balanced(df: DataFrame, *partitions: str) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint lets adaptive execution split a large day over several
    tasks and merge small days, so a write neither scatters every day over
    every task (many small files) nor sends a whole day to one task.
    """
    return df.hint("rebalance", *partitions)


def write_days(df: DataFrame, path: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Replace exactly the day partitions present in `df` (dynamic overwrite)."""
    (_balanced(df, DAY, *extra_partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY, *extra_partitions).parquet(path))


class _History:
    """One history table: whole days in generation folders, and a list of each day's current generation."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        self.spark = spark
        self.schema = schema
        self.columns = schema.fieldNames()
        self.rows_path = f"{root}/{name}/rows"
        self.versions = Versions(spark, f"{root}/{name}/days", DAYS)

    def days(self, version: int | None = None) -> dict[object, Day]:
        """Every day's state as of a version, by default the newest."""
        days = {}
        for entry in self.versions.until(version):
            before = days.get(entry[DAY])
            original = entry.generation if not entry.loaded else before and before.original
            days[entry[DAY]] = Day(entry.generation, entry.loaded, original, entry.version)
        return days

    def folders(self, version: int | None = None) -> dict:
        """The folder that holds each day's rows, now or as of a version."""
        return {day: self._folder(r.generation, day) for day, r in self.days(version).items() if r.generation}

    def _folder(self, generation: str, day) -> str:
        return f"{self.rows_path}/generation={generation}/{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"

    def ensure(self, seed: DataFrame | None = None) -> None:
        """Fill the table from `seed` unless it has days already."""
        if seed is not None and not self.days():
            generation, written, _ = self._write(seed)
            self._switch([(day, generation, False) for day in written], {})

    def read(self, with_day: bool = False) -> DataFrame:
        """The history; `with_day` keeps the snapshot_date partition column for pruning."""
        return self.rows_in(self.folders().values(), with_day)

    def rows_in(self, folders: Collection[str], with_day: bool = False) -> DataFrame:
        """The rows of some days' folders."""
        if folders:
            df = self.spark.read.schema(_with_day(self.schema)).option("basePath", self.rows_path).parquet(*folders)
        else:
            df = self.spark.createDataFrame([], _with_day(self.schema))
        return df.select(*self.columns, DAY) if with_day else df.select(*self.columns)

    def rewrite(self, transform) -> None:
        """Replace the whole history by `transform(rows)`."""
        days = self.days()
        generation, written, _ = self._write(transform(self.read()))
        self._switch([(day, generation if day in written else None, day in days and days[day].loaded)
                      for day in written | set(days)], days)

    def stage(self, replaced: Collection, transform) -> Replacement:
        """Write `transform(rows of some days)` beside the current rows; `publish` puts it in their place."""
        days, folders = self.days(), self.folders()
        taken = [folders[day] for day in replaced]
        if not taken:
            return Replacement([], [], list(folders.values()), [], days)
        generation, written, _ = self._write(transform(self.rows_in(taken)))
        return Replacement(taken, [self._folder(generation, day) for day in written],
                           [folder for day, folder in folders.items() if day not in replaced],
                           [(day, generation if day in written else None, days[day].loaded) for day in replaced], days)

    def publish(self, change: Replacement) -> None:
        if change.entries:
            self._switch(change.entries, change.days)

    def _write(self, rows: DataFrame) -> tuple[str, set, int]:
        """Write rows to a new generation; return its name, its days and its number of rows."""
        generation = f"g{uuid.uuid4().hex}"
        folder = f"{self.rows_path}/generation={generation}"
        staged = rows.select(*self.columns).withColumn(DAY, F.to_date("snapshot_at"))
        _balanced(staged, DAY).write.partitionBy(DAY).parquet(folder)
        stored = self.spark.read.schema(T.StructType([DAYS[0]])).parquet(folder).groupBy(DAY).count().collect()
        return generation, {r[DAY] for r in stored}, sum(r["count"] for r in stored)

    def _switch(self, entries: list[tuple], days: dict) -> None:
        """Make (day, generation, loaded) entries the current ones; `days` are those from before."""
        self.versions.add(entries, after=max((r.version for r in days.values()), default=0))

    def sizes(self, versions: list[int], distinct: str) -> DataFrame:
        """Rows and distinct values of a column that the history held at each of some ascending versions.

        Days keep their folders until they are replaced, so every folder is
        read once, however many versions it belongs to. Columns: at (the
        place in `versions`), rows, distinct_values.
        """
        spans = self._spans(versions)
        read = T.StructType([self.schema[distinct], DAYS[1], DAYS[0]])
        folders = {self._folder(generation, day) for day, generation, _, _ in spans}
        if not folders:
            return self.spark.createDataFrame([], "at int, rows bigint, distinct_values bigint")
        current = self.spark.createDataFrame(spans, T.StructType([DAYS[0], DAYS[1], T.StructField("first", T.IntegerType()),
                                                                  T.StructField("last", T.IntegerType())]))
        values = (self.spark.read.schema(read).option("basePath", self.rows_path).parquet(*folders)
                  .join(current, [DAY, "generation"])
                  .groupBy(distinct, "first", "last").agg(F.count(F.lit(1)).alias("rows")))
        at = F.sequence("first", "last")
        rows = (values.groupBy("first", "last").agg(F.sum("rows").alias("rows"))
                .select(F.explode(at).alias("at"), "rows").groupBy("at").agg(F.sum("rows").alias("rows")))
        held = (values.where(F.col(distinct).isNotNull()).groupBy(distinct).agg(F.collect_set(at).alias("held"))
                .select(F.explode(F.array_distinct(F.flatten("held"))).alias("at"))
                .groupBy("at").agg(F.count(F.lit(1)).alias("distinct_values")))
        return rows.join(held, "at", "left").na.fill(0, ["distinct_values"])

    def _spans(self, versions: list[int]) -> list[tuple]:
        """Each day's generations with the first and last of the given versions at which they were current."""
        by_day, spans = {}, []
        for entry in self.versions.until():
            by_day.setdefault(entry[DAY], []).append((entry.version, entry.generation))
        for day, entries in by_day.items():
            current = [max((e for e in entries if e[0] <= version), default=(0, None))[1] for version in versions]
            for generation, group in groupby(range(len(versions)), key=current.__getitem__):
                places = list(group)
                if generation:
                    spans.append((day, generation, places[0], places[-1]))
        return spans

    def replace_days(self, new_rows: DataFrame, touched_days: set, replaced_days: set | None = None) -> int:
        """Rebuild each touched day: `new_rows` where it has some, else the rows it held before any load.

        `replaced_days` (when given) are days that must hold exactly their new
        rows even if there are none. Returns the number of new rows written.
        """
        if not touched_days:
            return 0
        generation, written, count = self._write(new_rows)
        emptied = (replaced_days or set()) - written
        days = self.days()
        restored = [day for day in touched_days - written - emptied if day in days and days[day].loaded]
        self._switch([(day, generation, True) for day in written] + [(day, None, True) for day in emptied]
                     + [(day, days[day].original, False) for day in restored], days)
        return count


class SnapshotStore:
    """Both histories and the landed payloads under one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.repos = _History(spark, self.root, "repo_snapshots", schemas.REPO_SNAPSHOTS)
        self.languages = _History(spark, self.root, "language_snapshots", schemas.LANGUAGE_SNAPSHOTS)
        self.landed_search_path = f"{self.root}/landed/search_results"
        self.landed_language_path = f"{self.root}/landed/language_results"
        self.withdrawals = Versions(spark, f"{self.root}/landed/withdrawals", WITHDRAWALS)
        self._all_noted: set[str] = set()

    # Setup ---------------------------------------------------------------------

    def ensure(self, repo_seed: DataFrame | None = None, language_seed: DataFrame | None = None):
        """Create both history tables if absent, keeping existing rows."""
        self.repos.ensure(repo_seed)
        self.languages.ensure(language_seed)
        return self

    def register_catalog(self, database: str = "raw") -> None:
        """Expose both histories as catalog tables `<database>.repos` and `<database>.repo_languages`.

        The tables are external (the store keeps owning the files) and
        partitioned by snapshot_date. Call again after a load to pick up the
        days it wrote.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, history in (("repos", self.repos), ("repo_languages", self.languages)):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in history.schema.fields)
            table = f"`{database}`.`{name}`"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {DAY} date) USING parquet "
                           f"PARTITIONED BY ({DAY}) LOCATION '{history.rows_path}'")
            known = {r.partition.split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
            folders = {str(day): folder for day, folder in history.folders().items() if day}
            added = " ".join(f"PARTITION ({DAY} = DATE '{day}') LOCATION '{folder}'"
                             for day, folder in folders.items() if day not in known)
            if added:
                self.spark.sql(f"ALTER TABLE {table} ADD {added}")
            for day in known:
                change = f"SET LOCATION '{folders[day]}'" if day in folders else None
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({DAY} = DATE '{day}') {change}" if change else
                               f"ALTER TABLE {table} DROP PARTITION ({DAY} = DATE '{day}')")

    def repo_history(self) -> DataFrame:
        return self.repos.read()

    def language_history(self) -> DataFrame:
        return self.languages.read()

    # Landed payloads -----------------------------------------------------------

    def _landed(self, path, schema) -> DataFrame:
        try:
            return self.spark.read.schema(_with_day_and_load(schema)).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], _with_day_and_load(schema))

    def landed_search(self) -> DataFrame:
        return self._counting(self._landed(self.landed_search_path, schemas.SEARCH_RESULTS))

    def landed_lookups(self) -> DataFrame:
        return self._counting(self._landed(self.landed_language_path, schemas.LANGUAGE_RESULTS))

    def _noted_search(self) -> DataFrame:
        return self._noted(self.landed_search_path, NOTED_SEARCH, extraction.note_search)

    def _noted_lookups(self) -> DataFrame:
        return self._noted(self.landed_language_path, NOTED_LOOKUPS, extraction.note_lookups)

    def _noted(self, path: str, schema: T.StructType, note) -> DataFrame:
        """Landed payloads with their findings; only payloads that landed without any are judged here."""
        landed, unnoted = self._landed(path, schema), F.col("judged").isNull()
        if path not in self._all_noted:
            if not landed.where(unnoted).isEmpty():
                landed = landed.where(~unnoted).unionByName(note(landed.where(unnoted)).select(*landed.columns))
            else:
                self._all_noted.add(path)
        return self._counting(landed)

    def _withdrawn(self) -> dict[int, list[str]]:
        """The loads whose files no longer count, by run; few, as runs are withdrawn by hand."""
        newest = {(entry.run_id, entry[LOAD]): entry.withdrawn for entry in self.withdrawals.until()}
        runs = {}
        for (run_id, load_id), withdrawn in newest.items():
            if withdrawn:
                runs.setdefault(run_id, []).append(load_id)
        return runs

    def _counting(self, landed: DataFrame) -> DataFrame:
        """Landed payloads without those of withdrawn runs."""
        for run_id, load_ids in self._withdrawn().items():
            landed = landed.where(~(F.col("run_id").eqNullSafe(F.lit(run_id)) & F.col(LOAD).isin(load_ids)))
        return landed

    def withdraw(self, run_id: int) -> None:
        """Make both histories what they would be had no file of a run landed.

        Its files stay where they landed, but a list says that they no longer
        count; every day they lie on is then rebuilt from the others. Files of
        the run that are loaded again count again.
        """
        search, lookups = (self._landed(path, schema).where(F.col("run_id") == run_id).select(LOAD, DAY).distinct()
                           for path, schema in ((self.landed_search_path, schemas.SEARCH_RESULTS),
                                                (self.landed_language_path, schemas.LANGUAGE_RESULTS)))
        searched, looked_up = search.collect(), lookups.collect()
        load_ids = {row[LOAD] for row in searched + looked_up}
        if load_ids:
            self.withdrawals.add([(run_id, load_id, True) for load_id in sorted(load_ids)])
            self._rebuild_repo_days({row[DAY] for row in searched})
            self._rebuild_language_days(lookups.select(DAY).distinct())

    def _count_again(self, load_id: str) -> None:
        """End all withdrawals from a load that has landed anew."""
        again = [(run_id, load_id, False) for run_id, load_ids in self._withdrawn().items() if load_id in load_ids]
        if again:
            self.withdrawals.add(again)

    def land(self, search: DataFrame, lookups: DataFrame, load_id: str) -> None:
        """Append payloads to the landed tables only; a rerun with the same id overwrites its files."""
        self._land(extraction.note_search(self._spread(search, schemas.SEARCH_RESULTS, "payload_id")),
                   self.landed_search_path, NOTED_SEARCH, load_id)
        self._land(extraction.note_lookups(self._spread(lookups, schemas.LANGUAGE_RESULTS, "lookup_id")),
                   self.landed_language_path, NOTED_LOOKUPS, load_id)
        self._count_again(load_id)

    def _spread(self, payloads: DataFrame, schema: T.StructType, key: str) -> DataFrame:
        """Deal payloads out to all cores: those of one day may lie in one file, and reading their bodies takes longest."""
        return payloads.select(*schema.fieldNames()).repartition(self.spark.sparkContext.defaultParallelism, key)

    def _land(self, df: DataFrame, path: str, schema: T.StructType, load_id: str) -> None:
        rows = (df.select(*[f.name for f in schema.fields])
                .withColumn(DAY, F.to_date("snapshot_at")).withColumn(LOAD, F.lit(load_id)))
        write_days(rows, path, (LOAD,))

    # Loading -------------------------------------------------------------------

    def load(self, search: DataFrame, lookups: DataFrame, load_id: str | None = None,
             repos: bool = True, languages: bool = True) -> LoadCounts:
        """Land a batch of payloads and rebuild every day it touches in both histories.

        `load_id` names the batch in the landed tables; a rerun with the same
        id (a retried stream epoch) overwrites its own landed files. `repos`
        and `languages` choose which histories are rebuilt now; payloads are
        always landed, so a later load rebuilds the other one correctly.
        """
        load_id = load_id or uuid.uuid4().hex
        search = search.select(*schemas.SEARCH_RESULTS.fieldNames())
        lookups = lookups.select(*schemas.LANGUAGE_RESULTS.fieldNames())
        repo_days = _days(search, F.to_date("snapshot_at"))
        self.land(search, lookups, load_id)

        changed_runs = search.select("run_id").union(lookups.select("run_id"))
        changed_days = self.landed_lookups().join(changed_runs, "run_id", "left_semi").select(DAY).distinct()
        # Neither history needs the other, so both are rebuilt at once.
        with ThreadPoolExecutor() as pool:
            repos_loaded = pool.submit(self._rebuild_repo_days, repo_days) if repos else None
            languages_loaded = self._rebuild_language_days(changed_days) if languages else 0
        return LoadCounts(repos_loaded.result() if repos_loaded else 0, languages_loaded)

    def _rebuild_repo_days(self, days: set) -> int:
        if not days:
            return 0
        touched = F.col(DAY).isin(sorted(days))
        noted = self._noted_search().where(touched)
        runs = extraction.run_acceptance(noted).where(F.col("accepted"))
        newest = runs.groupBy(F.to_date("snapshot_at").alias("day")).agg(F.max("snapshot_at").alias("snapshot_at")).collect()
        is_newest = F.col("snapshot_at").isin([F.lit(str(r.snapshot_at)).cast("timestamp_ntz") for r in newest])
        # Held, so that no body is parsed before its run is known to be a newest one.
        landed = (self.landed_search().where(touched).drop(DAY, LOAD)
                  .join(noted.where(is_newest).select("run_id"), "run_id", "left_semi").persist())
        try:
            rows = extraction.extract_search_results(landed).where(is_newest).drop("run_id")
            return self.repos.replace_days(rows, days, {r.day for r in newest})
        finally:
            landed.unpersist()

    def _rebuild_language_days(self, touched: DataFrame) -> int:
        """Rebuild the given days, those on which a changed run has lookups.

        Which lookup of a repo counts is decided over its whole run, whose
        lookups may lie on several days. One small query over run ids and days
        finds the days to rebuild and those to read files of.
        """
        looked_up = self.landed_lookups().select("run_id", DAY)
        runs = looked_up.join(touched, DAY, "left_semi").select("run_id").distinct()
        kinds = {"rebuild": touched}
        for kind, landed in (("lookups", looked_up), ("search", self.landed_search().select("run_id", DAY))):
            kinds[kind] = landed.join(runs, "run_id", "left_semi").select(DAY)
        found = reduce(DataFrame.unionByName, (days.withColumn("kind", F.lit(kind)) for kind, days in kinds.items()))
        days = {kind: set() for kind in kinds}
        for row in found.distinct().collect():
            days[row.kind].add(row[DAY])
        if not days["rebuild"]:
            return 0
        runs = looked_up.where(F.col(DAY).isin(sorted(days["rebuild"]))).select("run_id").distinct()
        search, lookups = (landed.where(F.col(DAY).isin(sorted(days[kind]))).join(runs, "run_id", "left_semi")
                           for kind, landed in (("search", self._noted_search()), ("lookups", self._noted_lookups())))
        rows = extraction.found_languages(extraction.found_repos(search), lookups)
        rebuilt = rows.where(F.to_date("snapshot_at").isin(sorted(days["rebuild"]))).persist()
        try:
            return self.languages.replace_days(newest_per_day(rebuilt).drop("run_id"), days["rebuild"])
        finally:
            rebuilt.unpersist()


def _days(rows: DataFrame, day: Column) -> set:
    return {r.day for r in rows.select(day.alias("day")).distinct().collect()}


def rows_of_runs(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """The landed payloads of `runs`, reading payload bodies only on days that have some."""
    of_runs = landed.join(runs, "run_id", "left_semi")
    return of_runs.where(F.col(DAY).isin(sorted(_days(of_runs, F.col(DAY)))))


def newest_per_day(rows: DataFrame) -> DataFrame:
    """Rows whose snapshot_at is the largest of their UTC day.

    The per-day maximum is a tiny aggregate (one row per day) joined back.
    """
    newest = (rows.groupBy(F.to_date("snapshot_at").alias("__day"))
              .agg(F.max("snapshot_at").alias("snapshot_at")))
    return rows.join(newest.select("snapshot_at"), "snapshot_at", "left_semi")
