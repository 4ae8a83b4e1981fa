"""Complete runs found by a stream, for any batches and restarts. Responses are made up for the tests."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stargaze import jobs, schemas
from stargaze.streaming import completeness

from conftest import assert_same_rows, duck_for, rows_of_spark, rows_of_sql, tables_dir

START = datetime(2024, 1, 1)


def responses(spark, *rows):
    """Responses of (run, topic, hour of landing, status)."""
    body = json.dumps({"items": []})
    return spark.createDataFrame([(i, run, topic, 0, START, START + timedelta(hours=hour), status, body if status == 200 else None)
                                  for i, (run, topic, hour, status) in enumerate(rows)], schemas.SEARCH_RESULTS)


def test_late_files_complete_and_reject_runs(spark, tmp_path):
    source, topics = str(tmp_path / "search"), spark.createDataFrame([("a",), ("b",)], "topic string")

    def run():
        found = completeness.stream_complete_runs(spark, source, topics, str(tmp_path / "landed"), str(tmp_path / "position"), 1)
        return {r.run_id: ((r.complete_at - START) // timedelta(hours=1), r.accepted) for r in found.collect()}

    responses(spark, (1, "a", 3, 200), (1, "b", 5, 200), (1, "a", 9, 200), (2, "a", 1, 200), (2, "B", 1, 200),
              (3, "a", 1, 500), (3, "b", 2, 200)).repartition(4).write.parquet(source)
    assert run() == {1: (5, True), 3: (2, False)}
    responses(spark, (2, "b", 70, 200), (1, "other", 80, 403)).write.mode("append").parquet(source)
    assert run() == {1: (5, False), 2: (70, True), 3: (2, False)}
    assert run() == {1: (5, False), 2: (70, True), 3: (2, False)}
    none = completeness.complete_runs(spark.read.schema(completeness.LANDED_TOPICS).parquet(str(tmp_path / "landed")), topics.limit(0))
    assert none.collect() == []


def test_complete_runs_on_the_sample(spark, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = tables_dir(name)
        want = rows_of_sql(duck_for(folder), completeness.COMPLETE_RUNS_SQL)
        for _ in range(2):  # the second call finds nothing new and gives the same rows
            assert_same_rows(rows_of_spark(jobs.stream_complete_runs(spark, folder, str(tmp_path / name))), want)
