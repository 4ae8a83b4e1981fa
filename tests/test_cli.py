"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from stargaze import jobs
from stargaze.__main__ import available_jobs, main

from conftest import assert_same_rows, rows_of_spark, tables_dir


def test_every_job_is_runnable_by_name():
    names = available_jobs()
    assert "top_repos" in names and "daily_refresh" in names
    assert not any(name.startswith("_") for name in names)


def test_output_is_written_as_parquet(spark, tmp_path):
    out = str(tmp_path / "top")
    main(["top_repos", tables_dir("sf0.001"), "--output", out])
    assert_same_rows(rows_of_spark(spark.read.parquet(out)),
                     rows_of_spark(jobs.top_repos(spark, tables_dir("sf0.001"))))


def test_an_existing_output_is_kept(spark, tmp_path):
    kept = tmp_path / "kept.txt"
    kept.write_text("mine")
    with pytest.raises(AnalysisException):
        main(["summary_stats", tables_dir("sf0.001"), "--output", str(tmp_path)])
    assert kept.read_text() == "mine"
