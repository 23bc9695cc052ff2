"""The command-line runner finds the jobs and writes a job's result."""

import pytest

from tablewright.__main__ import main

from .conftest import data_dir


def test_runs_a_job_and_writes_it(spark, scratch):
    out = f"{scratch}/only"
    assert main(["customers_only_model", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["customer"] and written.count() >= 0


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "x", "y"])
