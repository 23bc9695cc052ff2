"""Run one job and write its result.

    python -m tablewright JOB DATA_DIR OUTPUT [--format parquet] [--mode error]
    spark-submit --py-files tablewright.zip tablewright/__main__.py JOB DATA_DIR OUTPUT

``JOB`` is the name of a job function in ``tablewright.plans`` (for example ``user_sessions``);
``DATA_DIR`` holds the input tables; ``OUTPUT`` is written in ``--format`` with save mode ``--mode``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tablewright.plans import activity, cards, company, employees, purchases

_PLAN_MODULES = (purchases, activity, employees, cards, company)


def available_jobs() -> dict:
    """Job functions of the plan modules: public functions whose parameters start (spark, data_dir)."""
    jobs = {}
    for module in _PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewright", description="Run one job and write its result.")
    parser.add_argument("job", help="job name, e.g. user_sessions")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="error", help="save mode (default error: never overwrite)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; choose from: {', '.join(sorted(jobs))}")
    spark = SparkSession.builder.appName(f"tablewright-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    result.write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
