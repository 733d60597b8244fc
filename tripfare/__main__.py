"""Run one job from the command line.

    python -m tripfare <job> <data_dir> [--rows N] [--out PATH]

``<job>`` is any function of ``tripfare.plans.jobs`` or
``tripfare.streaming.jobs`` (``python -m tripfare --list`` prints them);
``<data_dir>`` is the folder of Parquet tables. The result is shown, or
written as Parquet to ``--out``. The session comes from the usual Spark
configuration (``spark-submit`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripfare.plans import jobs as batch_jobs
from tripfare.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripfare", description="Run one trip analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of Parquet tables (trips, taxi_zones, ...)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(registry))}")
    spark = SparkSession.builder.appName(f"tripfare-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
