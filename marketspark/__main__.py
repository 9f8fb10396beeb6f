"""Run one job from the command line and write its result as Parquet.

    python -m marketspark hourly_stats /data/market /data/out/hourly_stats
    python -m marketspark --list

Jobs that take options are run with their defaults here; call them from
Python to pass others.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketspark import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketspark", description="Run one market-data job.")
    parser.add_argument("job", nargs="?", help="job name, as in marketspark.jobs")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.root and args.out) or args.job not in job_names():
        parser.error("give a known job, the tables' folder and an output folder (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marketspark-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
