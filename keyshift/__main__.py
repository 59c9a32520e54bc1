"""Run one job of the store from the command line and write its result.

    python -m keyshift --list
    python -m keyshift JOB STORE_ROOT OUTPUT_PATH [--mode errorifexists|overwrite] [--run NAME]
    spark-submit --py-files keyshift.zip keyshift/__main__.py JOB STORE_ROOT OUTPUT_PATH

STORE_ROOT holds the store's tables (``<root>/<table>.parquet``); the job's
result is written as Parquet to OUTPUT_PATH.  Jobs that write tables of
their own put them under ``spark.checkpoint.dir``.  Migrations and streams
started again under the same run name go on where they stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyshift.jobs import batchlog, changes, facts, keys, layout, lookups, migration, profiles, streams
from keyshift.session import RUN_KEY

_MODULES = (batchlog, changes, facts, keys, layout, lookups, migration, profiles, streams)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of :mod:`keyshift.jobs` taking ``(spark, root)``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyshift", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the store's tables")
    parser.add_argument("output", nargs="?", help="where the job's result is written as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--run", help="name of the run, to resume it when it is started again")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("JOB, STORE_ROOT and OUTPUT_PATH are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"keyshift-{args.job}").getOrCreate()
    if args.run:
        spark.conf.set(RUN_KEY, args.run)
    jobs[args.job](spark, args.root).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
