"""Run a job by name: ``python -m tidemark <job> <source_dir> [--out PATH] [--show N]``.

``source_dir`` holds the input tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet (the path must not exist yet); otherwise the
first rows are printed.  ``python -m tidemark --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import customer_jobs, maintenance, rental_jobs
from .streaming import jobs as stream_jobs

JOB_MODULES = (customer_jobs, rental_jobs, maintenance, stream_jobs)


def jobs() -> dict:
    """Public (spark, source_dir) functions of the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = table[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
