"""Run one job from the command line.

    python -m tidemark JOB DATA_DIR [--show N] [--output PATH]

JOB is a function name of ``tidemark.plans.jobs`` or ``tidemark.plans.pipelines``
(for example ``client_portfolio``, ``flow_lag``, ``bronze_positions``).  The
result is shown (first N rows) or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import jobs, pipelines


def find_job(name: str):
    for module in (jobs, pipelines):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run one tidemark job.")
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding the raw input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
