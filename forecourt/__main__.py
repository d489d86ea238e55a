"""Run one job from the command line.

    spark-submit --py-files forecourt.zip -m forecourt build_marts s3a://bucket/raw --as-of 2026-01-01
    python -m forecourt mart_service_revenue /data/raw --show 20

Jobs that return a report print it; ``--output`` writes the result as Parquet instead.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from forecourt import jobs


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="forecourt", description="Run a dealership data job on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("raw", help="folder holding raw_<table>.parquet")
    parser.add_argument("--as-of", help="as-of date (YYYY-MM-DD) for age and future-date rules")
    parser.add_argument("--warehouse", help="table store root for published marts")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"forecourt-{args.job}")
    if args.as_of:
        builder = builder.config("spark.forecourt.asOf", args.as_of)
    if args.warehouse:
        builder = builder.config("spark.forecourt.warehouse", args.warehouse)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.raw)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
