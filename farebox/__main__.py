"""Run one job from the command line.

    python -m farebox JOB FOLDER [--rows N] [--output PATH]

JOB is a job name such as ``top_pickup_zones`` or ``backfill_lake``; FOLDER
holds the input tables.  The result is shown (first N rows) or written as
Parquet to PATH.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farebox.models import tip_model
from farebox.plans import ingest, models, quality, reports, warehouse

MODULES = (reports, ingest, warehouse, models, quality, tip_model)


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description="Run one farebox job.")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farebox {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
