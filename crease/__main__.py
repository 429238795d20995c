"""Run one query from the command line.

    python -m crease top_run_scorers /data/cricket --show 10
    python -m crease player_batting_summary /data/cricket --output /data/out/batting --format parquet

The query name is the name of a ``<name>_job`` function in ``crease.plans`` or
``crease.streaming``; it is applied to the tables folder, and the result is
shown or written.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

from pyspark.sql import SparkSession

PACKAGES = ("crease.plans", "crease.streaming")


def find_job(name: str):
    """The ``<name>_job`` function of the query modules, or None."""
    for package in PACKAGES:
        pkg = importlib.import_module(package)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{package}.{info.name}")
            job = getattr(module, f"{name}_job", None)
            if callable(job):
                return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crease", description="Run one crease query.")
    parser.add_argument("query", help="query name, for example top_run_scorers")
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    job = find_job(args.query)
    if job is None:
        parser.error(f"unknown query {args.query!r}")
    spark = (SparkSession.builder.appName(f"crease {args.query}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = job(spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
