"""Run one job and write its result as Parquet.

    spark-submit --py-files quarry.zip quarry/__main__.py quotes.yearly_close_mean /data/tables /data/out/yearly
    python -m quarry movies.rating_stats /data/tables /data/out/stats
    python -m quarry quotes.peak_high_day /data/tables --explain

The job is named as ``<module>.<function>`` under ``quarry.plans``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, e.g. quotes.close_mean, not {name!r}")
    job = getattr(importlib.import_module(f"quarry.plans.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in quarry.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under quarry.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    if not args.explain and not args.output:
        parser.error("name an output folder, or pass --explain")
    job = resolve(args.job)
    spark = (
        SparkSession.builder.appName(f"quarry {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = job(spark, args.data_dir)
    if args.explain:
        result.explain(mode="formatted")
    else:
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
