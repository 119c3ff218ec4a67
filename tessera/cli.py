"""Run one job from the command line.

    python -m tessera.cli plans.films:genres_above_mean /data/ratings [--output DIR] [--show N]

The job is named as ``module:function`` below ``tessera``; it is called with the session
and the data folder.  With ``--output`` the result is written as Parquet (the folder must
not exist yet), otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function named by 'module:function' below the package."""
    module, _, function = name.partition(":")
    if not function:
        raise SystemExit("name the job as module:function, for example plans.films:genres_above_mean")
    return getattr(importlib.import_module(f"tessera.{module}"), function)


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and show or write its result."""
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
