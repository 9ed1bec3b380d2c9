"""Run one job from the command line and write its result as Parquet.

    python -m epipanel <job> <tables_dir> <output_dir> [--local N] [--bundle DIR]
    spark-submit --py-files epipanel.zip -m epipanel <job> <tables_dir> <output_dir>

``<job>`` is a job name such as ``daily_case_counts`` or ``batch_forecast``;
``python -m epipanel --list`` prints them all.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from epipanel.jobs import model, notifications, panel, requests, weather

MODULES = (notifications, weather, panel, model, requests)


def jobs() -> dict:
    """Every job of the library: public functions of the job modules taking (spark, tables_dir) to a DataFrame."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            if [p for p in sig.parameters if p != "bundle_path"] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epipanel", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--local", type=int, default=None, help="run on a local session with N cores")
    parser.add_argument("--bundle", help="score with the saved model bundle in this folder instead of training one (batch_forecast)")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("need a known job, a tables folder and an output folder (see --list)")
    options = {"bundle_path": args.bundle} if args.bundle else {}
    if options and "bundle_path" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} takes no --bundle")
    if args.local:
        from epipanel.session import local_session

        spark = local_session(args.local)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"epipanel-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir, **options).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
