"""Command line: run one job over an extract folder and save or show its result.

    python -m mfgplan <job> <extract folder> [--out PATH] [--format parquet|csv] [--show N]

With ``--out`` the result is written to a new folder at PATH (the job's own kept outputs are written
to the warehouse folder regardless). Spark settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from mfgplan import jobs
from mfgplan.session import RECOMMENDED_CONF


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="mfgplan", description="Run a manufacturing planning job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder with the extract's Parquet tables")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"mfgplan-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
