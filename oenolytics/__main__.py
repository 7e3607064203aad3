"""Run one job from the command line.

    python -m oenolytics list
    python -m oenolytics JOB DATA_DIR [--show N] [--out FOLDER]

The job reads the tables of DATA_DIR; its result is shown, or written as
Parquet to a new FOLDER.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from oenolytics.catalog import jobs
from oenolytics.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="oenolytics", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]"))
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
