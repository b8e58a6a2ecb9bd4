"""Run one named job and write its result as Parquet.

    spark-submit --py-files viewpulse.zip -m viewpulse <job> <tables_dir> <output_dir>
    python -m viewpulse <job> <tables_dir> <output_dir>

A streaming job started with ``--root <folder>`` keeps its state there and
continues from it when started again (``continuous_statistics`` finds its folder
by ``--name`` alone); with ``--every "10 seconds"`` it keeps
running until it is stopped, and its documents and logs are read in the folder.

``python -m viewpulse --list`` prints the job names.  The session comes from
the submitting environment (master, ``spark.checkpoint.dir`` and the rest).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from viewpulse.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewpulse", description="Run a viewpulse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", nargs="?", help="where to write the result (must not exist)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--root", help="folder of a job that continues where it left off")
    parser.add_argument("--name", help="name under which a continuous job keeps its state")
    parser.add_argument("--every", metavar="INTERVAL", help="keep a streaming job running, with a micro-batch in each interval")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(JOBS))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {k: v for k, v in (("root", args.root), ("name", args.name), ("trigger", args.every and {"processingTime": args.every})) if v}
    if not options.keys() <= inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take --{' or --'.join('every' if k == 'trigger' else k for k in options)}")
    spark = SparkSession.builder.appName(f"viewpulse-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir, **options).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
