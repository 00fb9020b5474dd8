"""Run a lakesync job from the command line.

    python -m lakesync list
    python -m lakesync run diff_replicate --listings /data/listings --out /data/out/diff
    python -m lakesync run sync_all --listings /data/listings --show 20

``--listings`` is the folder holding one Parquet directory per listing.
The result is written to ``--out`` (Parquet unless ``--format`` says
otherwise) or printed with ``--show``.  Jobs that publish state write it
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakesync", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--listings", required=True, help="folder with one Parquet directory per listing")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    from lakesync.jobs.catalog import JOBS
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'python -m lakesync list'")
    if not args.out and not args.show:
        parser.error("give --out, --show or both")

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"lakesync {args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.listings)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
