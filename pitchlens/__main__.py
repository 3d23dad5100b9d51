"""Run one pitchlens query from the command line.

    python -m pitchlens first_pitch_summary /data/landing --out /data/reports/summary --format csv
    python -m pitchlens season_run /data/landing --output-folder /data/reports/2026 --start 2026-03-01 --end 2026-12-31
    python -m pitchlens --list

The folder holds the landed tables as <table>.parquet. Without --out the
first rows are shown. Set spark.checkpoint.dir (for example with
--conf spark.checkpoint.dir=s3://bucket/tmp) to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pitchlens import jobs
from pitchlens.session import build_session


def available() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitchlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--output-folder", help="season_run: where the per-name outputs go")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="season_run: first game date")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="season_run: last game date")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--conf", action="append", default=[], help="extra key=value Spark settings")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)

    queries = available()
    if args.list or not args.query:
        for name in sorted(queries):
            print(name)
        return
    if args.query not in queries or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder; see --list")

    chosen = {key: value for key in ("output_folder", "start", "end") if (value := getattr(args, key)) is not None}
    if chosen and args.query != "season_run":
        parser.error("--output-folder, --start and --end belong to season_run")

    spark = build_session(master=args.master, conf=dict(kv.split("=", 1) for kv in args.conf))
    result = queries[args.query](spark, args.folder, **chosen)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
