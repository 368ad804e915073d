"""Run a named job from the command line, for example with spark-submit:

    spark-submit -m tessera.cli run genre_stats_report_job --base /lake --out /reports/genres
    python -m tessera.cli run seller_ranking_job --base /lake --out /out/sellers --parquet
    python -m tessera.cli run category_revenue_job --base /lake --out /out/rev --param year=2023
    python -m tessera.cli stream streaming_movie_stats --base /landing --out /state/movie_stats
    python -m tessera.cli ingest --raw /landing/raw --out /lake
    python -m tessera.cli list

``run`` writes the job's own text format when it has one, or Parquet
(always with ``--parquet``); ``--show N`` prints the first N rows instead of
writing. ``stream`` processes the files that have arrived since the last
run of the same ``--out`` folder (results and progress live below it) and
prints the current result size. ``ingest`` converts raw input files (rating
lines, movie and user lists, review lines, stop list, marketplace CSVs) into
the typed Parquet tables the jobs read.
"""

from __future__ import annotations

import argparse
import sys

from tessera.catalog import JOBS, STREAMS, WRITERS
from tessera.plans.ingest import ingest_raw_folder
from tessera.session import build_session
from tessera.sources import write_table
from tessera.streaming.sources import stream_rating_lines


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit code."""
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--base", required=True, help="folder with one <table>.parquet per input")
    run.add_argument("--out", help="output folder")
    run.add_argument("--parquet", action="store_true", help="write Parquet, not the text format")
    run.add_argument("--show", type=int, default=0, help="print the first N rows instead")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="job parameter, for example year=2023 (repeatable)")
    stream = sub.add_parser("stream", help="process newly arrived input of a streaming job")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--base", required=True, help="folder the input table files land in")
    stream.add_argument("--out", required=True, help="folder for results and progress")
    stream.add_argument("--master", default=None)
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--text", action="store_true",
                        help="--base holds raw rating text files (rating jobs only)")
    ingest = sub.add_parser("ingest", help="convert raw input files into Parquet tables")
    ingest.add_argument("--raw", required=True, help="folder holding the raw files")
    ingest.add_argument("--out", required=True, help="folder for <table>.parquet outputs")
    ingest.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            kind = "text" if name in WRITERS else "table"
            print(f"{name:36} {kind:9} {_summary(JOBS[name])}")
        for name in sorted(STREAMS):
            print(f"{name:36} {'streaming':9} {_summary(STREAMS[name])}")
        return 0
    if args.command == "ingest":
        spark = build_session("tessera ingest", master=args.master)
        for name, rows in ingest_raw_folder(spark, args.raw, args.out).items():
            print(f"{name}: {rows} rows")
        return 0
    if args.command == "stream":
        spark = build_session(f"tessera {args.job}", master=args.master)
        extra = {}
        if args.text:
            extra["source"] = stream_rating_lines(spark, args.base,
                                                  max_files_per_trigger=args.max_files_per_trigger)
        result = STREAMS[args.job](spark, args.base, out=args.out,
                                   max_files_per_trigger=args.max_files_per_trigger, **extra)
        print(f"{args.job}: {result.count()} result rows")
        return 0
    params = dict(_param(p) for p in args.param)
    spark = build_session(f"tessera {args.job}", master=args.master)
    if args.show:
        JOBS[args.job](spark, args.base, **params).show(args.show, truncate=False)
        return 0
    if not args.out:
        parser.error("--out is required unless --show is given")
    if args.job in WRITERS and not args.parquet and not params:
        WRITERS[args.job](spark, args.base, args.out)
    else:
        write_table(JOBS[args.job](spark, args.base, **params), args.out)
    return 0


def _summary(fn) -> str:
    """First line of a job's docstring."""
    return ((fn.__doc__ or "").strip().splitlines() or [""])[0]


def _param(text: str) -> tuple[str, object]:
    """``name=value``; whole numbers become ints."""
    name, _, value = text.partition("=")
    return name, int(value) if value.lstrip("-").isdigit() else value


if __name__ == "__main__":
    sys.exit(main())
