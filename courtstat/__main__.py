"""Command line: run the season job, a report, or a feed ingestion with spark-submit.

    python -m courtstat season-job <csv path> <output folder> <table name>
    python -m courtstat report <name> <data folder> <output folder>
    python -m courtstat ingest-feed <data folder> <store folder>
"""

from __future__ import annotations

import argparse
import inspect

from courtstat.plans import jobs, reports
from courtstat.session import build_session
from courtstat.sources.sinks import parquet_overwrite
from courtstat.sources.tables import box_score_lines


def _report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtstat")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("season-job", help="CSV box scores -> published player-season table")
    job.add_argument("input")
    job.add_argument("output")
    job.add_argument("table")
    job.add_argument("--allow-empty", action="store_true")

    rep = sub.add_parser("report", help="write one report over a data folder as Parquet")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("data_dir")
    rep.add_argument("output")

    ing = sub.add_parser("ingest-feed", help="parse new feed deliveries into a store folder")
    ing.add_argument("data_dir")
    ing.add_argument("store")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "season-job":
        jobs.season_analysis_job(spark, args.input, args.output, args.table, allow_empty=args.allow_empty)
    elif args.command == "report":
        parquet_overwrite(getattr(reports, args.name)(spark, args.data_dir), args.output)
    else:
        jobs.ingest_feed(spark, box_score_lines(spark, args.data_dir), jobs.FeedStore(args.store))


if __name__ == "__main__":
    main()
