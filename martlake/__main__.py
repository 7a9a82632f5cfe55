"""Command-line jobs.

    python -m martlake refresh (--landed DIR | --csv DIR) --root DIR [--events DIR] [--run-date YYYY-MM-DD]
    python -m martlake ingest --topic-dir DIR --root DIR

``refresh`` loads the landed tables, from Parquet or from a folder of
``<table>_dataset.csv`` exports, builds and publishes every model and runs the
quality suite, also over the events that ``ingest`` has stored in the folder
``--events``; it exits non-zero when a check fails, after publishing.
``ingest`` streams the exported topic into the event log once and stops.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from martlake.plans.quality_suite import QualityGateError
from martlake.plans.refresh import refresh_warehouse
from martlake.session import build_session
from martlake.sources.csv_files import read_landed_csv
from martlake.sources.landed import stream_messages
from martlake.sources.schemas import RAW_TABLES
from martlake.streaming.ingest import ingest_events, read_event_log


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlake")
    sub = parser.add_subparsers(dest="job", required=True)
    refresh = sub.add_parser("refresh")
    exports = refresh.add_mutually_exclusive_group(required=True)
    exports.add_argument("--landed")
    exports.add_argument("--csv")
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--events")
    refresh.add_argument("--run-date")
    ingest = sub.add_parser("ingest")
    ingest.add_argument("--topic-dir", required=True)
    ingest.add_argument("--root", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "refresh":
        if args.csv:
            landed, unexpected = read_landed_csv(spark, args.csv)
        else:
            unexpected = []
            landed = {t: spark.read.parquet(f"{args.landed.rstrip('/')}/{t}.parquet") for t in RAW_TABLES}
        log = read_event_log(spark, f"{args.events.rstrip('/')}/log") if args.events else None
        run_date = dt.date.fromisoformat(args.run_date) if args.run_date else None
        try:
            refresh_warehouse(spark, landed, args.root, event_log=log, run_date=run_date, unexpected=unexpected).show(50, truncate=False)
        except QualityGateError as exc:
            print(exc, file=sys.stderr)
            return 1
    else:
        root = args.root.rstrip("/")
        ingest_events(stream_messages(spark, args.topic_dir), f"{root}/log", f"{root}/rejects",
                      f"{root}/checkpoint").awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
