"""Command line: run the daily job over two feeds.

    python -m relaylog --messages PATH --statuses PATH --namespace NAME --export-dir PATH
                       [--format parquet|csv] [--as-of "2024-06-01 00:00:00"] [--mode replace|append]
                       [--allow-missing-feeds]

Feeds are read with the declared schemas. The job writes the raw feeds, the
duplicate records and the quality report as tables in the namespace, then
derives the rollup, the unified view and the two dq tables from the stored raw
tables. If a table write fails, the files are exported instead. The written
tables and their row counts are printed as JSON.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from relaylog.plans.pipeline import daily_etl_run
from relaylog.schemas import MESSAGE_SCHEMA, STATUS_SCHEMA
from relaylog.session import build_session
from relaylog.sources.feeds import read_csv_feed
from relaylog.sources.tables import read_parquet


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="relaylog", description="Run the daily message-delivery job.")
    p.add_argument("--messages", required=True)
    p.add_argument("--statuses", required=True)
    p.add_argument("--namespace", required=True)
    p.add_argument("--export-dir", required=True)
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p.add_argument("--as-of", default=None, help="run time, default now (UTC)")
    p.add_argument("--mode", default="replace")
    p.add_argument("--allow-missing-feeds", action="store_true")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.UTC).replace(tzinfo=None)
    spark = build_session(args.master, app_name="relaylog-daily")
    if args.format == "csv":
        messages = read_csv_feed(spark, args.messages, MESSAGE_SCHEMA, allow_missing=args.allow_missing_feeds)
        statuses = read_csv_feed(spark, args.statuses, STATUS_SCHEMA, allow_missing=args.allow_missing_feeds)
    else:
        messages = read_parquet(spark, args.messages, MESSAGE_SCHEMA, allow_missing=args.allow_missing_feeds)
        statuses = read_parquet(spark, args.statuses, STATUS_SCHEMA, allow_missing=args.allow_missing_feeds)
    written = daily_etl_run(messages, statuses, as_of, args.namespace, args.export_dir, mode=args.mode)
    print(json.dumps(dict(written)))


if __name__ == "__main__":
    main()
