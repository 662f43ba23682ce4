"""Command line: run a report, export it, load extracts or run a stream.

Examples (with ``spark-submit stocksight/cli.py ...`` or
``python -m stocksight ...``)::

    stocksight report stock_movement_monthly --source /data/extracts \\
        --out /data/reports/stock_movement_monthly
    stocksight export order_headers --source /data/extracts --out /data/exports
    stocksight load --source /landing/extracts --out /data/store
    stocksight stream order_status_monthly_stream --source /landing/sales_order \\
        --out /tables/order_status_monthly --checkpoint /checkpoints/status

Report parameters go as ``--param name=value`` (for example
``--param language_id=1``); values are read as integers where possible.
"""

from __future__ import annotations

import argparse
import sys

from stocksight import jobs, streaming
from stocksight.session import build_session
from stocksight.sources.tables import read_table

# Streams and the static tables each needs besides its landing folder.
STREAMS = {
    "incremental_order_ingest": (),
    "order_header_upsert_stream": (),
    "order_status_monthly_stream": (),
    "daily_order_intake_stream": (),
    "order_lines_stream_dedup": (),
    "late_order_alerts_stream": (),
    "customer_silence_alerts_stream": (),
    "collections_monthly_stream": ("customer_master",),
    "stock_out_monthly_stream": ("stock_transaction", "pack", "item", "language_text"),
}


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        try:
            out[key] = int(value)
        except ValueError:
            out[key] = value
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stocksight", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="run a report and write it as Parquet")
    r.add_argument("name", choices=sorted(jobs.REPORTS))
    r.add_argument("--source", required=True, help="folder of <table>.parquet extracts")
    r.add_argument("--out", required=True, help="new folder for the result")
    r.add_argument("--param", action="append", help="report parameter name=value")
    e = sub.add_parser("export", help="store a report as <out>/<name>, in place of an earlier export")
    e.add_argument("name", choices=sorted(jobs.REPORTS))
    e.add_argument("--source", required=True)
    e.add_argument("--out", required=True)
    e.add_argument("--format", choices=("parquet", "xlsx"), default="parquet",
                   help="Parquet files or spreadsheet workbooks")
    ld = sub.add_parser("load", help="check every extract and store it")
    ld.add_argument("--source", required=True)
    ld.add_argument("--out", required=True)
    s = sub.add_parser("stream", help="run a streaming job")
    s.add_argument("name", choices=sorted(STREAMS))
    s.add_argument("--source", required=True, help="landing folder of extract files")
    s.add_argument("--out", required=True, help="output table folder")
    s.add_argument("--checkpoint", required=True, help="checkpoint folder")
    s.add_argument("--static", default=None,
                   help="folder of <table>.parquet extracts for the static lookups")
    s.add_argument("--pattern", default="*.parquet",
                   help="file name pattern of the extract in the landing folder")
    s.add_argument("--continuous", action="store_true",
                   help="keep running instead of processing what has landed")
    s.add_argument("--interval", default="1 minute")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "report":
        df = jobs.REPORTS[args.name](spark, args.source, **_params(args.param))
        df.write.parquet(args.out)
    elif args.command == "export":
        jobs.export_report(spark, args.source, args.name, args.out, args.format)
        print(f"{args.out}/{args.name}")
    elif args.command == "load":
        jobs.load_raw_extracts(spark, args.source, args.out).show(truncate=False)
    else:
        start = getattr(streaming, args.name)
        needs = STREAMS[args.name]
        options = dict(pattern=args.pattern, available_now=not args.continuous,
                       interval=args.interval)
        if needs:
            if not args.static:
                raise SystemExit(f"{args.name} needs --static with {', '.join(needs)}")
            static = {n: read_table(spark, args.static, n) for n in needs}
            first = static if len(needs) > 1 else static[needs[0]]
            query = start(spark, args.source, first, args.out, args.checkpoint, **options)
        else:
            query = start(spark, args.source, args.out, args.checkpoint, **options)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
