"""Command line: run a promotion, a status check, the incremental promotion,
or any named report over a folder of tables.

    python -m stageflow promote --staging S --documents D --target T [--as-of ISO] [--no-purge] [--resume]
    python -m stageflow status --staging S
    python -m stageflow stream --staging DIR --documents D --target T --checkpoint C [--every "5 minutes"] [--max-files N]
    python -m stageflow audit-stream --staging DIR --output O --checkpoint C [--every "5 minutes"]
    python -m stageflow report NAME --tables DIR [--as-of ISO] [--rows 20 | --output DIR]

Changes to a table are prepared in a hidden folder of that table, so a command
that was stopped can be run again.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from dataclasses import asdict
from datetime import datetime

from stageflow.plans import backfill, backlog, curation, diagnostics, documents, history, promotion, quality
from stageflow.session import build_session, size_for_tables
from stageflow.sources.tables import LeadTables

REPORT_MODULES = (documents, backfill, quality, backlog, promotion, diagnostics, curation, history)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stageflow")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("promote")
    p.add_argument("--staging", required=True)
    p.add_argument("--documents", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--as-of", type=datetime.fromisoformat)
    p.add_argument("--no-purge", action="store_true")
    p.add_argument("--resume", action="store_true", help="complete a run that was stopped, if there is one")
    s = sub.add_parser("status")
    s.add_argument("--staging", required=True)
    st = sub.add_parser("stream")
    st.add_argument("--staging", required=True)
    st.add_argument("--documents", required=True)
    st.add_argument("--target", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--as-of", type=datetime.fromisoformat)
    st.add_argument("--every", help="trigger interval; omit to process what has arrived and stop")
    st.add_argument("--max-files", type=int, help="staging files per micro-batch")
    au = sub.add_parser("audit-stream")
    au.add_argument("--staging", required=True)
    au.add_argument("--output", required=True)
    au.add_argument("--checkpoint", required=True)
    au.add_argument("--every")
    au.add_argument("--max-files", type=int)
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--as-of", type=datetime.fromisoformat)
    shown = r.add_mutually_exclusive_group()
    shown.add_argument("--rows", type=int, default=20, help="rows to print")
    shown.add_argument("--output", help="new folder for the whole result as Parquet, instead of printing rows")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command in ("promote", "stream"):
        size_for_tables(spark, args.staging, args.documents)
    if args.command == "promote":
        tables = LeadTables(args.staging, args.documents, args.target)
        report = promotion.promote(spark, tables, args.as_of, purge=not args.no_purge, resume=args.resume)
        print(json.dumps(asdict(report)))
    elif args.command == "status":
        print(json.dumps(backlog.staging_status(spark, args.staging).first().asDict(), default=str))
    elif args.command == "stream":
        from stageflow.streaming import promote_stream

        tables = LeadTables(args.staging, args.documents, args.target)
        query = promote_stream(
            spark,
            tables,
            args.checkpoint,
            args.as_of,
            available_now=not args.every,
            processing_time=args.every,
            max_files_per_trigger=args.max_files,
        )
        query.awaitTermination()
    elif args.command == "audit-stream":
        from stageflow.streaming import audit_stream

        query = audit_stream(
            spark,
            args.staging,
            args.output,
            args.checkpoint,
            available_now=not args.every,
            processing_time=args.every,
            max_files_per_trigger=args.max_files,
        )
        query.awaitTermination()
    else:
        fn = _report(args.name)
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
        result = fn(spark, args.tables, **kwargs)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
