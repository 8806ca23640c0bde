"""Command-line jobs, for ``spark-submit`` or ``python -m casewise.jobs``.

    rebuild    --source ROOT --target DIR [--as-of TS] [--reports a,b] [--parallel N]
    freshness  --target DIR [--expected TS] [--reports a,b]
    ingest     --source RAW_ROOT --target DIR
    stream     --job NAME --feed DIR --output DIR [--files-per-trigger N] [--continuous]

Each job uses the active session when one exists (as under spark-submit)
and otherwise builds one with the library's recommended settings. Results
of ``rebuild``, ``freshness`` and ``ingest`` are printed as a small table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from casewise.session import build_session


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session(app="casewise-job")


def _names(text: str | None) -> list[str] | None:
    return [n.strip() for n in text.split(",") if n.strip()] if text else None


def _show(summary):
    """Print all rows of a job's summary, which has a few per table or report."""
    summary.show(max(summary.count(), 1), truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casewise.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("rebuild", help="recompute and store the reports")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--as-of")
    p.add_argument("--reports")
    p.add_argument("--parallel", type=int, default=4)
    p = sub.add_parser("freshness", help="probe the stored reports")
    p.add_argument("--target", required=True)
    p.add_argument("--expected")
    p.add_argument("--reports")
    p = sub.add_parser("ingest", help="validate raw extracts into curated tables")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p = sub.add_parser("stream", help="run a streaming job over landed log files")
    p.add_argument("--job", required=True, choices=["latest_case_action", "current_status_counts",
                                                    "hourly_action_counts"])
    p.add_argument("--feed", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--files-per-trigger", type=int)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "rebuild":
        from casewise.plans.refresh import rebuild_reports

        out = rebuild_reports(spark, args.source, args.target, args.as_of, _names(args.reports), args.parallel)
        _show(out.orderBy("report"))
        return 1 if out.filter("status = 'failed'").count() else 0
    if args.command == "freshness":
        from casewise.plans.refresh import report_freshness

        _show(report_freshness(spark, args.target, _names(args.reports), args.expected).orderBy("report"))
        return 0
    if args.command == "ingest":
        from casewise.sources.ingest import ingest_case_extracts

        _show(ingest_case_extracts(spark, args.source, args.target).orderBy("table", "status", "reason"))
        return 0
    from casewise.streaming.case_state import run_case_state_job

    query = run_case_state_job(spark, args.job, args.feed, args.output, args.files_per_trigger,
                               available_now=not args.continuous)
    if args.continuous:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
