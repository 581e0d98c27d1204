"""Command-line entry points, for ``spark-submit`` or ``python -m aerolake.cli``.

    spark-submit aerolake/cli.py build-reports --raw <raw_root> \\
        --output_pm25 <path> --output_all_pm <path> [--start 2020-01-19 --end 2020-01-25]
    spark-submit aerolake/cli.py backfill --source <root> --raw <raw_root> --start ... --end ...
    spark-submit aerolake/cli.py land-day --source <root> --raw <raw_root> --day 2020-01-19
    spark-submit aerolake/cli.py ingest-new --source <root> --raw <raw_root> --checkpoint <dir>
    spark-submit aerolake/cli.py pipeline --source <root> --lake <root> --database <db>
    spark-submit aerolake/cli.py publish --lake <root> --catalog <dir> --database <db>
    spark-submit aerolake/cli.py repair --source <root> --raw <raw_root>
    spark-submit aerolake/cli.py withdraw --lake <root> --provider <sourceName>
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from aerolake.schema import DEFAULT_END, DEFAULT_START


def _day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aerolake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("build-reports", help="write the PM2.5 and all-PM Parquet reports")
    r.add_argument("--raw", required=True, help="raw zone root (JSON lines, gzip or plain)")
    r.add_argument("--output_pm25", required=True)
    r.add_argument("--output_all_pm", required=True)
    r.add_argument("--mode", default="errorifexists", help="save mode; by default an existing path fails")

    for name in ("backfill", "land-day", "ingest-new", "pipeline", "repair"):
        s = sub.add_parser(name)
        s.add_argument("--source", required=True, help="source root holding yyyy-MM-dd day folders")
        if name == "pipeline":
            s.add_argument("--lake", required=True)
            s.add_argument("--database", required=True)
            s.add_argument("--mode", default="errorifexists")
        else:
            s.add_argument("--raw", required=True)
        if name == "land-day":
            s.add_argument("--day", type=_day, required=True)
        if name == "ingest-new":
            s.add_argument("--checkpoint", required=True)
            s.add_argument("--max-files-per-trigger", type=int, default=None)
    t = sub.add_parser("publish", help="publish the raw zone and the reports that a lake already has as tables")
    t.add_argument("--lake", required=True)
    t.add_argument("--database", required=True)
    w = sub.add_parser("withdraw", help="take one provider's measurements out of the raw zone and the reports")
    w.add_argument("--lake", required=True)
    w.add_argument("--provider", required=True, help="the exact sourceName")
    for s in (t, sub.choices["pipeline"]):
        s.add_argument("--sampling-ratio", type=float, default=1.0, help="share of raw lines read to infer the raw table's schema")
        s.add_argument("--catalog", required=s is t, help="folder that keeps the tables' definitions, so that they outlive this job")
    for s in (r, sub.choices["pipeline"]):
        s.add_argument("--num-files", type=int, default=1, help="Parquet files per report; 0 for one per task")
    for s in (r, sub.choices["backfill"], sub.choices["pipeline"]):
        s.add_argument("--start", type=_day, default=DEFAULT_START)
        s.add_argument("--end", type=_day, default=DEFAULT_END)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    from aerolake.plans import ingest, pipeline, upkeep
    from aerolake.session import build_session
    from aerolake.streaming import jobs as streaming

    spark = build_session(f"aerolake-{args.command}")
    if args.command == "build-reports":
        pipeline.build_reports(
            spark, args.raw, args.output_pm25, args.output_all_pm, args.start, args.end, args.mode, args.num_files or None
        )
    elif args.command == "backfill":
        ingest.backfill(spark, args.source, args.raw, args.start, args.end)
    elif args.command == "land-day":
        ingest.land_day(spark, args.source, args.raw, args.day)
    elif args.command == "ingest-new":
        streaming.ingest_new(spark, args.source, args.raw, args.checkpoint, args.max_files_per_trigger)
    elif args.command == "pipeline":
        pipeline.run_pipeline(
            spark, args.source, args.lake, args.database, args.start, args.end, args.mode, args.num_files or None,
            args.sampling_ratio,
        )
    elif args.command == "repair":
        upkeep.repair_raw_zone(spark, args.source, args.raw).orderBy("fetch_date").show(10_000)
    elif args.command == "withdraw":
        raw, *reports = pipeline.lake_folders(args.lake)
        upkeep.withdraw_source(spark, raw, reports, args.provider).orderBy("fetch_date").show(10_000)
    if getattr(args, "catalog", None):
        pipeline.publish_lake(spark, *pipeline.lake_folders(args.lake), args.catalog, args.database, args.sampling_ratio)
    return 0


if __name__ == "__main__":
    sys.exit(main())
