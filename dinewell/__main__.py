"""Command line: run the warehouse load steps over landed files.

    python -m dinewell step-one  --landing DIR --extracts DIR --warehouse DIR --run-date YYYY-MM-DD
    python -m dinewell step-two  --extracts DIR --countries PATH --warehouse DIR [--dialect safe|plain]
    python -m dinewell direct    --landing DIR --warehouse DIR --run-date YYYY-MM-DD
    python -m dinewell rebuild   --landing DIR --countries PATH --warehouse DIR --run-date YYYY-MM-DD [--steps both|one|two]
    python -m dinewell ingest    --landing DIR --warehouse DIR --checkpoint DIR --run-date YYYY-MM-DD [--archive DIR]
    python -m dinewell daily     --landing DIR --warehouse DIR
    python -m dinewell run-log   --logs PATH --warehouse DIR
    python -m dinewell restore   --warehouse DIR --to YYYY-MM-DDTHH:MM:SS

Step one and the daily load skip landings that an earlier run of them has
handled.  ``run-log`` appends the records of one log file or of a whole folder.
``restore`` brings back the newest snapshot taken at or before a time (UTC).

Landing folders hold JSON-lines page files; the file name is the source file
and its modification time the landing time.  Each step appends a run-log
record to the warehouse and an alert when it fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dinewell.functions.text import file_name_text


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m dinewell")
    sub = p.add_subparsers(dest="command", required=True)
    one = sub.add_parser("step-one", help="landed pages to dated TSV extracts")
    two = sub.add_parser("step-two", help="extracts through staging into listing partitions")
    direct = sub.add_parser("direct", help="landed pages straight into listing partitions")
    rebuild = sub.add_parser("rebuild", help="snapshot, drop, recreate, step one, then step two")
    ingest = sub.add_parser("ingest", help="stream newly landed lines into the listing table once")
    daily = sub.add_parser("daily", help="load the days that landed since the last run")
    run_log = sub.add_parser("run-log", help="append run-log files to the run log")
    restore = sub.add_parser("restore", help="bring the tables back from a snapshot")
    daily.add_argument("--landing", required=True)
    run_log.add_argument("--logs", required=True)
    restore.add_argument("--to", required=True, type=dt.datetime.fromisoformat)
    for s in (one, direct, rebuild, ingest):
        s.add_argument("--landing", required=True)
        s.add_argument("--run-date", required=True)
    for s in (one, two, direct, rebuild, ingest, daily, run_log, restore):
        s.add_argument("--warehouse", required=True)
    for s in (one, two, rebuild):
        s.add_argument("--extracts", required=s is not rebuild)
    for s in (two, rebuild):
        s.add_argument("--countries", required=True)
    two.add_argument("--dialect", choices=["safe", "plain"], default="safe")
    rebuild.add_argument("--steps", choices=["both", "one", "two"], default="both")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--archive")
    return p


def _landed_lines(stream_or_batch):
    """Text lines of landed files as landed lines (no line numbers from the text reader)."""
    return stream_or_batch.select(
        file_name_text(F.col("_metadata.file_name")).alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def run(spark: SparkSession, argv: list[str]) -> None:
    from dinewell.operators import steps
    from dinewell.operators.audit import StepAudit, append_run_log
    from dinewell.operators.warehouse import Warehouse
    from dinewell.plans.loads import rebuild
    from dinewell.session import small_files
    from dinewell.sources.countries import read_country_file
    from dinewell.sources.extracts import read_extract_folder
    from dinewell.sources.pages import read_landing_folder
    from dinewell.sources.runlog import read_run_log_files
    from dinewell.streaming.jobs import ingest_pages

    args = _parser().parse_args(argv)
    wh = Warehouse(spark, args.warehouse)
    wh.create_tables()
    audit = StepAudit(spark, wh.path("run_log"), wh.path("alerts"))
    if args.command == "step-one":
        with audit.step("module_1", "step-one"):
            handled = wh.path("handled_landings")
            landed = steps.new_landings(read_landing_folder(spark, args.landing), handled)
            steps.write_dated_extracts(landed, args.extracts, args.run_date, handled)
    elif args.command == "step-two":
        with audit.step("module_2", "step-two"):
            steps.load_country_rows(wh, read_country_file(spark, args.countries))
            if args.dialect == "safe":
                steps.load_extract_folder(wh, args.extracts)
            else:
                steps.load_extract_lines(wh, read_extract_folder(spark, args.extracts))
    elif args.command == "direct":
        with audit.step("module_1", "direct"):
            steps.direct_route(wh, read_landing_folder(spark, args.landing), args.run_date)
    elif args.command == "rebuild":
        rebuild(
            wh,
            args.warehouse,
            read_landing_folder(spark, args.landing),
            read_country_file(spark, args.countries),
            args.run_date,
            dt.datetime.now(dt.timezone.utc),
            which=args.steps,
            extracts_dir=args.extracts,
        )
    elif args.command == "daily":
        steps.load_daily_landings(wh, read_landing_folder(spark, args.landing), wh.path("daily_landings"))
    elif args.command == "run-log":
        with small_files(spark):
            append_run_log(read_run_log_files(spark, args.logs), wh.path("run_log"))
    elif args.command == "restore":
        wh.restore(args.to)
    elif args.command == "ingest":
        reader = spark.readStream.schema("value string")
        if args.archive:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", args.archive)
        with audit.step("module_1", "ingest"):
            ingest_pages(_landed_lines(reader.text(args.landing)), wh.path("ingested_listings"), args.checkpoint, args.run_date)


def main(argv: list[str] | None = None) -> None:
    from dinewell.session import build_session

    spark = build_session(app_name="dinewell")
    try:
        run(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
