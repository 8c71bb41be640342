"""Warehouse jobs: the two load steps, the direct route, the rebuild and table lifecycle.

Each job builds its warehouse in a fresh folder under the shared checkpoint
root, loads the current listing table from ``stored_listings``, runs, and
returns what it reads back from the tables it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.operators import steps
from dinewell.operators.audit import StepAudit, append_run_log
from dinewell.operators.tsv import read_tsv, write_tsv
from dinewell.operators.warehouse import STAMP_FORMAT, Warehouse
from dinewell.session import new_work_dir
from dinewell.sources.countries import parse_country_lines
from dinewell.sources.runlog import parse_run_log_lines
from dinewell.sources.tables import read_landed_pages, read_table

RUN_DATE = "2023-07-01"
SNAPSHOT_AT = dt.datetime(2023, 7, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
LISTING_OUT = [*schemas.LISTING_COLUMNS, "filedate"]


def _warehouse(spark: SparkSession, label: str) -> tuple[Warehouse, str]:
    work = new_work_dir(spark, label)
    return Warehouse(spark, f"{work}/warehouse"), work


def _audit(wh: Warehouse) -> StepAudit:
    return StepAudit(wh.spark, wh.path("run_log"), wh.path("alerts"))


def _with_current_listings(spark: SparkSession, tables_dir: str, label: str) -> tuple[Warehouse, str]:
    wh, work = _warehouse(spark, label)
    wh.create_tables()
    wh.load_listings(read_table(spark, tables_dir, "stored_listings"))
    return wh, work


def pages_to_dated_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step one: landed pages to one dated, headerless TSV extract per source file."""
    wh, work = _warehouse(spark, "pages-to-extracts")
    wh.create_tables()
    landed = read_landed_pages(spark, tables_dir)
    with _audit(wh).step("module_1", "pages_to_dated_extracts"):
        steps.write_dated_extracts(landed, f"{work}/extracts", RUN_DATE, f"{work}/archive")
    return steps.read_dated_extracts(spark, f"{work}/extracts")


def consecutive_day_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step one run day after day into one extract location: what it holds after the last day."""
    wh, work = _warehouse(spark, "daily-extracts")
    wh.create_tables()
    steps.write_daily_extracts(wh, read_landed_pages(spark, tables_dir), f"{work}/extracts", f"{work}/archive")
    return steps.read_dated_extracts(spark, f"{work}/extracts")


def extracts_to_partitioned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step two: extract lines through staging into the partitioned listing table."""
    wh, _ = _with_current_listings(spark, tables_dir, "extracts-to-listings")
    with _audit(wh).step("module_2", "extracts_to_partitioned_listings"):
        steps.load_countries(wh, read_table(spark, tables_dir, "country_lines"))
        steps.load_extract_lines(wh, read_table(spark, tables_dir, "extract_lines"))
    return wh.read("listings").select(*LISTING_OUT)


def filedate_day_key_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step two keyed by the legacy day-of-month key: the last two characters of the extract name."""
    wh, _ = _with_current_listings(spark, tables_dir, "day-key-load")
    with _audit(wh).step("module_2", "filedate_day_key_load"):
        steps.load_extract_lines(wh, read_table(spark, tables_dir, "extract_lines"), key="day")
    return wh.read("listings").select(*LISTING_OUT)


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and restaurants per partition after step two, marking replaced partitions."""
    wh, _ = _with_current_listings(spark, tables_dir, "partition-counts")
    loaded = steps.load_extract_lines(wh, read_table(spark, tables_dir, "extract_lines"))
    loaded_keys = loaded.select("filedate", F.lit(True).alias("loaded"))
    counts = wh.read("listings").groupBy("filedate").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("res_id").alias("restaurants")
    )
    return counts.join(loaded_keys, "filedate", "left").select(
        "filedate", "rows", "restaurants", F.coalesce("loaded", F.lit(False)).alias("loaded")
    )


def pages_to_partitioned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct route: pages into the matching partitions of the listing table in one job."""
    wh, _ = _with_current_listings(spark, tables_dir, "direct-route")
    with _audit(wh).step("module_1", "pages_to_partitioned_listings"):
        steps.direct_route(wh, read_landed_pages(spark, tables_dir), RUN_DATE)
    return wh.read("listings").select(*LISTING_OUT)


def rebuild(wh: Warehouse, work: str, landed: DataFrame, countries: DataFrame, run_date: str,
            at: dt.datetime, which: str = "both", extracts_dir: str | None = None) -> DataFrame:
    """Back up, drop and recreate the warehouse, then run step one and, if it succeeds, step two.

    ``countries`` are parsed country rows ``(line_no, country_code, country)``.
    ``which`` is ``"both"``, ``"one"`` or ``"two"``; step two alone loads the
    extracts already published in ``extracts_dir``.  By default each rebuild
    publishes to its own folder, so extracts of earlier runs are not loaded
    again.  Step one raising stops the rebuild before step two.  Returns the
    snapshot report.
    """
    if which not in ("both", "one", "two"):
        raise ValueError(f"which must be 'both', 'one' or 'two', not {which!r}")
    report = wh.snapshot(at.strftime("%Y%m%d_%H%M%S"))
    wh.drop_tables(purge=True)
    wh.create_tables()
    audit = _audit(wh)
    extracts_dir = extracts_dir or f"{work}/extracts-{at.strftime('%Y%m%d_%H%M%S')}"
    if which in ("both", "one"):
        with audit.step("module_1", "rebuild step one"):
            steps.write_dated_extracts(landed, extracts_dir, run_date, f"{work}/archive")
    if which in ("both", "two"):
        with audit.step("module_2", "rebuild step two"):
            steps.load_country_rows(wh, countries)
            steps.load_extract_folder(wh, extracts_dir)
    return report


def full_warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry point: snapshot, drop, recreate, step one, then step two."""
    wh, work = _with_current_listings(spark, tables_dir, "rebuild")
    rebuild(
        wh,
        work,
        read_landed_pages(spark, tables_dir),
        parse_country_lines(read_table(spark, tables_dir, "country_lines")),
        RUN_DATE,
        SNAPSHOT_AT,
    )
    return wh.read("listings").select(*LISTING_OUT)


def _database(work: str) -> str:
    return "dinewell_" + work.rstrip("/").rsplit("-", 1)[-1]


def create_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create absent tables twice over an existing listing table; report row counts.

    The tables are registered in the session catalog, existing listing
    partitions included, and counted through it.
    """
    wh, work = _warehouse(spark, "create-tables")
    wh.load_listings(read_table(spark, tables_dir, "stored_listings"))
    db = _database(work)
    wh.create_tables(database=db)
    wh.create_tables(database=db)
    return wh.table_counts(database=db)


def reset_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop every table with purge and create them again; every count is then 0."""
    wh, work = _with_current_listings(spark, tables_dir, "reset")
    steps.load_countries(wh, read_table(spark, tables_dir, "country_lines"))
    append_run_log(parse_run_log_lines(read_table(spark, tables_dir, "run_log_lines")), wh.path("run_log"))
    db = _database(work)
    wh.register(db)
    wh.drop_tables(purge=True, database=db)
    wh.create_tables(database=db)
    return wh.table_counts(database=db)


def warehouse_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every existing table to a timestamped backup and report rows copied."""
    wh, _ = _with_current_listings(spark, tables_dir, "snapshot")
    steps.load_countries(wh, read_table(spark, tables_dir, "country_lines"))
    append_run_log(parse_run_log_lines(read_table(spark, tables_dir, "run_log_lines")), wh.path("run_log"))
    return wh.snapshot(SNAPSHOT_AT.strftime("%Y%m%d_%H%M%S"))


def country_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the country dimension with the rows of the country file."""
    wh, _ = _warehouse(spark, "country-load")
    wh.create_tables(["country_dim"])
    steps.load_countries(wh, read_table(spark, tables_dir, "country_lines"))
    return wh.read("country_dim")


def run_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse run-log lines and append every record to the run log as written."""
    wh, _ = _warehouse(spark, "run-log-load")
    parsed = parse_run_log_lines(read_table(spark, tables_dir, "run_log_lines"))
    append_run_log(parsed, wh.path("run_log"))
    return wh.read("run_log")


def run_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the run-log lines twice, skipping records already held."""
    wh, _ = _warehouse(spark, "run-log-dedup")
    parsed = parse_run_log_lines(read_table(spark, tables_dir, "run_log_lines"))
    append_run_log(parsed, wh.path("run_log"), skip_loaded=True)
    append_run_log(parsed, wh.path("run_log"), skip_loaded=True)
    return wh.read("run_log").select(*schemas.RUN_LOG_COLUMNS)


def daily_landing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day's landings into the listing table; days already handled are skipped."""
    wh, work = _with_current_listings(spark, tables_dir, "daily-landings")
    steps.load_daily_landings(wh, read_landed_pages(spark, tables_dir), f"{work}/archive")
    return wh.read("listings").select(*LISTING_OUT)


def quoted_extract_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload old extracts with their quoting honoured, so fields holding tabs or newlines come back whole."""
    wh, _ = _with_current_listings(spark, tables_dir, "quoted-extracts")
    with _audit(wh).step("module_2", "quoted_extract_recovery"):
        steps.load_quoted_extract_lines(wh, read_table(spark, tables_dir, "extract_lines"))
    return wh.read("listings").select(*LISTING_OUT)


def warehouse_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the warehouse on three nights, the last after a reset, and restore the second night's state."""
    wh, _ = _with_current_listings(spark, tables_dir, "restore")
    steps.load_countries(wh, read_table(spark, tables_dir, "country_lines"))
    append_run_log(parse_run_log_lines(read_table(spark, tables_dir, "run_log_lines")), wh.path("run_log"))
    night = dt.timedelta(days=1)
    wh.snapshot(SNAPSHOT_AT.strftime(STAMP_FORMAT))
    steps.load_extract_lines(wh, read_table(spark, tables_dir, "extract_lines"))
    wh.snapshot((SNAPSHOT_AT + night).strftime(STAMP_FORMAT))
    wh.drop_tables(purge=True)
    wh.create_tables()
    wh.snapshot((SNAPSHOT_AT + 2 * night).strftime(STAMP_FORMAT))
    wh.restore(SNAPSHOT_AT + night + dt.timedelta(hours=10))
    return wh.read("listings").select(*LISTING_OUT)


def listings_tsv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export flattened listings as headerless TSV and read them back."""
    from dinewell.sources.pages import flatten_landed

    work = new_work_dir(spark, "tsv-export")
    rows = flatten_landed(read_landed_pages(spark, tables_dir)).select(*schemas.LISTING_COLUMNS)
    write_tsv(rows, f"{work}/listings")
    return read_tsv(spark, f"{work}/listings")


def country_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes the country file lists on two or more lines, with their names."""
    countries = parse_country_lines(read_table(spark, tables_dir, "country_lines"))
    return (
        countries.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.array_sort(F.collect_set("country")).alias("names"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
    )
