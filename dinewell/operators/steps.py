"""The two load steps and the direct route, as reusable operators.

Step one turns landed pages into one dated extract per source file.  Step two
stages extract rows and publishes them into the listing table, replacing only
the partitions it loads.  The direct route goes from pages to partitions in one
plan with no text in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.functions.dates import filedate_from_name, utc_wall_clock
from dinewell.operators.audit import StepAudit
from dinewell.operators.extract_runs import (
    EXTRACT_PREFIX,
    MAX_BROADCAST_LANDINGS,
    finish_runs,
    new_landings,
    publish_extracts,
    record_handled,
)
from dinewell.operators.joins import checkpointed, join_small, join_stored
from dinewell.operators.manifest import LANDING_KEYS, assign_filedates, dated_landings, landings_of
from dinewell.operators.tsv import read_tsv
from dinewell.operators.warehouse import Warehouse, hadoop_path
from dinewell.sources.countries import parse_country_lines
from dinewell.sources.extracts import fits_quoted_listing, parse_extract_lines, quoted_fields, typed_fields
from dinewell.sources.pages import flatten_landed


def dated_listings(landed: DataFrame, run_date: str) -> tuple[DataFrame, DataFrame]:
    """Listing rows of each file's latest landing, dated by the file's place in name order.

    Returns ``(listings with source_file and filedate, dated landings)``.  The
    landed lines are read once for the landings and once for the listings.
    """
    dated = dated_landings(landings_of(landed).withColumn("run_date", F.lit(run_date).cast("date")))
    return flatten_landed(assign_filedates(landed, dated), keep=["source_file", "filedate"]), dated


def _by_landing_day(landed: DataFrame) -> tuple[DataFrame, list[str]]:
    """The landings, each taken by the run of the UTC day it landed on, and those days in order."""
    landings = checkpointed(landings_of(landed).withColumn("run_date", F.to_date(utc_wall_clock(F.col("landed_at")))))
    return landings, [str(r.run_date) for r in landings.select("run_date").distinct().orderBy("run_date").collect()]


def load_daily_landings(wh: Warehouse, landed: DataFrame, archive_path: str) -> None:
    """Load the days that landed since the last call into the listing table, one run per UTC day.

    Within a day only a file's latest landing counts.  The day's files are
    numbered in name order and dated from that day on, and a run replaces the
    partitions its listings fall in.  Several waiting days are loaded in one
    pass: each partition gets the rows of the last run that would write it.
    Landings are recorded in ``archive_path`` after the load, so a failed load
    is repeated whole and a further call without new files changes nothing.
    """
    fresh = new_landings(landed, archive_path)
    landings, days = _by_landing_day(fresh)
    if not days:
        return
    audit = StepAudit(wh.spark, wh.path("run_log"), wh.path("alerts"))
    with audit.steps("module_1", [f"daily load {day}" for day in days]):
        dated = dated_landings(landings)
        lines = join_stored(fresh, dated, LANDING_KEYS, "inner", MAX_BROADCAST_LANDINGS)
        listings = checkpointed(flatten_landed(lines, keep=["run_date", "filedate"]))
        last_runs = listings.groupBy("filedate").agg(F.max("run_date").alias("run_date"))
        wh.overwrite_partitions(
            join_small(listings, last_runs, ["filedate", "run_date"], "left_semi", MAX_BROADCAST_LANDINGS)
        )
        # Landings replaced on the same day are handled as well; they have no number of their own.
        record_handled(landings.join(dated.drop("run_date"), LANDING_KEYS, "left"), archive_path)


def _write_extracts(landed: DataFrame, landings: DataFrame, extracts_dir: str, archive_path: str) -> None:
    """Publish the extracts of one or more runs over ``landings``; of several for one date the last run's counts."""
    dated = dated_landings(landings)
    last_runs = dated.groupBy("filedate").agg(F.max("run_date").alias("run_date"))
    current = checkpointed(dated.join(last_runs, ["filedate", "run_date"], "left_semi"))
    listings = flatten_landed(assign_filedates(landed, current), keep=["filedate"])
    handled = landings.join(dated.drop("run_date"), LANDING_KEYS, "left")
    publish_extracts(listings.select(*schemas.LISTING_COLUMNS, "filedate"), current, handled, extracts_dir, archive_path)


def write_dated_extracts(landed: DataFrame, extracts_dir: str, run_date: str, archive_path: str) -> None:
    """Step one: flatten landed pages and publish one dated TSV extract per source file.

    Only a file's latest landing counts.  An extract replaces an older one of
    the same date; others stay.  Handled landings are recorded in
    ``archive_path``, from which :func:`new_landings` tells a later run what is
    left to convert.  Without landings nothing changes.
    """
    finish_runs(landed.sparkSession, extracts_dir, archive_path)
    landings = landings_of(landed).withColumn("run_date", F.lit(run_date).cast("date"))
    if not landings.isEmpty():
        _write_extracts(landed, landings, extracts_dir, archive_path)


def write_daily_extracts(wh: Warehouse, landed: DataFrame, extracts_dir: str, archive_path: str) -> None:
    """Step one for every UTC day that landed since the last call, one run per day, in date order.

    Each day's files are dated from that day on, and their extracts replace
    those that earlier days left for the same dates, even by empty ones.
    Several waiting days are converted in one pass.  A call that stopped
    anywhere can be repeated; without new landings nothing changes.
    """
    finish_runs(wh.spark, extracts_dir, archive_path)
    fresh = new_landings(landed, archive_path)
    landings, days = _by_landing_day(fresh)
    if not days:
        return
    audit = StepAudit(wh.spark, wh.path("run_log"), wh.path("alerts"))
    with audit.steps("module_1", [f"daily extracts {day}" for day in days]):
        _write_extracts(fresh, landings, extracts_dir, archive_path)


def read_extracts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """All published extracts as typed listing rows plus ``source_file`` (the extract path)."""
    pattern = f"{extracts_dir}/{EXTRACT_PREFIX}*"
    fs, hpath = hadoop_path(spark, pattern)
    if not fs.globStatus(hpath):
        empty = spark.createDataFrame([], schemas.LISTING)
        return empty.withColumn("source_file", F.lit(None).cast("string"))
    return read_tsv(spark, pattern, keep_path=True)


def read_dated_extracts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """All published extracts as the 20 listing columns and ``filedate``."""
    rows = read_extracts(spark, extracts_dir)
    return rows.select(*schemas.LISTING_COLUMNS, filedate_from_name(F.col("source_file")).alias("filedate"))


def stage(wh: Warehouse, staged: DataFrame) -> None:
    """Replace the staging table with typed rows plus their ``source_file``."""
    wh.replace("listings_staging", staged)


def publish_staging(wh: Warehouse, key: str = "iso") -> DataFrame:
    """Load staging into the listing table, overwriting only the loaded partitions.

    ``filedate`` is cut from each row's source file name: the ISO date, or with
    ``key="day"`` its last two characters.  Returns the loaded partition keys.
    """
    staged = wh.read("listings_staging")
    rows = staged.withColumn("filedate", filedate_from_name(F.col("source_file"), key=key))
    wh.overwrite_partitions(rows)
    return rows.select("filedate").distinct()


def load_extract_lines(wh: Warehouse, lines: DataFrame, key: str = "iso") -> DataFrame:
    """Step two over plain extract lines ``(extract_file, line_no, line)``."""
    staged = parse_extract_lines(lines, keep=["extract_file"]).withColumnRenamed("extract_file", "source_file")
    stage(wh, staged)
    return publish_staging(wh, key=key)


def load_quoted_extract_lines(wh: Warehouse, lines: DataFrame) -> None:
    """Load extract lines with their quoting honoured, replacing only the partitions they fall in.

    Lines that do not fit the table go to ``extract_quarantine`` with their
    file and line number; it holds those of the latest load.
    """
    fits = fits_quoted_listing(F.col("line"))
    wh.replace("extract_quarantine", lines.where(~F.coalesce(fits, F.lit(False))))
    values = lines.where(fits).select("extract_file", quoted_fields(F.col("line")).alias("_values"))
    wh.overwrite_partitions(
        values.select(*typed_fields(F.col("_values")), filedate_from_name(F.col("extract_file")).alias("filedate"))
    )


def load_extract_folder(wh: Warehouse, extracts_dir: str, key: str = "iso") -> DataFrame:
    """Step two over extracts published by step one (safe dialect)."""
    stage(wh, read_extracts(wh.spark, extracts_dir))
    return publish_staging(wh, key=key)


def load_countries(wh: Warehouse, country_lines: DataFrame) -> None:
    """Replace the country dimension with the rows of the country file's lines."""
    wh.replace("country_dim", parse_country_lines(country_lines))


def load_country_rows(wh: Warehouse, countries: DataFrame) -> None:
    """Replace the country dimension with parsed rows ``(line_no, country_code, country)``."""
    wh.replace("country_dim", countries)


def direct_route(wh: Warehouse, landed: DataFrame, run_date: str) -> None:
    """Pages straight into the listing table, replacing the partitions they date."""
    listings, _ = dated_listings(landed, run_date)
    wh.overwrite_partitions(listings)
