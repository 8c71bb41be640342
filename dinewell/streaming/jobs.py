"""Streaming jobs over landed page lines and run-log lines.

Every job reads its input table as a file stream with an explicit schema,
keeps its progress in a checkpoint folder and can be stopped and restarted at
any point: the file source and sink logs, or the versioned keyed table, make
each input row count exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.operators.audit import failure_alerts
from dinewell.operators.warehouse import SCHEMAS, hadoop_path
from dinewell.schemas import RUN_LOG_COLUMNS
from dinewell.session import new_work_dir
from dinewell.sources.pages import flatten_landed
from dinewell.sources.runlog import parse_run_log_lines
from dinewell.streaming.versioned import KeyedLog

RUN_DATE = "2023-07-01"


def stream_files(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                 max_files_per_trigger: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (optionally only names matching ``name_glob``).

    With ``archive_dir`` the stream moves each file there once a batch that
    read it has been committed, as the landing folder's archive.
    """
    reader = spark.readStream.schema(schema)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A whole input table as a stream, whether it is one file or a folder of part files."""
    folder, file = tables_dir.rstrip("/"), f"{name}.parquet"
    schema = spark.read.parquet(f"{folder}/{file}").schema
    files, path = hadoop_path(spark, f"{folder}/{file}")
    if files.getFileStatus(path).isDirectory():
        return stream_files(spark, f"{folder}/{file}", schema)
    return stream_files(spark, folder, schema, file)  # a file stream needs a folder to watch


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


# --- incremental page ingest -------------------------------------------------


def ingest_pages(lines: DataFrame, target: str, checkpoint: str, run_date: str) -> None:
    """Flatten each newly landed line once into ``target``, partitioned by run date."""
    listings = flatten_landed(lines).withColumn("filedate", F.lit(run_date))
    writer = (
        listings.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("filedate")
        .outputMode("append")
        .option("path", target)
    )
    _run(writer)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table as committed by the file sink's log."""
    return spark.read.schema(SCHEMAS["listings"]).parquet(target)


def incremental_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed page lines into a listing table partitioned by run date."""
    work = new_work_dir(spark, "page-ingest")
    lines = stream_table(spark, tables_dir, "search_pages")
    ingest_pages(lines, f"{work}/listings", f"{work}/checkpoint", RUN_DATE)
    return read_ingested(spark, f"{work}/listings").select(*schemas.LISTING_COLUMNS, "filedate")


# --- failure alerts ----------------------------------------------------------


def stream_failure_alerts(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Emit one alert per new distinct failed run record; state remembers records seen."""
    records = parse_run_log_lines(lines).where(F.col("status") == F.lit("FAILED"))
    unique = records.dropDuplicates(RUN_LOG_COLUMNS)
    alerts = failure_alerts(unique)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    _run(writer)


def streaming_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming alerts for failed run records, never repeated across restarts."""
    work = new_work_dir(spark, "stream-alerts")
    stream_failure_alerts(stream_table(spark, tables_dir, "run_log_lines"), f"{work}/alerts", f"{work}/checkpoint")
    return spark.read.schema(schemas.ALERT).parquet(f"{work}/alerts")


# --- keyed tables ------------------------------------------------------------


def count_city_listings(rows: DataFrame) -> DataFrame:
    """Listings per (landed_date, city) of one micro-batch."""
    return rows.groupBy("landed_date", "city").agg(F.count(F.lit(1)).alias("listings"))


def sum_city_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("landed_date", "city").agg(F.sum("listings").cast("bigint").alias("listings"))


def run_keyed(stream: DataFrame, table: KeyedLog, checkpoint: str) -> None:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.apply)
    _run(writer)


def read_keyed(stream: DataFrame, table: KeyedLog) -> DataFrame:
    """The table that ``stream`` feeds, empty if nothing has landed."""
    rows = table.read()
    return table.combine(table.partial(stream.sparkSession.createDataFrame([], stream.schema))) if rows is None else rows


def streaming_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of listings per landing day and city as pages land."""
    work = new_work_dir(spark, "stream-city-counts")
    lines = stream_table(spark, tables_dir, "search_pages")
    listings = flatten_landed(lines, keep=["landed_at"]).select(
        F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("landed_at").cast("timestamp_ntz"))).alias("landed_date"),
        "city",
    )
    table = KeyedLog(spark, f"{work}/city_counts", count_city_listings, sum_city_counts)
    run_keyed(listings, table, f"{work}/checkpoint")
    return read_keyed(listings, table).select("landed_date", "city", "listings")


RATING_COLUMNS = ["res_id", "aggregate_rating", "rating_text", "votes", "landed_at"]


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Per restaurant, the rating of its latest landing (then most votes, NULL lowest)."""
    best = F.max_by(F.struct(*RATING_COLUMNS), F.struct(F.col("landed_at"), F.col("votes")))
    return rows.select(*RATING_COLUMNS).groupBy("res_id").agg(best.alias("r")).select("r.*")


def streaming_latest_rating_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each restaurant's latest seen rating and votes into a table keyed by res_id."""
    work = new_work_dir(spark, "stream-latest-rating")
    lines = stream_table(spark, tables_dir, "search_pages")
    listings = flatten_landed(lines, keep=["landed_at"]).where(F.col("res_id").isNotNull())
    table = KeyedLog(spark, f"{work}/latest_ratings", latest_ratings, latest_ratings)
    run_keyed(listings, table, f"{work}/checkpoint")
    return read_keyed(listings, table).select(*RATING_COLUMNS)


LINE_COLUMNS = ["source_file", "line_no", "body", "first_landed"]


def first_landings(rows: DataFrame) -> DataFrame:
    """One row per (source_file, line_no, body) with its earliest landing.

    Lines are keyed by a SHA-256 digest of the body, so the shuffle key stays
    small whatever the page size.
    """
    if "first_landed" not in rows.columns:
        rows = rows.withColumnRenamed("landed_at", "first_landed")
    keyed = rows.select(*LINE_COLUMNS).withColumn("_h", F.sha2("body", 256))
    return keyed.groupBy("source_file", "line_no", "_h").agg(
        F.min_by("body", "first_landed").alias("body"), F.min("first_landed").alias("first_landed")
    ).select(*LINE_COLUMNS)


def streaming_page_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass each distinct landed line once, with its earliest landing time."""
    work = new_work_dir(spark, "stream-page-dedup")
    lines = stream_table(spark, tables_dir, "search_pages")
    table = KeyedLog(spark, f"{work}/distinct_lines", first_landings, first_landings)
    run_keyed(lines, table, f"{work}/checkpoint")
    return read_keyed(lines, table).select(*LINE_COLUMNS)
