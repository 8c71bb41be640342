"""Route reconciliation: the plain-text extract route against the direct route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.operators.steps import dated_listings
from dinewell.operators.tsv import write_plain_tsv
from dinewell.session import new_work_dir
from dinewell.sources.extracts import parse_extract_lines, read_extract_folder
from dinewell.sources.tables import read_landed_pages

RUN_DATE = "2023-07-01"
LISTING_OUT = [*schemas.LISTING_COLUMNS, "filedate"]


def _row_digest() -> F.Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in LISTING_OUT])), 256)


def reconcile_routes(direct: DataFrame, via_text: DataFrame) -> DataFrame:
    """Per partition: rows of each route, rows matching as a multiset, and rows only in one."""
    d = direct.select("filedate", _row_digest().alias("h")).groupBy("filedate", "h").agg(F.count(F.lit(1)).alias("nd"))
    t = via_text.select("filedate", _row_digest().alias("h")).groupBy("filedate", "h").agg(F.count(F.lit(1)).alias("nt"))
    both = d.join(t, ["filedate", "h"], "full_outer").fillna(0, ["nd", "nt"])
    out = both.groupBy("filedate").agg(
        F.sum("nd").cast("bigint").alias("direct_rows"),
        F.sum("nt").cast("bigint").alias("text_rows"),
        F.sum(F.least("nd", "nt")).cast("bigint").alias("matching_rows"),
    )
    return out.select(
        "filedate",
        "direct_rows",
        "text_rows",
        "matching_rows",
        (F.col("direct_rows") - F.col("matching_rows")).alias("direct_only"),
        (F.col("text_rows") - F.col("matching_rows")).alias("text_only"),
    )


def route_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare, per partition, listings loaded through plain TSV text with the direct route.

    The text route writes each file's listings with the writer defaults of a
    plain tab-separated export and reads them back the way a tab-delimited
    table with no quoting does; values holding tabs, newlines, quotes or
    padding do not survive it, and this report counts the damage.
    """
    work = new_work_dir(spark, "route-reconciliation")
    listings, _ = dated_listings(read_landed_pages(spark, tables_dir), RUN_DATE)
    direct = listings.select(*LISTING_OUT)
    write_plain_tsv(direct, f"{work}/plain_extracts", partition_by=["filedate"])
    lines = read_extract_folder(spark, f"{work}/plain_extracts")
    via_text = parse_extract_lines(lines, keep=["extract_file"]).withColumn(
        "filedate", F.regexp_extract("extract_file", r"filedate=([^/]+)", 1)
    ).select(*LISTING_OUT)
    return reconcile_routes(direct, via_text)
