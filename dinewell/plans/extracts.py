"""Jobs over the dated tab-separated extract lines (``extract_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell.functions.dates import day_key_of_name, iso_date_in_name
from dinewell.functions.text import strip_cr
from dinewell.sources.extracts import extract_problem, parse_extract_lines as parse_lines
from dinewell.sources.tables import read_table


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")


def parse_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line as a typed listing row, bad values NULL."""
    return parse_lines(extract_lines(spark, tables_dir))


def extract_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines with a wrong field count or an unreadable number."""
    lines = extract_lines(spark, tables_dir)
    flagged = lines.select("extract_file", "line_no", "line", extract_problem(F.col("line")).alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def extract_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines, blank, bad and repeated lines, distinct restaurants.

    Two aggregations keyed by file: one over lines (partial aggregation
    map-side) and one over distinct (file, line_no, line) and restaurant ids.
    """
    lines = extract_lines(spark, tables_dir)
    parsed = lines.select(
        "extract_file",
        "line_no",
        "line",
        (strip_cr(F.col("line")) == F.lit("")).alias("blank"),
        extract_problem(F.col("line")).isNotNull().alias("bad"),
    )
    typed = parse_lines(lines, keep=["extract_file", "line_no", "line"]).select("extract_file", "res_id")
    counts = parsed.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("bad").alias("bad_lines"),
    )
    distinct_lines = (
        lines.select("extract_file", "line_no", "line").distinct().groupBy("extract_file").agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    restaurants = typed.where(F.col("res_id").isNotNull()).groupBy("extract_file").agg(
        F.count_distinct("res_id").alias("restaurants")
    )
    return (
        counts.join(distinct_lines, "extract_file")
        .join(restaurants, "extract_file", "left")
        .select(
            "extract_file",
            "lines",
            "blank_lines",
            "bad_lines",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
            F.coalesce("restaurants", F.lit(0)).alias("restaurants"),
        )
    )


def day_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-of-month keys that two or more distinct extract dates would share."""
    lines = extract_lines(spark, tables_dir)
    per_file = lines.groupBy("extract_file").agg(F.count(F.lit(1)).alias("n"))
    dated = per_file.select(
        iso_date_in_name(F.col("extract_file")).alias("date"), "n"
    ).select("date", day_key_of_name(F.col("date")).alias("day_key"), "n")
    return (
        dated.groupBy("day_key")
        .agg(F.array_sort(F.collect_set("date")).alias("dates"), F.sum("n").cast("bigint").alias("lines"))
        .where(F.size("dates") >= 2)
        .select("day_key", "dates", "lines")
    )
