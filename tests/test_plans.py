"""Physical-plan checks: pruning, partition filters, no Python in hot paths, no listing shuffle."""

import os

from pyspark.sql import functions as F

from dinewell.operators.steps import dated_listings
from dinewell.operators.warehouse import Warehouse
from dinewell.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filter_reaches_the_scan(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_listings(read_table(spark, sf001, "stored_listings"))
    df = wh.read("listings").where(F.col("filedate") == "2023-05-11").select("res_id", "votes")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(filedate" in text and "2023-05-11" in text
    assert "ReadSchema: struct<res_id:bigint,votes:bigint>" in text


def test_direct_route_does_not_shuffle_listings_by_key(spark, sf001):
    landed = read_table(spark, sf001, "search_pages")
    listings, _ = dated_listings(landed, "2023-07-01")
    text = plan_text(listings)
    assert "BroadcastHashJoin" in text
    assert "hashpartitioning" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_json_scan_reads_only_needed_columns(spark, sf001):
    landed = read_table(spark, sf001, "search_pages")
    from dinewell.sources.pages import flatten_landed

    text = plan_text(flatten_landed(landed, keep=["source_file"]))
    assert "ReadSchema: struct<source_file:string,body:string>" in text


def test_reports_stay_in_the_jvm(spark, sf001):
    from dinewell.plans import listings, runlog

    for job in (listings.city_listing_summary, listings.top_rated_per_city, runlog.run_durations_by_step):
        text = plan_text(job(spark, os.path.dirname(sf001) + "/sf0.01"))
        assert "EvalPython" not in text
