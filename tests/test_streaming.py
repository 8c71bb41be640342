"""Streaming jobs: exactly-once results across stops and restarts."""

import os

from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.sources.pages import flatten_landed
from dinewell.streaming.jobs import (
    ingest_pages,
    latest_ratings,
    read_ingested,
    run_keyed,
    stream_files,
)
from dinewell.streaming.versioned import KeyedLog


def _landing_parts(spark, sf_dir, scratch, parts=4):
    """Split the landed lines into several files, as separate landings would arrive."""
    lines = spark.read.parquet(os.path.join(sf_dir, "search_pages.parquet"))
    folders = []
    for i in range(parts):
        part = lines.where(F.pmod(F.hash("source_file", "line_no"), F.lit(parts)) == i)
        path = f"{scratch}/staged/part{i}"
        part.write.parquet(path)
        folders.append(path)
    return lines, folders


def _land(spark, folder, landing, name):
    spark.read.parquet(folder).coalesce(1).write.parquet(f"{landing}/{name}")


def test_ingest_restart_handles_each_line_once(spark, sf001, scratch):
    lines, parts = _landing_parts(spark, sf001, scratch)
    landing = f"{scratch}/landing"
    schema = lines.schema
    target, checkpoint = f"{scratch}/listings", f"{scratch}/checkpoint"
    for i, part in enumerate(parts[:2]):
        _land(spark, part, landing, f"batch{i}")
    ingest_pages(stream_files(spark, f"{landing}/*", schema), target, checkpoint, "2023-07-01")
    first = read_ingested(spark, target).count()
    for i, part in enumerate(parts[2:], start=2):
        _land(spark, part, landing, f"batch{i}")
    ingest_pages(stream_files(spark, f"{landing}/*", schema), target, checkpoint, "2023-07-01")
    ingest_pages(stream_files(spark, f"{landing}/*", schema), target, checkpoint, "2023-07-01")
    got = read_ingested(spark, target).select(*schemas.LISTING_COLUMNS)
    want = flatten_landed(lines).select(*schemas.LISTING_COLUMNS)
    assert 0 < first < got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_rating_upsert_is_order_and_restart_independent(spark, sf001, scratch):
    lines, parts = _landing_parts(spark, sf001, scratch)
    landing = f"{scratch}/landing"
    table = KeyedLog(spark, f"{scratch}/latest", latest_ratings, latest_ratings)
    for i, part in enumerate(reversed(parts)):
        _land(spark, part, landing, f"batch{i}")
        stream = flatten_landed(stream_files(spark, f"{landing}/*", lines.schema), keep=["landed_at"])
        run_keyed(stream.where(F.col("res_id").isNotNull()), table, f"{scratch}/checkpoint")
    got = table.read()
    batch = latest_ratings(flatten_landed(lines, keep=["landed_at"]).where(F.col("res_id").isNotNull()))
    key = ["res_id", "landed_at", "votes"]
    assert got.count() == batch.count()
    assert got.select(*key).exceptAll(batch.select(*key)).count() == 0


def test_replayed_batch_counts_once(spark, sf001, scratch):
    from dinewell.streaming.jobs import count_city_listings, sum_city_counts

    rows = spark.createDataFrame([("2023-05-01", "A"), ("2023-05-01", "A"), ("2023-05-02", None)], "landed_date string, city string")
    table = KeyedLog(spark, f"{scratch}/counts", count_city_listings, sum_city_counts)
    table.apply(rows, 0)
    table.apply(rows, 1)
    table.apply(rows, 1)  # a batch replayed after a failure rewrites its own folder
    got = sorted((r.landed_date, r.city, r.listings) for r in table.read().collect())
    assert got == [("2023-05-01", "A", 4), ("2023-05-02", None, 2)]


def test_compaction_keeps_the_table(spark, scratch):
    from dinewell.streaming.jobs import count_city_listings, sum_city_counts

    rows = spark.createDataFrame([("2023-05-01", "A"), ("2023-05-02", None)], "landed_date string, city string")
    table = KeyedLog(spark, f"{scratch}/counts", count_city_listings, sum_city_counts)
    for batch_id in range(3):
        table.apply(rows, batch_id)
    before = sorted(tuple(r) for r in table.read().collect())
    table.compact(1)
    table.apply(rows, 3)
    after = sorted(tuple(r) for r in table.read().collect())
    assert before == [("2023-05-01", "A", 3), ("2023-05-02", None, 3)]
    assert after == [("2023-05-01", "A", 4), ("2023-05-02", None, 4)]
