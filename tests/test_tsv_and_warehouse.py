"""TSV dialects, the manifest, partition overwrite and table lifecycle."""

# Restaurant names, places, ids, log lines and JSON bodies below are made up for the tests.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.operators.warehouse import Warehouse

T0 = dt.datetime(2023, 5, 1, 10, 0, 0)


def listing(res_id, name, filedate=None, **kw):
    row = {c: None for c in schemas.LISTING_COLUMNS}
    row.update(res_id=res_id, name=name, **kw)
    if filedate is not None:
        row["filedate"] = filedate
    return row


def frame(spark, rows, with_date=False):
    schema = schemas.LISTING_WITH_FILEDATE if with_date else schemas.LISTING
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_partition_overwrite_keeps_other_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    wh.load_listings(frame(spark, [listing(1, "a", "2023-05-01"), listing(2, "b", "2023-05-02"), listing(3, "c", "08")], True))
    wh.overwrite_partitions(frame(spark, [listing(4, "d", "2023-05-02"), listing(5, "e", "2023-05-03")], True))
    got = sorted((r.filedate, r.res_id) for r in wh.read("listings").collect())
    assert got == [("08", 3), ("2023-05-01", 1), ("2023-05-02", 4), ("2023-05-03", 5)]
    # the two-digit key stays text, not the number 8
    assert wh.read("listings").schema["filedate"].dataType.simpleString() == "string"


def test_create_twice_keeps_rows_and_purge_empties(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_listings(frame(spark, [listing(1, "a", "2023-05-01")], True))
    wh.create_tables()
    wh.create_tables()
    counts = {r.table_name: r.row_count for r in wh.table_counts().collect()}
    assert counts == {"listings": 1, "listings_staging": 0, "country_dim": 0, "run_log": 0}
    snap = {r.table_name: r.row_count for r in wh.snapshot("20230701_020000").collect()}
    assert snap["listings"] == 1
    wh.drop_tables(purge=True)
    wh.create_tables()
    assert {r.row_count for r in wh.table_counts().collect()} == {0}
    copy = spark.read.schema(schemas.LISTING_WITH_FILEDATE).parquet(wh.path("listings_20230701_020000"))
    assert copy.count() == 1 and copy.first().filedate == "2023-05-01"


def test_dynamic_overwrite_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = frame(spark, [listing(1, "a", "2023-05-01"), listing(1, "a", "2023-05-01")], True)
    wh.overwrite_partitions(rows)
    wh.overwrite_partitions(rows)
    assert wh.read("listings").count() == 2
    assert wh.read("listings").where(F.col("filedate") == "2023-05-01").count() == 2


def test_register_exposes_tables_in_the_catalog(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    wh.load_listings(frame(spark, [listing(1, "a", "2023-05-01"), listing(2, "b", "07")], True))
    wh.register("warehouse_test")
    rows = spark.sql("SELECT filedate, res_id FROM warehouse_test.listings WHERE filedate = '07'").collect()
    assert [(r.filedate, r.res_id) for r in rows] == [("07", 2)]
    assert spark.table("warehouse_test.country_dim").count() == 0
