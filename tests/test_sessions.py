"""Results do not depend on session settings: time zone, partition overwrite mode, checkpoint folder."""

# Log records, listings and lines below are made up for the tests.

import contextlib
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dinewell import session
from dinewell.functions.dates import parse_log_time
from dinewell.functions.text import split_quoted_csv
from dinewell.operators.audit import run_records
from dinewell.operators.warehouse import Warehouse
from dinewell.schemas import LISTING_WITH_FILEDATE


@contextlib.contextmanager
def setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_log_times_in_hours_that_clocks_skip_or_repeat(spark, zone):
    starts = [dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 11, 5, 5, 30), dt.datetime(2023, 11, 5, 6, 30)]
    seconds = [int(s.replace(tzinfo=dt.timezone.utc).timestamp()) for s in starts]
    with setting(spark, "spark.sql.session.timeZone", zone):
        instants = spark.createDataFrame([(s,) for s in seconds], "s bigint").select(F.timestamp_seconds("s").alias("start"))
        steps = instants.select("start", F.col("start").alias("end"), F.lit("m").alias("job_step"), F.lit(None).cast("string").alias("command"), F.lit(False).alias("failed"))
        rows = run_records(steps).withColumn("read", parse_log_time(F.col("start_time")).cast("string")).orderBy("start_time").collect()
    assert [r.start_time for r in rows] == [s.strftime("%Y-%m-%d_%H:%M:%S") for s in starts]
    assert [r.job_id for r in rows] == [s.strftime("%d%m%y%m") + str(n) for s, n in zip(starts, seconds, strict=True)]
    assert [r.read for r in rows] == [str(s) for s in starts]


def test_restore_with_dynamic_overwrite_drops_newer_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = lambda *dates: spark.createDataFrame([tuple([1] + [None] * 19 + [date]) for date in dates], LISTING_WITH_FILEDATE)
    wh.create_tables()
    wh.load_listings(rows("2024-05-01"))
    wh.snapshot("20240501_020000")
    wh.overwrite_partitions(rows("2024-05-02"))
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        wh.restore(dt.datetime(2024, 5, 1, 12))
    assert [r.filedate for r in wh.read("listings").collect()] == ["2024-05-01"]


def test_fields_split_at_commas_outside_quotes(spark):
    lines = {
        'a,b,"c,d': ["a", "b", '"c,d'],
        'a,"b,c",d': ["a", "b,c", "d"],
        ',"x ""y""",': ["", 'x "y"', ""],
        'a"b,c"d,e': ['a"b,c"d', "e"],
        "a," + '"' * 20_000 + ",b": ["a", '"' * 9_999, "b"],
        '"x",' * 16_000 + "y": ["x"] * 16_000 + ["y"],
    }
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", split_quoted_csv(F.col("line")).alias("f"))
    assert {r.line: r.f for r in got.collect()} == lines


class _Context:
    """Stands for a session without ``spark.checkpoint.dir``; Spark refuses to set it later."""

    def __init__(self, master):
        self.sparkContext, self.conf, self.master, self.folder = self, self, master, None

    def get(self, key, default=None):
        return default

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_local_session_without_a_checkpoint_folder_gets_one():
    local = _Context("local[2]")
    assert session.checkpoint_root(local) == session.checkpoint_root(local) == local.folder
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Context("spark://host:7077"))
