"""Odd texts and table layouts that must not lose or change rows."""

import datetime as dt

import pytest
from dinewell.operators.components import connected_components
from dinewell.plans.runlog import job_id_decode
from dinewell.sources.pages import parse_pages
from dinewell.streaming import jobs


@pytest.mark.parametrize(
    "body, valid",
    [
        ('{"restaurants":[]}', True),
        ('[{"total":1},{"total":2}]', True),
        ('{"total":1,"total":2}', True),
        (' {"total":1}\n', True),
        ('{"total":1}{"total":2}', False),
        ('{"total":1} junk}', False),
        ('{"total":1},{}', False),
        ('{"total":1}]', False),
        ('{"total":1}}', False),
        ('{"total":', False),
        ("", False),
    ],
)
def test_only_one_complete_json_value_is_a_page(spark, body, valid):
    landed = spark.createDataFrame([("f", 1, dt.datetime(2024, 1, 1), body)], "source_file string, line_no bigint, landed_at timestamp, body string")
    assert parse_pages(landed).first().is_valid is valid


def test_job_id_holds_the_start(spark, scratch):
    good = "300124011706572800,module_1,NA,2024-01-30_00:00:00,2024-01-30_00:01:00,SUCCESS"
    spark.createDataFrame([("l", 1, good)], "log_file string, line_no int, line string").write.parquet(f"{scratch}/run_log_lines.parquet")
    row = job_id_decode(spark, scratch).first()
    assert (row.epoch_s, row.start_matches, str(row.id_date)) == (1706572800, True, "2024-01-30")


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(150)] + [(500, 501)], "a bigint, b bigint")
    labels = {row.v: row.label for row in connected_components(edges).collect()}
    assert labels == {n: 0 for n in range(151)} | {500: 500, 501: 500}


@pytest.mark.parametrize("job", [jobs.incremental_page_ingest, jobs.streaming_city_counts, jobs.streaming_page_dedup, jobs.streaming_latest_rating_upsert])
def test_streams_read_tables_of_several_files_and_empty_ones(spark, data_root, scratch, job):
    pages = spark.read.parquet(f"{data_root}/sf0.001/search_pages.parquet")
    pages.repartition(3).write.parquet(f"{scratch}/parts/search_pages.parquet")
    pages.limit(0).write.parquet(f"{scratch}/none/search_pages.parquet")
    whole = job(spark, f"{data_root}/sf0.001")
    assert whole.count() == job(spark, f"{scratch}/parts").count() > 0
    empty = job(spark, f"{scratch}/none")
    assert empty.count() == 0 and empty.columns == whole.columns
