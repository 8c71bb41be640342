"""Readers over landed files: JSON pages, country CSV, run-log CSV, plain TSV."""

# Restaurant names, places, ids, log lines and JSON bodies below are made up for the tests.

import os

from pyspark.sql import functions as F
from dinewell.sources.extracts import parse_extract_lines
from dinewell.sources.pages import flatten_page_files, read_page_files

PAGE = '{"restaurants":[{"restaurant":{"R":{"res_id":%d},"name":"N%d","user_rating":{"aggregate_rating":"%s"}}}]}'


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_page_files_keep_names_and_skip_bad_lines(spark, scratch):
    write(f"{scratch}/landing/b 1.json", PAGE % (1, 1, "4.5") + "\n" + '{"restaurants":[]}' + "\n")
    write(f"{scratch}/landing/b+2.json", PAGE % (2, 2, "x") + "\n" + '{"restaurants":[{"restau' + "\n")
    rows = flatten_page_files(read_page_files(spark, f"{scratch}/landing")).collect()
    got = sorted((r.source_file, r.res_id, r.aggregate_rating) for r in rows)
    assert got == [("b 1.json", 1, 4.5), ("b+2.json", 2, None)]


def test_pretty_printed_page_needs_multi_line(spark, scratch):
    write(f"{scratch}/pretty/p.json", '{\n  "restaurants": [\n    {"restaurant": {"R": {"res_id": 9}}}\n  ]\n}\n')
    assert flatten_page_files(read_page_files(spark, f"{scratch}/pretty")).count() == 0
    rows = flatten_page_files(read_page_files(spark, f"{scratch}/pretty", multi_line=True)).collect()
    assert [r.res_id for r in rows] == [9]


def test_inferred_schema_reads_the_same_rows(spark, scratch):
    write(f"{scratch}/inf/a.json", PAGE % (1, 1, "4.5") + "\n")
    write(f"{scratch}/inf/b.json", '{"restaurants":[{"restaurant":{"R":{"res_id":"2"},"user_rating":{"aggregate_rating":3.5}}}]}\n')
    explicit = flatten_page_files(read_page_files(spark, f"{scratch}/inf")).collect()
    inferred = flatten_page_files(read_page_files(spark, f"{scratch}/inf", infer=True)).collect()
    assert sorted(explicit) == sorted(inferred)
    assert sorted((r.res_id, r.aggregate_rating, r.city) for r in inferred) == [(1, 4.5, None), (2, 3.5, None)]
