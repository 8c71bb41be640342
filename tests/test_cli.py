"""The command line runs step one, step two and the direct route over landed files."""

# Page bodies and country names below are made up for the tests.

import os

from dinewell.__main__ import run
from dinewell.operators.warehouse import Warehouse
from dinewell.streaming.jobs import read_ingested

PAGE = '{"restaurants":[{"restaurant":{"R":{"res_id":%d},"name":"Place %d","location":{"country_id":1}}}]}'


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_steps_over_files(spark, scratch):
    write(f"{scratch}/landing/file1.json", PAGE % (1, 1) + "\n" + PAGE % (2, 2) + "\n")
    write(f"{scratch}/landing/file2.json", PAGE % (3, 3) + "\n")
    write(f"{scratch}/countries.csv", "Code,Name\n1,Northland\n")
    wh_dir = f"{scratch}/warehouse"
    run(spark, ["step-one", "--landing", f"{scratch}/landing", "--extracts", f"{scratch}/extracts",
                "--warehouse", wh_dir, "--run-date", "2024-01-31"])
    assert sorted(os.listdir(f"{scratch}/extracts"))[-2:] == ["listings_2024-01-31", "listings_2024-02-01"]
    run(spark, ["step-two", "--extracts", f"{scratch}/extracts", "--countries", f"{scratch}/countries.csv",
                "--warehouse", wh_dir])
    wh = Warehouse(spark, wh_dir)
    got = sorted((r.filedate, r.res_id) for r in wh.read("listings").collect())
    assert got == [("2024-01-31", 1), ("2024-01-31", 2), ("2024-02-01", 3)]
    assert wh.read("country_dim").count() == 1
    run(spark, ["direct", "--landing", f"{scratch}/landing", "--warehouse", wh_dir, "--run-date", "2024-01-31"])
    assert wh.read("listings").count() == 3
    assert sorted(r.status for r in wh.read("run_log").collect()) == ["SUCCESS"] * 3


def test_ingest_over_files_handles_each_file_once(spark, scratch):
    wh_dir = f"{scratch}/warehouse"
    args = ["ingest", "--landing", f"{scratch}/landing", "--warehouse", wh_dir, "--checkpoint", f"{scratch}/ckpt",
            "--run-date", "2024-01-31"]
    write(f"{scratch}/landing/file1.json", PAGE % (1, 1) + "\n" + PAGE % (2, 2) + "\n")
    run(spark, args)
    write(f"{scratch}/landing/file2.json", PAGE % (3, 3) + "\n")
    run(spark, args)
    run(spark, args)
    got = sorted((r.res_id, r.filedate) for r in read_ingested(spark, f"{wh_dir}/ingested_listings").collect())
    assert got == [(1, "2024-01-31"), (2, "2024-01-31"), (3, "2024-01-31")]


def test_ingest_leaves_the_listing_table_readable(spark, scratch):
    wh_dir = f"{scratch}/warehouse"
    direct = lambda name: ["direct", "--landing", f"{scratch}/{name}", "--warehouse", wh_dir, "--run-date", "2024-01-31"]
    write(f"{scratch}/one/file1.json", PAGE % (1, 1) + "\n")
    write(f"{scratch}/two/file1.json", PAGE % (2, 2) + "\n")
    write(f"{scratch}/three/file1.json", PAGE % (3, 3) + "\n" + PAGE % (4, 4) + "\n")
    run(spark, direct("one"))
    run(spark, ["ingest", "--landing", f"{scratch}/two", "--warehouse", wh_dir, "--checkpoint", f"{scratch}/ckpt", "--run-date", "2024-01-31"])
    assert [r.res_id for r in Warehouse(spark, wh_dir).read("listings").collect()] == [1]
    run(spark, direct("three"))
    assert sorted(r.res_id for r in Warehouse(spark, wh_dir).read("listings").collect()) == [3, 4]
    assert [r.res_id for r in read_ingested(spark, f"{wh_dir}/ingested_listings").collect()] == [2]
