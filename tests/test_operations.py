"""Daily loads, recovery of quoted extracts, restores, the restaurant master and run-log files."""

# Restaurant names, places, ids, log lines and page bodies below are made up for the tests.

import datetime as dt
import os

import pytest

from dinewell import schemas
from dinewell.__main__ import run
from dinewell.operators import steps
from dinewell.operators.warehouse import Warehouse
from dinewell.plans.geo import restaurant_master

UTC = dt.timezone.utc


def page(*ids):
    listed = ",".join('{"restaurant":{"R":{"res_id":%d}}}' % i for i in ids)
    return '{"restaurants":[%s]}' % listed


def landed(spark, *rows):
    """Rows of (file, day of May 2024, hour, restaurant ids)."""
    lines = [(f, 1, dt.datetime(2024, 5, day, hour, tzinfo=UTC), page(*ids)) for f, day, hour, ids in rows]
    return spark.createDataFrame(lines, schemas.LANDED_LINE)


def listings(spark, *rows):
    """Listing rows from dictionaries; columns left out are NULL."""
    names = schemas.LISTING_WITH_FILEDATE.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.LISTING_WITH_FILEDATE)


def held(wh):
    return sorted((r.filedate, r.res_id) for r in wh.read("listings").collect())


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_daily_loads_handle_each_landing_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    wh.create_tables()
    wh.load_listings(listings(spark, {"res_id": 90, "filedate": "2024-04-30"}, {"res_id": 91, "filedate": "2024-05-03"}))
    first = [
        ("b.json", 1, 8, [2, 2]),  # second by name: dated 2 May, which the next day's run replaces
        ("a.json", 1, 9, [1]),
        ("a.json", 1, 7, [7]),  # replaced on the same day
        ("a.json", 2, 9, [3]),  # lands again on the next day: dated 2 May
        ("c.json", 2, 9, []),  # takes a date but replaces nothing
    ]
    want = [("2024-04-30", 90), ("2024-05-01", 1), ("2024-05-02", 3), ("2024-05-03", 91)]
    archive = f"{scratch}/archive"
    steps.load_daily_landings(wh, landed(spark, *first), archive)
    assert held(wh) == want
    runs = [(r.command, r.status) for r in wh.read("run_log").orderBy("command").collect()]
    assert runs == [("daily load 2024-05-01", "SUCCESS"), ("daily load 2024-05-02", "SUCCESS")]
    steps.load_daily_landings(wh, landed(spark, *first), archive)
    assert held(wh) == want and wh.row_count("run_log") == 2
    steps.load_daily_landings(wh, landed(spark, *first, ("d.json", 3, 1, [4])), archive)
    assert held(wh) == [*want[:3], ("2024-05-03", 4)]


def test_step_one_converts_a_landing_once(spark, scratch):
    step_one = lambda day: run(spark, ["step-one", "--landing", f"{scratch}/landing", "--extracts", f"{scratch}/extracts",
                                       "--warehouse", f"{scratch}/warehouse", "--run-date", day])
    write(f"{scratch}/landing/a.json", page(1) + "\n")
    step_one("2024-05-01")
    write(f"{scratch}/landing/b.json", page(2) + "\n")
    step_one("2024-05-02")
    step_one("2024-05-03")
    rows = steps.read_extracts(spark, f"{scratch}/extracts").collect()
    assert sorted((r.source_file.split("listings_")[1][:10], r.res_id) for r in rows) == [("2024-05-01", 1), ("2024-05-02", 2)]


def test_quoted_extract_lines_come_back_whole(spark, scratch):
    rest = "\t".join(["x"] * 16 + ["4.5", "Good", "7"])  # fields 2 to 20, the number fields among them unreadable
    with_name = lambda name, first="5": "\t".join([first, name, rest.split("\t", 1)[1]])
    good = {
        with_name('"tab\there, line\nbreak"'): (5, "tab\there, line\nbreak"),
        with_name('"a \\"quoted\\" \\n word"') + "\r": (5, 'a "quoted" \\n word'),
        with_name('""'): (5, ""),
        with_name("\\N"): (5, None),
        with_name('"\\N"'): (5, "\\N"),
        with_name('in "the" middle', first=""): (None, 'in "the" middle'),
        with_name('"' + "long \\" * 3000 + '"'): None,  # its last quote is escaped, so the field never ends
        with_name('"' + 'long \\" ' * 3000 + '"'): (5, 'long " ' * 3000),
    }
    bad = ["", with_name("x") + "\tmore", "5\tx", with_name('"open'), with_name('"closed" early')]
    lines = [("listings_2024-05-01", i, line) for i, line in enumerate([*good, *bad])]
    wh = Warehouse(spark, f"{scratch}/warehouse")
    wh.create_tables()
    wh.load_listings(listings(spark, {"res_id": 1, "filedate": "2024-05-01"}, {"res_id": 2, "filedate": "2024-05-02"}))
    for _ in range(2):
        steps.load_quoted_extract_lines(wh, spark.createDataFrame(lines, schemas.EXTRACT_LINE))
        rows = wh.read("listings").collect()
        loaded = [(r.res_id, r.name) for r in rows if r.filedate == "2024-05-01"]
        assert sorted(loaded, key=repr) == sorted([v for v in good.values() if v], key=repr)
        assert [r.res_id for r in rows if r.filedate == "2024-05-02"] == [2]
        assert {(r.aggregate_rating, r.rating_text, r.votes) for r in rows if r.filedate == "2024-05-01"} == {(4.5, "Good", 7)}
        held_back = {r.line for r in wh.read("extract_quarantine").collect()}
        assert held_back == {*bad, *[line for line, v in good.items() if v is None]}


def test_restore_brings_back_the_newest_snapshot_before_a_time(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    wh.create_tables()
    for day in (1, 2, 3):
        wh.load_listings(listings(spark, {"res_id": day, "filedate": "2024-05-01"}, {"res_id": day, "filedate": f"0{day}"}))
        wh.snapshot(f"2024050{day}_020000")
    with pytest.raises(LookupError):
        wh.restore(dt.datetime(2024, 5, 1, 1))
    assert held(wh) == [("03", 3), ("2024-05-01", 3)]
    for _ in range(2):
        run(spark, ["restore", "--warehouse", wh.root, "--to", "2024-05-02T12:00:00"])
        assert held(wh) == [("02", 2), ("2024-05-01", 2)]
    assert sorted(wh.snapshot_stamps()) == ["20240501_020000", "20240502_020000", "20240503_020000"]


def test_master_merges_ids_of_one_place(spark, scratch):
    at = {"city": "Elmford", "latitude": "10.0", "longitude": "20.0", "filedate": "2024-05-01"}
    listings(
        spark,
        {**at, "res_id": 3, "name": "Corner  Grill", "votes": 9, "address": None},
        {**at, "res_id": 2, "name": "corner grill ", "votes": 9, "address": "1 Lane"},
        {**at, "res_id": 1, "name": "Corner Grill", "votes": None, "address": "2 Lane"},
        {**at, "res_id": 4, "name": None},
        {**at, "res_id": 5, "name": "Corner Grill", "latitude": "0", "longitude": "0"},
        {**at, "res_id": 6, "name": "Old Key", "filedate": "01"},
        {**at, "res_id": None, "name": "No Id"},
    ).write.parquet(f"{scratch}/stored_listings.parquet")
    rows = restaurant_master(spark, scratch).orderBy("master_id").collect()
    assert [(r.master_id, r.res_ids, r.name, r.address) for r in rows] == [
        (1, [1, 2, 3], "corner grill ", "1 Lane"), (4, [4], None, None), (5, [5], "Corner Grill", None)]


def test_run_log_files_from_the_command_line(spark, scratch):
    write(f"{scratch}/logs/log_1.log", "1,module_1,ingest,s,e,SUCCESS\r\n\n1,module_1,ingest,s,e,SUCCESS\n")
    write(f"{scratch}/logs/log_2.log", '2,module_2,"a, b",s,e,FAILED\n')
    for path in ("logs", "logs/log_2.log"):
        run(spark, ["run-log", "--logs", f"{scratch}/{path}", "--warehouse", f"{scratch}/warehouse"])
    rows = Warehouse(spark, f"{scratch}/warehouse").read("run_log").collect()
    assert sorted((r.log_file, r.job_id, r.command, r.status) for r in rows) == (
        [("log_1.log", "1", "ingest", "SUCCESS")] * 2 + [("log_2.log", "2", "a, b", "FAILED")] * 2)


def test_many_small_run_logs_are_loaded_by_few_tasks(spark, scratch):
    for i in range(320):
        write(f"{scratch}/logs/log_{i}.log", f"{i},module_1,ingest,s,e,SUCCESS\n")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    run(spark, ["run-log", "--logs", f"{scratch}/logs", "--warehouse", f"{scratch}/warehouse"])
    wh = Warehouse(spark, f"{scratch}/warehouse")
    assert sorted((r.log_file, r.job_id) for r in wh.read("run_log").collect()) == sorted((f"log_{i}.log", str(i)) for i in range(320))
    assert len([f for f in os.listdir(wh.path("run_log")) if f.startswith("part-")]) <= 5
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before


def test_files_of_a_date_do_not_grow_with_tasks(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    rows = [{"res_id": i, "filedate": f"2024-05-0{1 + i % 3}"} for i in range(60)]
    wh.overwrite_partitions(listings(spark, *rows).repartition(12))
    for folder in os.listdir(wh.path("listings")):
        if folder.startswith("filedate="):
            assert len([f for f in os.listdir(f"{wh.path('listings')}/{folder}") if f.startswith("part-")]) == 1
