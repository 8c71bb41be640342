"""Step one on consecutive days, and after runs that stopped halfway."""

# Restaurant ids and page bodies below are made up for the tests.

import datetime as dt
import os

import pytest

from dinewell import schemas
from dinewell.operators import steps
from dinewell.operators.warehouse import Warehouse


def landed(spark, *rows):
    """Rows of (file, day of May 2024, restaurant ids)."""
    body = lambda ids: '{"restaurants":[%s]}' % ",".join('{"restaurant":{"R":{"res_id":%d}}}' % i for i in ids)
    lines = [(f, 1, dt.datetime(2024, 5, day, 8, tzinfo=dt.timezone.utc), body(ids)) for f, day, ids in rows]
    return spark.createDataFrame(lines, schemas.LANDED_LINE)


def held(spark, folder):
    return sorted((r.filedate[-2:], r.res_id) for r in steps.read_dated_extracts(spark, folder).collect())


FIRST = [("a.json", 1, [1]), ("b.json", 1, [2, 2]), ("c.json", 1, [3])]
SECOND = [*FIRST, ("d.json", 2, [4]), ("e.json", 2, [])]  # dated 2 and 3 May, as b.json and c.json were
WANT = [("01", 1), ("02", 4)]


def test_days_one_after_another_replace_extracts_of_the_same_date(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    run = lambda rows: steps.write_daily_extracts(wh, landed(spark, *rows), f"{scratch}/extracts", f"{scratch}/archive")
    run(FIRST)
    assert held(spark, f"{scratch}/extracts") == [("01", 1), ("02", 2), ("02", 2), ("03", 3)]
    for _ in range(2):
        run(SECOND)
        assert held(spark, f"{scratch}/extracts") == WANT
    published = [name for name in os.listdir(f"{scratch}/extracts") if not name.startswith(("_", "."))]
    assert sorted(published) == ["listings_2024-05-01", "listings_2024-05-02", "listings_2024-05-03"]
    log = sorted((r.command, r.status) for r in wh.read("run_log").collect())
    assert log == [("daily extracts 2024-05-01", "SUCCESS"), ("daily extracts 2024-05-02", "SUCCESS")]


def test_waiting_days_in_one_call_leave_the_same_extracts(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    steps.write_daily_extracts(wh, landed(spark, *SECOND), f"{scratch}/extracts", f"{scratch}/archive")
    assert held(spark, f"{scratch}/extracts") == WANT
    assert wh.row_count("run_log") == 2


def test_step_one_again_replaces_its_own_extracts(spark, scratch):
    for ids in ([1], [5]):
        steps.write_dated_extracts(landed(spark, ("a.json", 1, ids)), f"{scratch}/extracts", "2024-05-01", f"{scratch}/archive")
        assert held(spark, f"{scratch}/extracts") == [("01", ids[0])]
