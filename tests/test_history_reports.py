"""Reports over file dates and landings, with results worked out by hand."""

# Restaurant ids, places, ratings and page lines below are made up for the tests.

import datetime as dt
import re

import pytest

from dinewell import schemas
from dinewell.plans.history import (
    city_rating_trend,
    daily_listing_changes,
    listing_changes,
    rating_history_scd2,
    restaurant_change_feed,
)
from dinewell.plans.listings import votes_growth_leaders

D1, D2, D3 = "2024-05-01", "2024-05-02", "2024-05-04"


@pytest.fixture()
def stored(spark, scratch):
    rows = [
        # res_id, city, rating, rating text, votes, file date
        (1, "Elmford", 4.0, "Very Good", 10, D1),
        (1, "Elmford", 3.0, "Good", 12, D1),  # a second row that day: the greatest values count
        (1, "Elmford", 4.0, "Very Good", 20, D2),
        (1, "Oakby", 4.5, "Excellent", 15, D3),
        (2, "Elmford", None, None, 5, D1),
        (2, "Elmford", 2.0, "Poor", 9, D3),
        (3, None, 0.0, "Not rated", None, D2),
        (None, "Elmford", 5.0, "Excellent", 99, D2),  # no id
        (1, "Elmford", 1.0, "Poor", 99, "03"),  # a day key names no month
    ]
    names = schemas.LISTING_WITH_FILEDATE.fieldNames()
    keys = ["res_id", "city", "aggregate_rating", "rating_text", "votes", "filedate"]
    full = [tuple(dict(zip(keys, r)).get(n) for n in names) for r in rows]
    spark.createDataFrame(full, schemas.LISTING_WITH_FILEDATE).write.parquet(f"{scratch}/stored_listings.parquet")
    return scratch


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_a_rating_version_lasts_until_the_rating_changes(spark, stored):
    got = rating_history_scd2(spark, stored)
    assert got.columns == ["res_id", "aggregate_rating", "rating_text", "valid_from", "valid_to", "is_current"]
    assert rows_of(got, "res_id", "valid_from") == [
        (1, 4.0, "Very Good", D1, D3, False),
        (1, 4.5, "Excellent", D3, None, True),
        (2, 2.0, "Poor", D3, None, True),
        (3, 0.0, "Not rated", D2, None, True),
    ]


def test_each_date_is_compared_with_the_one_before(spark, stored):
    got = daily_listing_changes(spark, stored).select("filedate", "prev_filedate", "added", "removed", "changed")
    assert rows_of(got, "filedate") == [(D2, D1, 1, 1, 1), (D3, D2, 1, 1, 1)]


def test_votes_growth_between_first_and_last_date(spark, stored):
    got = votes_growth_leaders(spark, stored).select("city", "rank", "res_id", "first_filedate", "last_filedate", "growth")
    assert rows_of(got, "city", "rank") == [("Elmford", 1, 2, D1, D3, 4), ("Oakby", 1, 1, D1, D3, 3)]


def test_restaurants_count_by_their_last_known_state(spark, stored):
    assert rows_of(city_rating_trend(spark, stored), "filedate", "city") == [
        (D1, "Elmford", 2, 1, 4.0),
        (D2, None, 1, 0, None),
        (D2, "Elmford", 2, 1, 4.0),
        (D3, None, 1, 0, None),
        (D3, "Elmford", 1, 1, 2.0),
        (D3, "Oakby", 1, 1, 4.5),
    ]


def test_city_trend_counts_nan_as_not_rated(spark, scratch):
    rows = [(1, "Elmford", float("nan"), D1), (2, "Elmford", 4.0, D1), (1, "Elmford", 3.0, D2)]
    spark.createDataFrame(rows, "res_id bigint, city string, aggregate_rating double, filedate string").write.parquet(f"{scratch}/stored_listings.parquet")
    assert rows_of(city_rating_trend(spark, scratch), "filedate", "city") == [(D1, "Elmford", 2, 1, 4.0), (D2, "Elmford", 2, 2, 3.5)]


def test_change_feed_lists_inserts_and_real_updates(spark, stored):
    feed = restaurant_change_feed(spark, stored)
    assert feed.columns[:4] == ["filedate", "res_id", "op", "changed"]
    assert rows_of(feed.select("filedate", "res_id", "op", "changed", "city", "votes"), "filedate", "res_id") == [
        (D1, 1, "insert", [], "Elmford", 12),
        (D1, 2, "insert", [], "Elmford", 5),
        (D2, 1, "update", ["votes"], "Elmford", 20),
        (D2, 3, "insert", [], None, None),
        (D3, 1, "update", ["city", "aggregate_rating", "rating_text", "votes"], "Oakby", 15),
        (D3, 2, "update", ["aggregate_rating", "rating_text", "votes"], "Elmford", 9),
    ]


def test_replaying_the_change_feed_gives_each_last_record(spark, data_root):
    folder = f"{data_root}/odd"
    last = {}
    for row in restaurant_change_feed(spark, folder).orderBy("filedate").collect():
        last[row.res_id] = row[4:]
    names = [name for name in schemas.LISTING_COLUMNS if name != "res_id"]
    days = {}
    for row in spark.read.parquet(f"{folder}/stored_listings.parquet").collect():
        if row.res_id is not None and re.fullmatch(r"\d{4}-\d\d-\d\d", row.filedate or ""):
            days.setdefault(row.res_id, {}).setdefault(row.filedate, []).append(row)
    nan_last = lambda value: (value != value, value)
    for res_id, dates in days.items():
        rows = dates[max(dates)]
        want = [max((row[name] for row in rows if row[name] is not None), key=nan_last, default=None) for name in names]
        assert list(map(str, last.pop(res_id))) == list(map(str, want))
    assert not last


def test_changes_shuffle_listings_once_unless_many_rows_are_combined_first(spark):
    once = [(i, day, n) for i in range(20) for n, day in enumerate((D1, D2, D3))]
    frequent = once + [(7, D2, 1)] * 50
    thrice = once * 3
    want = [(day, i, ["votes"] if n else [], n) for n, day in enumerate((D1, D2, D3)) for i in range(20)]
    for rows, shuffles in ((once, 1), (frequent, 2), (thrice, 2)):
        full = [tuple({"res_id": i, "filedate": day, "votes": n}.get(c) for c in schemas.LISTING_WITH_FILEDATE.fieldNames()) for i, day, n in rows]
        changes = listing_changes(spark.createDataFrame(full, schemas.LISTING_WITH_FILEDATE))
        assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") == shuffles
        assert rows_of(changes.select("filedate", "res_id", "changed", "votes"), "filedate", "res_id") == want
