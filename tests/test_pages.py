"""Parsing landed JSON pages: validity, explosion and typing of the 20 listing fields."""

# Restaurant names, places, ids, log lines and JSON bodies below are made up for the tests.

import datetime as dt

from dinewell.sources.pages import flatten_landed, parse_pages

T0 = dt.datetime(2023, 5, 1, 10, 0, 0)

FULL = (
    '{"restaurants":[{"restaurant":{"R":{"res_id":101},"name":" Blue Door ","location":{"country_id":1,'
    '"city":"Northport","address":"12 Mill Road","locality":"Old Town","locality_verbose":"Old Town, Northport",'
    '"longitude":"77.2100","latitude":"28.6100"},"cuisines":"Cafe, Italian","average_cost_for_two":800,'
    '"currency":"$","has_table_booking":1,"has_online_delivery":0,"is_delivering_now":0,"switch_to_order_menu":0,'
    '"price_range":2,"user_rating":{"aggregate_rating":"4.3","rating_text":"Good","votes":"215"},"extra":{"k":1}}}]}'
)


def lines(spark, bodies):
    rows = [("f.json", i + 1, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at timestamp, body string")


def test_full_listing_is_typed(spark):
    row = flatten_landed(lines(spark, [FULL])).collect()[0]
    assert row.res_id == 101 and row.name == " Blue Door " and row.country_id == 1
    assert row.longitude == "77.2100" and row.aggregate_rating == 4.3 and row.votes == 215
    assert row.average_cost_for_two == 800 and row.price_range == 2


def test_empty_and_missing_arrays_give_no_rows(spark):
    bodies = ['{"restaurants":[]}', '{"restaurants":null}', '{"total":3}', "[]"]
    assert flatten_landed(lines(spark, bodies)).count() == 0


def test_empty_element_and_null_restaurant_give_null_rows(spark):
    out = flatten_landed(lines(spark, ['{"restaurants":[{},{"restaurant":null}]}'])).collect()
    assert len(out) == 2
    assert all(all(v is None for v in r) for r in out)


def test_missing_location_and_bad_numbers(spark):
    body = (
        '{"restaurants":[{"restaurant":{"R":{"res_id":"7"},"name":"x","average_cost_for_two":"x",'
        '"price_range":3000000000,"user_rating":{"aggregate_rating":4.5,"votes":" 12 "}}}]}'
    )
    r = flatten_landed(lines(spark, [body])).collect()[0]
    assert r.res_id == 7 and r.city is None and r.country_id is None and r.latitude is None
    assert r.average_cost_for_two is None and r.price_range is None
    assert r.aggregate_rating == 4.5 and r.votes == 12


def test_string_and_number_ratings_agree(spark):
    a = '{"restaurants":[{"restaurant":{"user_rating":{"aggregate_rating":"4.5"}}}]}'
    b = '{"restaurants":[{"restaurant":{"user_rating":{"aggregate_rating":4.5}}}]}'
    vals = [r.aggregate_rating for r in flatten_landed(lines(spark, [a, b])).collect()]
    assert vals == [4.5, 4.5]


def test_validity(spark):
    bodies = [
        FULL,
        FULL[:80],  # truncated
        '{"restaurants":[]} trailing',
        "123",
        '"text"',
        "null",
        '[{"restaurants":[]}, 5]',
        '{\n  "restaurants": []\n}',
        '[{"restaurants":[]},{"restaurants":[]}]',
        '[{"restaurants":[]}, null]',
        "[]",
    ]
    flags = [r.is_valid for r in parse_pages(lines(spark, bodies)).orderBy("line_no").collect()]
    assert flags == [True, False, False, False, False, False, False, True, True, False, True]


def test_array_of_pages_and_repeats(spark):
    page = '{"restaurants":[{"restaurant":{"R":{"res_id":5}}},{"restaurant":{"R":{"res_id":5}}}]}'
    out = flatten_landed(lines(spark, [f"[{page},{page}]", FULL[:50]])).collect()
    assert [r.res_id for r in out] == [5, 5, 5, 5]
