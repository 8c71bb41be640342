"""Reports without reference SQL: error bounds, laws and brute-force checks on built rows."""

# Restaurant ids, names and coordinates below are made up for the tests.

import math
import os

from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.plans import geo, history, listings, prediction
from dinewell.operators.profiles import restaurant_profiles
from dinewell.sources.tables import read_table


def test_approx_distinct_within_bound(spark, sf001):
    est = {r.city: r.restaurants_est for r in listings.approx_distinct_restaurants_by_city(spark, sf001).collect()}
    rows = read_table(spark, sf001, "stored_listings")
    exact = {r.city: r.n for r in rows.groupBy("city").agg(F.count_distinct("res_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for city, n in exact.items():
        assert abs(est[city] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    rows = read_table(spark, sf001, "stored_listings").where((F.col("aggregate_rating") > 0) & F.col("country_id").isNotNull())
    values = {}
    for r in rows.select("country_id", "aggregate_rating").collect():
        values.setdefault(r.country_id, []).append(r.aggregate_rating)
    for r in listings.approx_rating_quantiles_by_country(spark, sf001).collect():
        v = sorted(values[r.country_id])
        assert r.rated == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_top_cuisines_against_exact_counts(spark, sf001):
    from dinewell.functions.text import cuisine_list

    rows = read_table(spark, sf001, "stored_listings")
    exact = rows.select(F.explode(F.array_distinct(cuisine_list("cuisines"))).alias("c")).groupBy("c").count()
    exact = {r.c: r["count"] for r in exact.collect()}
    got = {r.cuisine: r.listings_est for r in listings.approx_top_cuisines(spark, sf001).collect()}
    n = rows.count()
    assert len(got) == min(20, len(exact))
    for c, v in got.items():
        assert abs(v - exact[c]) <= 0.01 * n
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for c, v in exact.items():
        if v > twentieth + 0.02 * n:
            assert c in got


def test_stratified_sample_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    sample = listings.stratified_listing_sample(spark, folder)
    per_city = {r.city: r["count"] for r in read_table(spark, folder, "stored_listings").groupBy("city").count().collect()}
    got = {r.city: r["count"] for r in sample.groupBy("city").count().collect()}
    for city, n in per_city.items():
        assert abs(got.get(city, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(read_table(spark, folder, "stored_listings").select(*sample.columns)).count() == 0
    again = listings.stratified_listing_sample(spark, folder)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_rating_prediction_beats_mean(spark, sf001):
    pred = prediction.rating_prediction(spark, sf001)
    prof = restaurant_profiles(read_table(spark, sf001, "stored_listings")).where(F.col("aggregate_rating").isNotNull())
    train = prof.where((F.col("aggregate_rating") > 0) & (F.pmod("res_id", F.lit(5)) != 0))
    mean = train.agg(F.avg("aggregate_rating")).first()[0]
    hold = pred.where(F.col("split") == "holdout").join(prof.select("res_id", "aggregate_rating"), "res_id")
    m = hold.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("aggregate_rating"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("aggregate_rating"), 2))).alias("base"),
    ).first()
    assert m.model <= 0.97 * m.base
    unrated = prof.where(F.col("aggregate_rating") == 0).count()
    assert pred.where(F.col("split") == "unrated").count() == unrated
    assert pred.where((F.col("predicted_rating") < 0) | (F.col("predicted_rating") > 5)).count() == 0


def _listing(spark, rows):
    full = []
    for r in rows:
        row = {c: None for c in schemas.LISTING_COLUMNS + ["filedate"]}
        row.update(r)
        full.append(tuple(row[c] for c in schemas.LISTING_COLUMNS + ["filedate"]))
    return spark.createDataFrame(full, schemas.LISTING_WITH_FILEDATE)


def test_upsert_is_idempotent_and_keeps_newer_rows(spark):
    current = _listing(spark, [
        {"res_id": 1, "votes": 5, "filedate": "2023-05-02"},
        {"res_id": 2, "votes": 5, "filedate": "2023-05-02"},
    ])
    batch = _listing(spark, [
        {"res_id": 1, "votes": 7, "filedate": "2023-05-01"},
        {"res_id": 2, "votes": 9, "filedate": "2023-05-02"},
        {"res_id": 2, "votes": 3, "filedate": "2023-05-02"},
        {"res_id": 3, "votes": 1, "filedate": "2023-04-01"},
    ])
    once = history.merge_current_state(current, batch)
    twice = history.merge_current_state(once, batch)
    got = sorted((r.res_id, r.votes, r.filedate) for r in once.collect())
    assert got == [(1, 5, "2023-05-02"), (2, 9, "2023-05-02"), (3, 1, "2023-04-01")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_legacy_day_keys_move_to_latest_matching_month(spark):
    rows = _listing(spark, [
        {"res_id": 1, "filedate": "2023-04-02"},
        {"res_id": 2, "filedate": "2023-06-20"},
        {"res_id": 3, "filedate": "15"},
        {"res_id": 4, "filedate": "31"},
        {"res_id": 5, "filedate": "25"},
    ])
    got = {r.res_id: r.filedate for r in history.repair_day_keys(rows).collect()}
    assert got == {1: "2023-04-02", 2: "2023-06-20", 3: "2023-06-15", 4: "2023-05-31", 5: "2023-05-25"}


def test_duplicate_clusters_chain_through_links(spark, scratch):
    base = {"city": "Northport", "filedate": "2023-05-01"}
    rows = _listing(spark, [
        dict(base, res_id=10, name="Blue Door", latitude="10.0000", longitude="20.0000"),
        dict(base, res_id=11, name=" blue  door", latitude="10.0004", longitude="20.0000"),
        dict(base, res_id=12, name="Blue Door", latitude="10.0008", longitude="20.0000"),
        dict(base, res_id=13, name="Blue Door", latitude="10.0100", longitude="20.0000"),
        dict(base, res_id=14, name="Red Door", latitude="10.0000", longitude="20.0000"),
        dict(base, res_id=15, name="Blue Door", city="Southport", latitude="10.0000", longitude="20.0000"),
    ])
    rows.write.parquet(f"{scratch}/stored_listings.parquet")
    got = sorted((r.res_id, r.cluster_id, r.size) for r in geo.duplicate_restaurant_clusters(spark, scratch).collect())
    assert got == [(10, 10, 3), (11, 10, 3), (12, 10, 3)]


def test_city_spelling_variants(spark, scratch):
    rows = _listing(spark, [
        {"res_id": 1, "city": "North Port", "filedate": "2023-05-01"},
        {"res_id": 2, "city": " north  port", "filedate": "2023-05-01"},
        {"res_id": 3, "city": "North Port", "filedate": "2023-05-02"},
        {"res_id": 4, "city": "Southport", "filedate": "2023-05-01"},
        {"res_id": 5, "city": None, "filedate": "2023-05-01"},
    ])
    rows.write.parquet(f"{scratch}/stored_listings.parquet")
    got = sorted(tuple(r) for r in listings.city_spelling_variants(spark, scratch).collect())
    assert got == [("north port", " north  port", 1, 2), ("north port", "North Port", 2, 2)]


def test_route_reconciliation_counts_multiset_overlap(spark):
    from dinewell.plans.reconcile import reconcile_routes

    direct = _listing(spark, [
        {"res_id": 1, "name": "tab\there", "filedate": "2023-07-01"},
        {"res_id": 2, "name": "plain", "filedate": "2023-07-01"},
        {"res_id": 2, "name": "plain", "filedate": "2023-07-01"},
        {"res_id": 3, "name": "x", "filedate": "2023-07-02"},
    ])
    text = _listing(spark, [
        {"res_id": 1, "name": '"tab', "filedate": "2023-07-01"},
        {"res_id": 2, "name": "plain", "filedate": "2023-07-01"},
        {"res_id": 3, "name": "x", "filedate": "2023-07-02"},
    ])
    got = sorted(tuple(r) for r in reconcile_routes(direct, text).collect())
    assert got == [("2023-07-01", 3, 2, 1, 2, 1), ("2023-07-02", 1, 1, 1, 0, 0)]
