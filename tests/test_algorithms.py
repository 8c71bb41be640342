"""Distributed algorithms checked against brute-force versions on small built inputs."""

# Restaurant names, places, ids, log lines and JSON bodies below are made up for the tests.

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.functions.geo import EARTH_RADIUS_M
from dinewell.operators.ranking import lower_median, top_k_per_group
from dinewell.operators.spatial import pairs_within
from dinewell.plans.cuisines import most_similar_by_cuisine
from dinewell.operators.components import connected_components


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_pairs_within_matches_brute_force(spark):
    rng = random.Random(7)
    centres = [(10.0, 20.0), (89.9995, 0.0), (0.0, 179.9997), (-45.0, -120.0)]
    pts = []
    for i in range(400):
        c = centres[i % len(centres)]
        pts.append((i, c[0] + rng.uniform(-0.002, 0.002) * (0.2 if abs(c[0]) > 89 else 1), c[1] + rng.uniform(-0.003, 0.003)))
    pts = [(i, max(-90.0, min(90.0, la)), ((lo + 180) % 360) - 180) for i, la, lo in pts]
    # all around both poles, a few hundred metres away at most
    pts += [(500 + i, (-1) ** i * (90 - rng.uniform(0, 0.005)), rng.uniform(-180, 180)) for i in range(300)] + [(900, 90.0, 5.0), (901, 90.0, -170.0)]
    pts.append((1000, 10.0, 20.0))
    pts.append((1001, 10.0, 20.0))  # an exact duplicate location
    df = spark.createDataFrame(pts, "res_id long, lat double, lon double")
    got = {(r.a, r.b) for r in pairs_within(df, 100.0).collect()}
    want = {
        (a[0], b[0])
        for i, a in enumerate(pts)
        for b in pts[i + 1:]
        if haversine(a[1:], b[1:]) <= 100.0
    }
    want = {(min(x), max(x)) for x in want}
    assert got == want and (1000, 1001) in got


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (5, 4), (3, 7)], "a long, b long")
    got = {r.v: r.label for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 10: 10, 11: 10, 4: 4, 5: 4}


def test_top_k_per_group_matches_sort(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rng.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 4, salt_buckets=8, salt_cols=["id"])
    got = sorted((r.g, r.rank, r.id) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_lower_median(spark):
    df = spark.createDataFrame([("a", v) for v in [5, 1, 3, 2]] + [("b", v) for v in [7, 7, 9]], "g string, v int")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    assert got == {"a": 2, "b": 7}


def test_similarity_matches_brute_force(spark):
    rng = random.Random(11)
    vocab = ["Cafe", "Thai", "Pizza", "Sushi", "Bakery", "Tea"]
    rows = []
    for i in range(120):
        picks = rng.sample(vocab, rng.randint(0, 3))
        rows.append((i, "A" if i % 4 else "B", ", ".join(picks) + (" , " if i % 5 == 0 else "")))
    rows.append((500, None, "Cafe"))
    profiles = spark.createDataFrame(rows, "res_id long, city string, cuisines string")
    got = sorted((r.res_id, r.rank, r.other_res_id, round(r.similarity, 12)) for r in most_similar_by_cuisine(profiles).collect())

    def cset(text):
        return {p.strip().lower() for p in text.split(",") if p.strip()}

    want = []
    for rid, city, cz in rows:
        s = cset(cz)
        if city is None or not s:
            continue
        cands = []
        for oid, ocity, ocz in rows:
            o = cset(ocz)
            if oid == rid or ocity != city or not o:
                continue
            sim = len(s & o) / len(s | o)
            if sim > 0:
                cands.append((-sim, oid))
        for rank, (nsim, oid) in enumerate(sorted(cands)[:5], start=1):
            want.append((rid, rank, oid, round(-nsim, 12)))
    assert got == sorted(want)


def most_rows(plan):
    """The largest number of rows that one node of an executed plan made."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan())
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return most_rows(plan.plan())
    made = plan.metrics().get("numOutputRows")
    children = plan.children()
    return max([made.get().value() if made.isDefined() else 0, *(most_rows(children.apply(n)) for n in range(children.size()))])


def test_similarity_does_not_pair_all_sets_that_share_a_cuisine(spark):
    rows = [(n, "A", f"Cafe, Dish {n}") for n in range(1500)]
    found = most_similar_by_cuisine(spark.createDataFrame(rows, "res_id long, city string, cuisines string"))
    got = {(r.res_id, r.rank): (r.other_res_id, r.similarity) for r in found.collect()}
    assert got == {(n, rank): (other, 1 / 3) for n in range(1500) for rank, other in enumerate([m for m in range(6) if m != n][:5], 1)}
    assert most_rows(found._jdf.queryExecution().executedPlan()) < 50 * len(rows)


def test_similarity_of_long_cuisine_lists_matches_brute_force(spark):
    dice = random.Random(12)
    sets = [set(dice.sample("abcdefghijklmnop", dice.choice([1, 3, 8, 9, 12]))) for _ in range(90)]
    found = most_similar_by_cuisine(spark.createDataFrame([(n, "A", ",".join(s)) for n, s in enumerate(sets)], "res_id long, city string, cuisines string"))
    likeness = lambda a, b: len(a & b) / len(a | b)
    ranked = {n: sorted((-likeness(s, o), m) for m, o in enumerate(sets) if m != n and s & o)[:5] for n, s in enumerate(sets)}
    want = {(n, rank, m, -minus) for n, best in ranked.items() for rank, (minus, m) in enumerate(best, 1)}
    assert {tuple(row) for row in found.collect()} == want


def test_kmeans_matches_numpy(spark, scratch):
    import numpy as np

    from dinewell.plans.geo import kmeans_city_zones

    rng = random.Random(5)
    rows = []
    cities = {"Alpha": 30, "Beta": 5, "Gamma": 12}
    rid = 100
    for city, n in cities.items():
        for _ in range(n):
            rid += rng.randint(1, 9)
            lat, lon = rng.uniform(10, 11), rng.uniform(20, 21)
            row = {c: None for c in schemas.LISTING_COLUMNS}
            row.update(res_id=rid, city=city, latitude=f"{lat:.6f}", longitude=f"{lon:.6f}", votes=1)
            rows.append(tuple(row[c] for c in schemas.LISTING_COLUMNS) + ("2023-05-01",))
    spark.createDataFrame(rows, schemas.LISTING_WITH_FILEDATE).write.parquet(f"{scratch}/stored_listings.parquet")
    got = {(r.city, r.zone): (r.center_lat, r.center_lon, r.restaurants) for r in kmeans_city_zones(spark, scratch).collect()}

    for city in cities:
        pts = sorted((r[0], float(r[8]), float(r[7])) for r in rows if r[3] == city)
        xy = np.array([[p[1], p[2]] for p in pts])
        k = min(8, len(pts))
        centres = xy[:k].copy()
        assign = None
        for _ in range(50):
            d2 = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            new = d2.argmin(axis=1)
            for z in range(k):
                if (new == z).any():
                    centres[z] = xy[new == z].mean(axis=0)
            if assign is not None and (new == assign).all():
                break
            assign = new
        for z in range(k):
            lat, lon, n = got[(city, z)]
            assert abs(lat - centres[z][0]) < 1e-9 and abs(lon - centres[z][1]) < 1e-9
            assert n == int((new == z).sum())


def test_running_sum_across_range_partitions(spark):
    from dinewell.operators.ranking import running_sum

    rng = random.Random(9)
    rows = [("hot" if i % 4 else f"g{i % 5}", rng.randint(0, 50), rng.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    got = running_sum(df, ["g"], ["t"], "v", "cum", num_partitions=7)
    totals = {}
    for g, t, v in rows:
        totals.setdefault(g, {}).setdefault(t, 0)
        totals[g][t] += v
    for r in got.select("g", "t", "cum").distinct().collect():
        below = sum(v for tt, v in totals[r.g].items() if tt < r.t)
        assert below <= r.cum <= below + totals[r.g][r.t]
    # the last row of each (group, value) tie carries the full running total
    last = got.groupBy("g", "t").agg(F.max("cum").alias("m")).collect()
    for r in last:
        assert r.m == sum(v for tt, v in totals[r.g].items() if tt <= r.t)
    ranks = running_sum(df.select("t").distinct().withColumn("one", F.lit(1)), [], ["t"], "one", "rank", num_partitions=5)
    assert sorted((r.t, r.rank) for r in ranks.collect()) == [(t, i + 1) for i, t in enumerate(sorted({r[1] for r in rows}))]
