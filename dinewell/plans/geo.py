"""Location jobs over current restaurant profiles: nearby pairs, duplicate clusters, zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell.functions.geo import coordinates, usable_coordinates
from dinewell.functions.text import name_key
from dinewell.operators.components import connected_components
from dinewell.operators.joins import checkpointed, materialize
from dinewell.operators.profiles import restaurant_profiles
from dinewell.operators.ranking import top_k_per_group
from dinewell.operators.spatial import pairs_within
from dinewell.sources.tables import read_table


def located_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles with usable coordinates as ``lat``/``lon`` doubles."""
    return _located(restaurant_profiles(read_table(spark, tables_dir, "stored_listings")))


def _located(p: DataFrame) -> DataFrame:
    lat, lon = coordinates(F.col("latitude"), F.col("longitude"))
    return p.withColumn("lat", lat).withColumn("lon", lon).where(usable_coordinates(F.col("lat"), F.col("lon")))


def nearby_restaurant_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of restaurants whose current locations lie within 100 metres."""
    pairs = pairs_within(located_profiles(spark, tables_dir), 100.0)
    return pairs.select(F.col("a").alias("res_id_a"), F.col("b").alias("res_id_b"), "distance_m")


def duplicate_restaurant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant ids that are probably one place: same normalised name and city, chained within 50 m."""
    labels = _same_places(located_profiles(spark, tables_dir))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("res_id"), F.col("label").alias("cluster_id"), F.col("size").cast("bigint")
    )


def _same_places(located: DataFrame) -> DataFrame:
    """``(v, label)`` for each restaurant listed twice: its id and the smallest id of its place."""
    p = located.withColumn("name_key", name_key("name"))
    p = p.where(F.col("name_key").isNotNull() & (F.col("name_key") != "") & F.col("city").isNotNull())
    return connected_components(pairs_within(p, 50.0, same_cols=["name_key", "city"]))


def restaurant_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per real place, merging the ids that list it twice.

    The record is that of the id with the most votes (ties: the smallest id).
    Restaurants without a name, city or usable location stand alone.
    """
    profiles = checkpointed(restaurant_profiles(read_table(spark, tables_dir, "stored_listings")))
    labels = _same_places(_located(profiles)).withColumnRenamed("v", "res_id")
    details = ["name", "country_id", "city", "address", "cuisines", "aggregate_rating", "votes"]
    best = F.max_by(F.struct(*details), F.struct(F.col("votes"), -F.col("res_id")))
    return (
        profiles.join(labels, "res_id", "left")
        .groupBy(F.coalesce("label", "res_id").alias("master_id"))
        .agg(F.array_sort(F.collect_list("res_id")).alias("res_ids"), best.alias("best"))
        .select("master_id", "res_ids", "best.*")
    )


MAX_BROADCAST_CENTRES = 2_000_000


def kmeans_city_zones(spark: SparkSession, tables_dir: str, k: int = 8, max_rounds: int = 50) -> DataFrame:
    """Per city, k-means over (latitude, longitude) from the k smallest ids as starting centres.

    All cities iterate together.  Each round the centres (at most ``k`` per
    city) are gathered into one small array per city and joined to the points,
    so assigning a point to its nearest centre (ties to the lower zone) is a
    projection, not a shuffle; the only shuffle is the per-(city, zone) mean,
    combined map-side.  A centre with no points stays where it is.  Cities
    whose assignment no longer changes keep their centres, so the shared loop
    ends when no city changes, or after ``max_rounds``.
    """
    pts = located_profiles(spark, tables_dir).where(F.col("city").isNotNull()).select("city", "res_id", "lat", "lon")
    pts = checkpointed(pts.withColumn("zone", F.lit(-1)))
    seeds = top_k_per_group(pts, ["city"], [F.col("res_id").asc()], k, rank_col="rank", salt_cols=["res_id"])
    centres = seeds.select("city", (F.col("rank") - 1).alias("zone"), F.col("lat").alias("clat"), F.col("lon").alias("clon"))
    centres, n_centres = materialize(centres)
    for _ in range(max_rounds):
        per_city = centres.groupBy("city").agg(F.collect_list(F.struct("zone", "clat", "clon")).alias("cs"))
        if n_centres <= MAX_BROADCAST_CENTRES:
            per_city = F.broadcast(per_city)
        nearest = F.array_min(
            F.transform(
                "cs",
                lambda c: F.struct(
                    (F.pow(F.col("lat") - c["clat"], 2) + F.pow(F.col("lon") - c["clon"], 2)).alias("d2"),
                    c["zone"].alias("zone"),
                ),
            )
        )["zone"]
        assigned = checkpointed(
            pts.join(per_city, "city").select(
                "city", "res_id", "lat", "lon", nearest.alias("zone"), (nearest != F.col("zone")).alias("moved")
            )
        )
        means = assigned.groupBy("city", "zone").agg(F.avg("lat").alias("mlat"), F.avg("lon").alias("mlon"))
        centres = checkpointed(
            centres.join(means, ["city", "zone"], "left").select(
                "city", "zone", F.coalesce("mlat", "clat").alias("clat"), F.coalesce("mlon", "clon").alias("clon")
            )
        )
        pts = assigned.drop("moved")
        if assigned.where(F.col("moved")).isEmpty():
            break
    assign = pts
    counts = assign.groupBy("city", "zone").agg(F.count(F.lit(1)).alias("restaurants"))
    return centres.join(counts, ["city", "zone"], "left").select(
        "city",
        F.col("zone").cast("int").alias("zone"),
        F.col("clat").alias("center_lat"),
        F.col("clon").alias("center_lon"),
        F.coalesce("restaurants", F.lit(0)).cast("bigint").alias("restaurants"),
    )
