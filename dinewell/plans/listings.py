"""Reports over the partitioned listing table (``stored_listings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.functions.geo import coordinates, usable_coordinates
from dinewell.functions.text import cuisine_list, name_key
from dinewell.operators.joins import join_small
from dinewell.operators.profiles import latest_listing, restaurant_profiles
from dinewell.operators.ranking import lower_median, top_k_per_group, value_ranks
from dinewell.sources.countries import parse_country_lines
from dinewell.sources.tables import read_table

MAX_BROADCAST_COUNTRIES = 100_000


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_listings")


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurant_profiles(stored(spark, tables_dir))


def latest_listing_per_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's listing row from its latest file date."""
    return latest_listing(stored(spark, tables_dir))


def duplicate_listings_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant ids held more than once within one partition, with distinct versions."""
    rows = stored(spark, tables_dir).where(F.col("res_id").isNotNull())
    versions = rows.groupBy(*schemas.LISTING_COLUMNS, "filedate").agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("filedate", "res_id")
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def _country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    countries = parse_country_lines(read_table(spark, tables_dir, "country_lines"))
    return (
        countries.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.min_by("country", "line_no").alias("country"))
    )


def orphan_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing country codes the country dimension does not hold."""
    rows = stored(spark, tables_dir).where(F.col("country_id").isNotNull())
    codes = _country_names(spark, tables_dir).select(F.col("country_code").alias("country_id"))
    orphans = join_small(rows, codes, ["country_id"], "left_anti", MAX_BROADCAST_COUNTRIES)
    return orphans.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("res_id").alias("restaurants")
    )


def country_listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: name, rows, restaurants, rated rows, average rating and cost."""
    rows = stored(spark, tables_dir)
    rating = F.col("aggregate_rating")
    cost = F.col("average_cost_for_two")
    per_country = rows.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("res_id").alias("restaurants"),
        F.count_if(rating > 0).alias("rated"),
        F.avg(F.when(rating > 0, rating)).alias("avg_rating"),
        F.avg(F.when(cost > 0, cost)).cast("double").alias("avg_cost"),
    )
    names = _country_names(spark, tables_dir).withColumnRenamed("country_code", "country_id")
    joined = join_small(per_country, names, ["country_id"], "left", MAX_BROADCAST_COUNTRIES)
    return joined.select("country_id", "country", "listings", "restaurants", "rated", "avg_rating", "avg_cost")


def city_listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and city: rows, restaurants, average rating, delivery and booking shares."""
    rows = stored(spark, tables_dir)
    rating = F.col("aggregate_rating")
    return rows.groupBy("country_id", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("res_id").alias("restaurants"),
        F.avg(F.when(rating > 0, rating)).alias("avg_rating"),
        (F.count_if(F.col("has_online_delivery") == 1) / F.count(F.lit(1))).alias("online_share"),
        (F.count_if(F.col("has_table_booking") == 1) / F.count(F.lit(1))).alias("booking_share"),
    )


def listing_rollup_country_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing counts rolled up from city to country to the grand total."""
    rows = stored(spark, tables_dir)
    rolled = rows.rollup("country_id", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("res_id").alias("restaurants"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country_id", "city", "listings", "restaurants")


def coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: rows with valid, zero, missing and out-of-range coordinates."""
    rows = stored(spark, tables_dir)
    lat, lon = coordinates(F.col("latitude"), F.col("longitude"))
    klass = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when((lat == 0) & (lon == 0), "zero")
        .when(~lat.between(-90, 90) | ~lon.between(-180, 180), "out_of_range")
        .otherwise("valid")
    )
    c = rows.select("city", klass.alias("k"))
    return c.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("k") == "valid").alias("valid"),
        F.count_if(F.col("k") == "zero").alias("zero"),
        F.count_if(F.col("k") == "missing").alias("missing"),
        F.count_if(F.col("k") == "out_of_range").alias("out_of_range"),
    )


def stored_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and listing column: rows and NULL count."""
    rows = stored(spark, tables_dir)
    per_part = rows.groupBy("filedate").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in schemas.LISTING_COLUMNS],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls")) for c in schemas.LISTING_COLUMNS])
    )
    return per_part.select("filedate", "rows", stacked.alias("s")).select(
        "filedate", "s.column_name", "rows", "s.nulls"
    )


def cuisine_popularity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants per city serving each cuisine."""
    rows = stored(spark, tables_dir).where(F.col("city").isNotNull() & F.col("res_id").isNotNull())
    pieces = rows.select("city", "res_id", F.explode(cuisine_list("cuisines")).alias("cuisine"))
    return pieces.groupBy("city", "cuisine").agg(F.count_distinct("res_id").alias("restaurants"))


def rating_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating text: rows and the range and mean of the numeric ratings."""
    rows = stored(spark, tables_dir).where(F.col("aggregate_rating").isNotNull())
    r = F.col("aggregate_rating")
    return rows.groupBy("rating_text").agg(
        F.count(F.lit(1)).alias("listings"), F.min(r).alias("min_rating"), F.max(r).alias("max_rating"), F.avg(r).alias("avg_rating")
    )


def price_range_cost_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency and price range: rows, restaurants and min, median, max cost for two."""
    rows = stored(spark, tables_dir).where(
        (F.col("average_cost_for_two") > 0) & F.col("currency").isNotNull() & F.col("price_range").isNotNull()
    )
    keys = ["currency", "price_range"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("res_id").alias("restaurants"),
        F.min("average_cost_for_two").alias("min_cost"),
        F.max("average_cost_for_two").alias("max_cost"),
    )
    median = lower_median(rows, keys, "average_cost_for_two").withColumnRenamed("median", "median_cost")
    return stats.join(median, keys).select(
        *keys, "listings", "restaurants", "min_cost", F.col("median_cost").cast("int").alias("median_cost"), "max_cost"
    )


def top_rated_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated restaurants of each city by current profile."""
    p = profiles(spark, tables_dir).where(F.col("city").isNotNull() & (F.col("aggregate_rating") > 0))
    order = [F.col("aggregate_rating").desc(), F.col("votes").desc_nulls_last(), F.col("res_id").asc()]
    top = top_k_per_group(p, ["city"], order, 10, salt_cols=["res_id"])
    return top.select("city", "rank", "res_id", "name", "aggregate_rating", "votes")


def rating_percentile_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent rank of each rated restaurant's rating within its city.

    Ranks come from per-(city, rating) counts joined back, so a large city is
    never sorted row by row in a single task.
    """
    p = profiles(spark, tables_dir).where(F.col("city").isNotNull() & (F.col("aggregate_rating") > 0))
    ranks = value_ranks(p, ["city"], "aggregate_rating")
    pct = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("n") - 1))
    return p.join(ranks, ["city", "aggregate_rating"]).select("res_id", "city", "aggregate_rating", pct.alias("pct_rank"))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants per tenth-of-a-degree cell of their current location."""
    p = profiles(spark, tables_dir)
    lat, lon = coordinates(F.col("latitude"), F.col("longitude"))
    valid = p.where(usable_coordinates(lat, lon))
    dlat = F.trim(F.col("latitude")).try_cast("decimal(30,18)")
    dlon = F.trim(F.col("longitude")).try_cast("decimal(30,18)")
    cells = valid.select(
        F.floor(dlat * 10).cast("int").alias("cell_lat"), F.floor(dlon * 10).cast("int").alias("cell_lon")
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("restaurants"))


def restaurant_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised names held by restaurants in two or more cities."""
    p = profiles(spark, tables_dir).withColumn("name_key", name_key("name"))
    p = p.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return (
        p.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("outlets"), F.count_distinct("city").alias("cities"))
        .where(F.col("cities") >= 2)
    )


def cuisine_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants listing each pair of cuisines together.

    Pairs are formed inside one restaurant's own cuisine set (a handful of
    names), never across restaurants.
    """
    p = profiles(spark, tables_dir).select(F.array_sort(F.array_distinct(cuisine_list("cuisines"))).alias("s"))
    indexed = p.select("s", F.posexplode("s").alias("i", "a"))
    pairs = indexed.select(
        "a", F.explode(F.slice("s", F.col("i") + 2, F.greatest(F.size("s"), F.lit(1)))).alias("b")
    )
    return pairs.groupBy(F.col("a").alias("cuisine_a"), F.col("b").alias("cuisine_b")).agg(
        F.count(F.lit(1)).alias("restaurants")
    )


def votes_growth_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the five restaurants whose votes grew most between first and last file dates."""
    from dinewell.functions.dates import is_iso_date

    rows = stored(spark, tables_dir).where(
        F.col("res_id").isNotNull() & F.col("votes").isNotNull() & is_iso_date(F.col("filedate"))
    )
    per = rows.groupBy("res_id").agg(
        F.min(F.struct("filedate", F.negative("votes").alias("nv"))).alias("first"),
        F.max(F.struct("filedate", "votes")).alias("last"),
        F.max(F.struct("filedate", "city")).alias("last_city"),
        F.count_distinct("filedate").alias("dates"),
    )
    growth = per.where(F.col("dates") >= 2).select(
        "res_id",
        F.col("first.filedate").alias("first_filedate"),
        F.col("last.filedate").alias("last_filedate"),
        (F.col("last.votes") + F.col("first.nv")).alias("growth"),
        F.col("last_city.city").alias("city"),
    ).where(F.col("city").isNotNull())
    top = top_k_per_group(growth, ["city"], [F.col("growth").desc(), F.col("res_id").asc()], 5, salt_cols=["res_id"])
    return top.select("city", "rank", "res_id", "first_filedate", "last_filedate", "growth")


def approx_distinct_restaurants_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct restaurants per city (1% relative error target)."""
    return stored(spark, tables_dir).groupBy("city").agg(
        F.approx_count_distinct("res_id", rsd=0.01).alias("restaurants_est")
    )


def approx_rating_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive ratings per country."""
    rows = stored(spark, tables_dir).where((F.col("aggregate_rating") > 0) & F.col("country_id").isNotNull())
    q = F.percentile_approx("aggregate_rating", [0.5, 0.9], 10000)
    return rows.groupBy("country_id").agg(F.count(F.lit(1)).alias("rated"), q.alias("q")).select(
        "country_id", "rated", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_top_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most listed cuisines; counts are combined map-side, so they are exact."""
    rows = stored(spark, tables_dir).select(F.explode(F.array_distinct(cuisine_list("cuisines"))).alias("cuisine"))
    counts = rows.groupBy("cuisine").agg(F.count(F.lit(1)).alias("listings_est"))
    return counts.orderBy(F.col("listings_est").desc(), F.col("cuisine")).limit(20)


def stratified_listing_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20230701) -> DataFrame:
    """Bernoulli sample of listing rows at the same rate in every city.

    Each row is kept with probability ``fraction`` by a hash of the seed and its
    place in its file, so a seed gives the same rows however files are split; equal rates
    across strata make it a stratified sample without listing the cities.
    """
    rows = read_table(spark, tables_dir, "stored_listings")
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index") / F.lit(2.0**64) + 0.5
    return rows.where(draw < F.lit(fraction)).select(*schemas.LISTING_COLUMNS, "filedate")


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names written in more than one way: texts that agree once trimmed, spaced and lower-cased.

    Every report groups cities by their exact text, so variants split one city
    into several groups; this lists each variant with its listing rows.
    """
    rows = stored(spark, tables_dir).where(F.col("city").isNotNull())
    per_text = rows.groupBy("city").agg(F.count(F.lit(1)).alias("listings")).withColumn("city_key", name_key("city"))
    variants = per_text.groupBy("city_key").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return per_text.join(variants, "city_key").select("city_key", "city", "listings", "variants")
