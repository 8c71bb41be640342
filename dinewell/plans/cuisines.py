"""Cuisine similarity between restaurants of one city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinewell.functions.text import cuisine_set
from dinewell.operators.joins import checkpointed
from dinewell.operators.profiles import restaurant_profiles
from dinewell.operators.ranking import top_k_per_group
from dinewell.sources.tables import read_table


#: Longer cuisine sets are paired with the sets that share a cuisine, as they have too many parts.
LONG = 8


def _parts(cuisines: Column) -> Column:
    """All non-empty subsets of a set, each in the set's order."""
    none = F.array(F.array().cast("array<string>"))
    more = lambda found, c: F.concat(found, F.transform(found, lambda part: F.concat(part, F.array(c))))
    return F.filter(F.aggregate(cuisines, none, more), lambda part: F.size(part) > 0)


def _by_parts(base: DataFrame, sets: DataFrame, keep: int) -> DataFrame:
    """Candidates for each set among restaurants with short sets, found through the cuisines both have.

    Of the restaurants that have a part of a set, those with fewer cuisines are
    more similar, and then smaller ids come first.  So the first ``keep`` of each
    part are enough.  The part that equals the intersection gives the similarity;
    smaller parts give less, so the largest value of a candidate counts.
    """
    first = Window.partitionBy("city", "part").orderBy("n", "res_id")
    holders = base.select("city", "res_id", "n", F.explode(_parts(F.col("s"))).alias("part"))
    best = holders.withColumn("_first", F.row_number().over(first)).where(F.col("_first") <= keep)
    best = best.groupBy("city", "part").agg(F.collect_list(F.struct("n", "res_id")).alias("best"))
    wanted = sets.select("city", F.col("set_key").alias("key_a"), F.col("n").alias("n_a"), F.explode(_parts(F.col("s"))).alias("part"))
    found = wanted.join(best, ["city", "part"]).select("city", "key_a", "n_a", F.size("part").alias("inter"), "best")
    found = found.repartition("city", "key_a").select("*", F.explode("best").alias("b"))
    similarity = F.col("inter") / (F.col("n_a") + F.col("b.n") - F.col("inter"))
    return found.groupBy("city", "key_a", F.col("b.res_id").alias("other_res_id")).agg(F.max(similarity).alias("similarity"))


def _by_shared_cuisine(sets_a: DataFrame, sets_b: DataFrame, members: DataFrame) -> DataFrame:
    """Candidates for each set of one side among the members of the other side's sets, scored pair by pair."""
    side = lambda sets, name: sets.select("city", F.col("set_key").alias(f"key_{name}"), F.col("n").alias(f"n_{name}"), F.explode("s").alias("cuisine"))
    shared = side(sets_a, "a").join(side(sets_b, "b"), ["city", "cuisine"])
    pairs = shared.groupBy("city", "key_a", "n_a", "key_b", "n_b").agg(F.count(F.lit(1)).alias("inter"))
    scored = pairs.withColumn("similarity", F.col("inter") / (F.col("n_a") + F.col("n_b") - F.col("inter")))
    return scored.join(members, ["city", "key_b"]).select("city", "key_a", "other_res_id", "similarity")


def most_similar_by_cuisine(profiles: DataFrame, k: int = 5) -> DataFrame:
    """For each restaurant, the ``k`` most similar others in its city by Jaccard overlap of cuisines.

    Similarity depends only on the two cuisine sets, so the work is done on
    distinct sets, never on pairs of restaurants:

    1. each set of up to ``LONG`` cuisines looks up its parts; every part knows
       the ``k + 1`` restaurants that come first among those that have it;
    2. pairs with a longer set are formed through an equi-join on (city,
       cuisine), with the ``k + 1`` smallest ids of each set;
    3. each set's best ``k + 1`` candidates are chosen, and each restaurant
       takes them minus itself.
    """
    base = profiles.where(F.col("city").isNotNull()).select(
        "res_id", "city", cuisine_set("cuisines").alias("s")
    ).where(F.size("s") > 0)
    base = checkpointed(base.withColumn("set_key", F.concat_ws("\u0000", "s")).withColumn("n", F.size("s")))
    sets = base.select("city", "set_key", "n", "s").distinct()
    is_long = F.col("n") > LONG
    candidates = _by_parts(base.where(~is_long), sets.where(~is_long), k + 1)
    if not base.where(is_long).isEmpty():
        members = top_k_per_group(
            base.select("city", F.col("set_key").alias("key_b"), F.col("res_id").alias("other_res_id")),
            ["city", "key_b"],
            [F.col("other_res_id").asc()],
            k + 1,
            rank_col="_m",
            salt_cols=["other_res_id"],
        ).drop("_m")
        candidates = candidates.unionByName(_by_shared_cuisine(sets.where(is_long), sets, members))
        candidates = candidates.unionByName(_by_shared_cuisine(sets.where(~is_long), sets.where(is_long), members))
    order = Window.partitionBy("city", "key_a").orderBy(F.col("similarity").desc(), F.col("other_res_id").asc())
    best = candidates.withColumn("_c", F.row_number().over(order)).where(F.col("_c") <= k + 1).drop("_c")
    mine = base.select("res_id", "city", F.col("set_key").alias("key_a")).join(best, ["city", "key_a"])
    others = mine.where(F.col("other_res_id") != F.col("res_id"))
    w = Window.partitionBy("res_id").orderBy(F.col("similarity").desc(), F.col("other_res_id").asc())
    return (
        others.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("res_id", "rank", "other_res_id", "similarity")
    )


def similar_restaurants_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each restaurant, the five most similar others in its city by cuisine overlap."""
    return most_similar_by_cuisine(restaurant_profiles(read_table(spark, tables_dir, "stored_listings")))
