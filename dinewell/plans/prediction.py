"""Rating prediction for unrated restaurants from their listing attributes.

Categorical attributes (city, country, currency, price range, cuisines) are
turned into smoothed mean-rating encodings learned on the training profiles
only; together with log cost and the service flags they feed a linear
regression from Spark ML, trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell.functions.text import cuisine_set
from dinewell.operators.joins import join_small, materialize
from dinewell.operators.profiles import restaurant_profiles
from dinewell.sources.tables import read_table

SMOOTHING = 20.0
MAX_BROADCAST_VALUES = 1_000_000
CATEGORICAL = ["city", "country_id", "currency", "price_range"]
FLAGS = ["has_table_booking", "has_online_delivery", "is_delivering_now", "switch_to_order_menu"]


def rows_small(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_VALUES


def _encode(train: DataFrame, rows: DataFrame, col: str, mean: float) -> DataFrame:
    """Add ``te_<col>``: the training mean rating of the value, shrunk towards ``mean``."""
    stats = train.groupBy(col).agg(F.sum("aggregate_rating").alias("s"), F.count(F.lit(1)).alias("n"))
    enc = stats.select(col, ((F.col("s") + SMOOTHING * mean) / (F.col("n") + SMOOTHING)).alias(f"te_{col}"))
    enc, _ = materialize(enc)
    if rows_small(enc):
        enc = F.broadcast(enc)
    cond = rows[col].eqNullSafe(enc[col])
    return rows.join(enc, cond, "left").drop(enc[col]).fillna(mean, [f"te_{col}"])


def _encode_cuisines(train: DataFrame, rows: DataFrame, mean: float) -> DataFrame:
    """Add ``te_cuisines``: the average encoding of a profile's cuisines."""
    per = train.select("aggregate_rating", F.explode("cset").alias("cuisine"))
    stats = per.groupBy("cuisine").agg(F.sum("aggregate_rating").alias("s"), F.count(F.lit(1)).alias("n"))
    enc = stats.select("cuisine", ((F.col("s") + SMOOTHING * mean) / (F.col("n") + SMOOTHING)).alias("e"))
    exploded = join_small(rows.select("res_id", F.explode("cset").alias("cuisine")), enc, ["cuisine"], "inner", MAX_BROADCAST_VALUES)
    avg = exploded.groupBy("res_id").agg(F.avg("e").alias("te_cuisines"))
    return rows.join(avg, "res_id", "left").fillna(mean, ["te_cuisines"])


def predict_ratings(profiles: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """``(res_id, split, predicted_rating)`` for unrated and held-out rated profiles."""
    p = profiles.where(F.col("aggregate_rating").isNotNull()).withColumn("cset", cuisine_set("cuisines"))
    rated = p.where(F.col("aggregate_rating") > 0)
    holdout = F.pmod(F.col("res_id"), F.lit(holdout_modulus)) == 0
    train = rated.where(~holdout)
    mean = train.agg(F.avg("aggregate_rating")).first()[0] or 0.0
    scored = p.where((F.col("aggregate_rating") == 0) | holdout).withColumn(
        "split", F.when(F.col("aggregate_rating") == 0, "unrated").otherwise("holdout")
    )

    def features(rows: DataFrame) -> DataFrame:
        for c in CATEGORICAL:
            rows = _encode(train, rows, c, mean)
        rows = _encode_cuisines(train, rows, mean)
        rows = rows.withColumn("log_cost", F.log1p(F.greatest(F.coalesce("average_cost_for_two", F.lit(0)), F.lit(0))))
        return rows.fillna(0, FLAGS)

    inputs = [f"te_{c}" for c in CATEGORICAL] + ["te_cuisines", "log_cost", *FLAGS]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="aggregate_rating", regParam=0.01).fit(
        assembler.transform(features(train))
    )
    out = model.transform(assembler.transform(features(scored)))
    return out.select(
        "res_id", "split", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(5.0)).alias("predicted_rating")
    )


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings for unrated restaurants and for a held-out fifth of rated ones."""
    return predict_ratings(restaurant_profiles(read_table(spark, tables_dir, "stored_listings")))
