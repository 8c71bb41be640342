"""Restaurant history over file dates: current state, upserts, SCD2 ratings, daily changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.functions.dates import filedate_from_name, is_iso_date
from dinewell.operators.joins import join_small, materialize
from dinewell.operators.manifest import number_in_order
from dinewell.operators.profiles import iso_rows, latest_listing
from dinewell.operators.warehouse import by_filedate
from dinewell.session import new_work_dir
from dinewell.sources.extracts import parse_extract_lines
from dinewell.sources.tables import read_table

LISTING_OUT = [*schemas.LISTING_COLUMNS, "filedate"]
MAX_BROADCAST_DATES = 1_000_000


def merge_current_state(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert listing rows into a current-state table keyed by ``res_id``.

    The batch is reduced to one row per restaurant (latest file date, then most
    votes).  A batch row replaces the current row when its file date is on or
    after the current one; new ids are inserted and no id is deleted.  Both
    sides hold one row per key, so this is one shuffle join on ``res_id``.
    """
    incoming = latest_listing(batch).select(F.struct(*LISTING_OUT).alias("b"), F.col("res_id"))
    held = current.select(F.struct(*LISTING_OUT).alias("c"), F.col("res_id"))
    merged = held.join(incoming, "res_id", "full_outer")
    take_batch = F.col("b").isNotNull() & (F.col("c").isNull() | (F.col("b.filedate") >= F.col("c.filedate")))
    return merged.select(F.when(take_batch, F.col("b")).otherwise(F.col("c")).alias("r")).select("r.*")


def restaurant_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge dated extract rows into the current-state restaurant table and read it back."""
    work = new_work_dir(spark, "restaurant-upsert")
    current = latest_listing(read_table(spark, tables_dir, "stored_listings"))
    current.write.parquet(f"{work}/current_v0")
    lines = read_table(spark, tables_dir, "extract_lines")
    batch = parse_extract_lines(lines, keep=["extract_file"]).withColumn(
        "filedate", filedate_from_name(F.col("extract_file"))
    )
    batch = batch.where(F.col("res_id").isNotNull()).select(*LISTING_OUT)
    merged = merge_current_state(spark.read.parquet(f"{work}/current_v0"), batch)
    merged.write.parquet(f"{work}/current_v1")
    return spark.read.parquet(f"{work}/current_v1").select(*LISTING_OUT)


def _daily_ratings(listings: DataFrame) -> DataFrame:
    """Per restaurant and ISO date: the greatest rating and the least text holding it."""
    rows = iso_rows(listings).where(F.col("aggregate_rating").isNotNull())
    best = F.min(F.struct(F.negative("aggregate_rating").alias("nr"), F.col("rating_text").alias("t")))
    return rows.groupBy("res_id", "filedate").agg(best.alias("b")).select(
        "res_id", "filedate", F.negative("b.nr").alias("aggregate_rating"), F.col("b.t").alias("rating_text")
    )


def rating_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity-dated rating versions: a new version whenever the daily rating changes.

    The window is per restaurant over its distinct dates (one row per date
    after the daily reduction), so a restaurant listed everywhere still sorts
    at most one row per file date.
    """
    daily = _daily_ratings(read_table(spark, tables_dir, "stored_listings"))
    w = Window.partitionBy("res_id").orderBy("filedate")
    starts = daily.withColumn("_prev", F.lag("aggregate_rating").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("aggregate_rating"))
    )
    versions = starts.withColumn("valid_to", F.lead("filedate").over(w))
    return versions.select(
        "res_id",
        "aggregate_rating",
        "rating_text",
        F.col("filedate").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def daily_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file date against the previous one: restaurants added, removed and changed.

    Each (date, restaurant) value is also emitted under the next date, so one
    full outer join on (filedate, res_id) compares every pair of neighbouring
    dates at once.
    """
    rows = iso_rows(read_table(spark, tables_dir, "stored_listings"))
    values = rows.groupBy("filedate", "res_id").agg(
        F.max("aggregate_rating").alias("r"), F.max("votes").alias("v")
    )
    dates = rows.select("filedate").distinct()
    dates = dates.withColumn("next_date", F.lead("filedate").over(Window.orderBy("filedate")))
    shifted = join_small(values, dates, ["filedate"], "inner", MAX_BROADCAST_DATES).where(
        F.col("next_date").isNotNull()
    ).select(
        F.col("next_date").alias("filedate"), "res_id", F.col("r").alias("pr"), F.col("v").alias("pv")
    )
    same = F.col("r").eqNullSafe(F.col("pr")) & F.col("v").eqNullSafe(F.col("pv"))
    per_date = (
        values.withColumn("_cur", F.lit(True))
        .join(shifted.withColumn("_prev", F.lit(True)), ["filedate", "res_id"], "full_outer")
        .groupBy("filedate")
        .agg(
            F.count_if(F.col("_cur") & F.col("_prev").isNull()).alias("added"),
            F.count_if(F.col("_prev") & F.col("_cur").isNull()).alias("removed"),
            F.count_if(F.col("_cur") & F.col("_prev") & ~same).alias("changed"),
        )
    )
    prev = dates.select(F.col("next_date").alias("filedate"), F.col("filedate").alias("prev_filedate")).where(
        F.col("filedate").isNotNull()
    )
    return prev.join(per_date, "filedate", "left").select(
        "filedate",
        "prev_filedate",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"),
    )


def repair_day_keys(listings: DataFrame) -> DataFrame:
    """Listing rows with two-digit day keys replaced by full ISO dates.

    A legacy key names a day of month only.  It is placed in the latest month
    of the table's ISO span in which that day exists on or before the last ISO
    file date.  ISO rows pass through unchanged; a key with no such month
    keeps its two-digit value.
    """
    span = listings.where(is_iso_date(F.col("filedate"))).agg(
        F.min("filedate").alias("lo"), F.max("filedate").alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        return listings
    legacy = F.col("filedate").rlike(r"^\d{2}$")
    days = listings.where(legacy).select("filedate").distinct()
    months = F.sequence(
        F.trunc(F.lit(span["lo"]).cast("date"), "month"),
        F.trunc(F.lit(span["hi"]).cast("date"), "month"),
        F.expr("interval 1 month"),
    )
    candidates = days.select("filedate", F.explode(months).alias("month")).select(
        "filedate", F.try_to_date(F.concat(F.date_format("month", "yyyy-MM-"), F.col("filedate")), "yyyy-MM-dd").alias("d")
    )
    chosen = (
        candidates.where(F.col("d").isNotNull() & (F.col("d") <= F.lit(span["hi"]).cast("date")))
        .groupBy("filedate")
        .agg(F.date_format(F.max("d"), "yyyy-MM-dd").alias("iso"))
    )
    mapped = join_small(listings, chosen, ["filedate"], "left", MAX_BROADCAST_DATES)
    return mapped.select(*schemas.LISTING_COLUMNS, F.coalesce("iso", "filedate").alias("filedate"))


def legacy_day_partition_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the listing table with legacy day partitions moved to ISO dates.

    The repaired table is written as a new partitioned copy (a table cannot be
    overwritten while it is being read) and read back.
    """
    from dinewell.operators.warehouse import SCHEMAS

    work = new_work_dir(spark, "legacy-repair")
    repaired = repair_day_keys(read_table(spark, tables_dir, "stored_listings"))
    repaired.write.partitionBy("filedate").parquet(f"{work}/listings_repaired")
    return spark.read.schema(SCHEMAS["listings"]).parquet(f"{work}/listings_repaired").select(*LISTING_OUT)


def city_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants and average rating of each city on every file date, by each restaurant's last known state.

    A restaurant adds to its city when its state changes and takes its former
    state away, so only changes are summed.  A city's running totals then hold
    until its next change.  Ratings are summed as decimals, which leaves no
    rounding behind when a state is taken away.  A restaurant whose rating is
    NaN counts as not rated.
    """
    rows = iso_rows(read_table(spark, tables_dir, "stored_listings"))
    states = rows.groupBy("res_id", "filedate").agg(
        F.max("city").alias("city"), F.max("aggregate_rating").alias("aggregate_rating")
    )
    days, n_days = materialize(number_in_order(states.select("filedate").distinct(), "filedate", "day"))
    rated = (F.col("aggregate_rating") > 0) & ~F.isnan("aggregate_rating")
    rating = F.when(rated, F.col("aggregate_rating").try_cast("decimal(28,12)"))
    state = F.struct("city", F.coalesce(rated.cast("bigint"), F.lit(0)).alias("rated"), rating.alias("rating"))
    by_date = Window.partitionBy("res_id").orderBy("filedate")
    changes = states.select("filedate", state.alias("now"), F.lag(state).over(by_date).alias("before")).select(
        "filedate",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("sign"), F.col("now").alias("state")),
                F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")),
            )
        ).alias("c"),
    )
    daily = (
        changes.where(F.col("c.state").isNotNull())
        .groupBy("filedate", F.col("c.state.city").alias("city"))
        .agg(
            F.sum("c.sign").alias("restaurants"),
            F.sum(F.col("c.sign") * F.col("c.state.rated")).alias("rated"),
            F.sum(F.coalesce(F.col("c.sign") * F.col("c.state.rating"), F.lit(0))).alias("rating"),
        )
    )
    in_city = Window.partitionBy("city").orderBy("day")
    totals = daily.join(days, "filedate").select(
        "city",
        *[F.sum(c).over(in_city).alias(c) for c in ("restaurants", "rated", "rating")],
        F.sequence("day", F.lead("day", 1, n_days + 1).over(in_city) - 1).alias("held_on"),
    )
    held = totals.where(F.col("restaurants") > 0).withColumn("day", F.explode("held_on"))
    return held.join(days, "day").select(
        "filedate",
        "city",
        "restaurants",
        "rated",
        F.when(F.col("rated") > 0, F.col("rating").cast("double") / F.col("rated")).alias("avg_rating"),
    )


def worth_combining(rows: DataFrame) -> Column:
    """Whether the rows of one restaurant and date should be combined before they are sent to the restaurant's task.

    That is so for all rows if there are at least two for each restaurant and
    date, and otherwise for restaurants with more rows than a task gets on
    average, which are fewer than the tasks.
    """
    listed = F.approx_count_distinct(F.struct("res_id", "filedate"))
    total, records = rows.agg(F.count("*"), listed).first()
    if total >= 2 * records:
        return F.lit(True)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = rows.groupBy("res_id").agg(F.count("*").alias("n")).where(F.col("n") > total / tasks)
    return F.col("res_id").isin([row.res_id for row in frequent.collect()])


def listing_changes(listings: DataFrame) -> DataFrame:
    """Inserts and updates that lead from one file date's restaurants to the next's.

    A restaurant's record on a file date holds the greatest value of each column
    among its rows.  Its first record is an insert; a later one is an update if
    any column differs, and ``changed`` names those.  A date that doesn't list a
    restaurant says nothing about it.

    All rows of a restaurant go to one task, which both combines and compares
    them, so listings are shuffled once before the changes are known.
    """
    columns = [name for name in schemas.LISTING_COLUMNS if name != "res_id"]
    combined = lambda rows: rows.groupBy("res_id", "filedate").agg(*(F.max(name).alias(name) for name in columns))
    rows = iso_rows(listings).select("res_id", "filedate", *columns)
    first = worth_combining(rows)
    records = combined(rows.where(~first).unionByName(combined(rows.where(first))).repartition("res_id"))
    before = F.lag(F.struct(*columns)).over(Window.partitionBy("res_id").orderBy("filedate"))
    differs = [F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in columns]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    op = F.when(F.col("before").isNull(), "insert").otherwise("update")
    steps = records.withColumn("before", before).select("filedate", "res_id", op.alias("op"), changed.alias("changed"), *columns)
    return steps.where((F.col("op") == "insert") | (F.size("changed") > 0))


def restaurant_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish restaurant changes as a table partitioned by file date, for systems that keep a copy."""
    path = f"{new_work_dir(spark, 'change-feed')}/restaurant_changes"
    feed = listing_changes(read_table(spark, tables_dir, "stored_listings"))
    by_filedate(feed).write.partitionBy("filedate").parquet(path)
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)
