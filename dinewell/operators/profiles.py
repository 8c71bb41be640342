"""Per-restaurant views of the listing table.

Both views are one ``groupBy(res_id)``: Spark combines rows map-side before
the shuffle, so a restaurant listed on every page (a hot key) costs one row
per task, not one row per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.functions.dates import is_iso_date


def iso_rows(listings: DataFrame) -> DataFrame:
    """Rows with a restaurant id and a full ISO file date (legacy day keys name no month)."""
    return listings.where(F.col("res_id").isNotNull() & is_iso_date(F.col("filedate")))


def restaurant_profiles(listings: DataFrame) -> DataFrame:
    """One row per restaurant from its rows on its latest ISO file date.

    Each column takes its greatest non-NULL value among those rows (text by
    code point): ``max(struct(filedate, value))`` orders by date first and puts
    NULL values lowest.
    """
    rows = iso_rows(listings)
    others = [c for c in schemas.LISTING_COLUMNS if c != "res_id"]
    aggs = [F.max(F.struct(F.col("filedate"), F.col(c).alias("v")))["v"].alias(c) for c in others]
    return rows.groupBy("res_id").agg(*aggs, F.max("filedate").alias("filedate")).select(
        *schemas.LISTING_COLUMNS, "filedate"
    )


def latest_listing(listings: DataFrame) -> DataFrame:
    """One whole listing row per restaurant: latest ISO date, then most votes (NULL lowest)."""
    rows = iso_rows(listings)
    full = F.struct(*[F.col(c) for c in schemas.LISTING_COLUMNS], F.col("filedate"))
    return (
        rows.groupBy("res_id")
        .agg(F.max_by(full, F.struct(F.col("filedate"), F.col("votes"))).alias("row"))
        .select("row.*")
    )
