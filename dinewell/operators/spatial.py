"""Distance joins on a latitude/longitude grid.

Points are placed in grid cells at least as wide as the search radius; each
point looks only into its own and neighbouring cells, so the join is an
equi-join on cell ids and never compares points far apart.  Each row of cells
has fewer of them the nearer it lies to a pole, so a point searches at most 21
cells at any latitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinewell.functions.geo import haversine_m, metres_to_lat_degrees


def _cells_in_row(row: Column, cell: float) -> Column:
    """How many cells as wide as ``cell`` degrees of latitude fit around the row's edge nearer to a pole."""
    edge = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * cell, F.lit(90.0))
    return F.greatest(F.floor(F.cos(F.radians(edge)) * 360.0 / cell), F.lit(1)).cast("long")


def _cell_of(lon: Column, cells: Column) -> Column:
    return F.least(F.floor(F.pmod(lon + 180.0, F.lit(360.0)) / 360.0 * cells), cells - 1).cast("long")


def pairs_within(
    points: DataFrame, radius_m: float, id_col: str = "res_id", same_cols: list[str] | None = None
) -> DataFrame:
    """All unordered pairs of points at most ``radius_m`` apart.

    ``points`` has ``id_col``, ``lat`` and ``lon`` (valid degrees).  Pairs are
    only formed between points that agree on ``same_cols``.  Returns
    ``(a, b, distance_m)`` with ``a < b``.
    """
    same_cols = list(same_cols or [])
    cell = metres_to_lat_degrees(radius_m) * 1.01
    base = points.select(*same_cols, F.col(id_col).alias("id"), "lat", "lon", F.floor(F.col("lat") / cell).cast("long").alias("cy"))
    probes = base.select(
        *same_cols,
        F.col("id").alias("id_a"),
        F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"),
        F.explode(F.sequence(F.col("cy") - 1, F.col("cy") + 1)).alias("cy"),
    ).withColumn("cells", _cells_in_row(F.col("cy"), cell))
    # Two cells on each side reach beyond the radius; rows of up to seven cells are searched whole.
    reach = F.when(F.col("cells") <= 7, 3).otherwise(2)
    near = F.transform(F.sequence(-reach, reach), lambda d: F.pmod(_cell_of(F.col("lon_a"), F.col("cells")) + d, F.col("cells")))
    probes = probes.withColumn("cx", F.explode(F.array_distinct(near))).drop("cells")
    base = base.withColumn("cx", _cell_of(F.col("lon"), _cells_in_row(F.col("cy"), cell)))
    targets = base.select(*same_cols, F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "cy", "cx")
    joined = probes.join(targets, [*same_cols, "cy", "cx"]).where(F.col("id_a") < F.col("id_b"))
    dist = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (
        joined.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), dist.alias("distance_m"))
        .where(F.col("distance_m") <= radius_m)
        .dropDuplicates(["a", "b"])
    )
