"""Geographic expressions: coordinate validity and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinewell.functions.numbers import parse_decimal_degrees

EARTH_RADIUS_M = 6371008.8


def coordinates(lat_text: Column, lon_text: Column) -> tuple[Column, Column]:
    return parse_decimal_degrees(lat_text), parse_decimal_degrees(lon_text)


def usable_coordinates(lat: Column, lon: Column) -> Column:
    """Both read, both in range, and not the (0, 0) placeholder."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6371008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def metres_to_lat_degrees(metres: float) -> float:
    return math.degrees(metres / EARTH_RADIUS_M)
