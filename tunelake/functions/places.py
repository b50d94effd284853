"""Geospatial expressions over the `lon` and `lat` columns, in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371


def has_valid_coordinates() -> Column:
    return col("lon").between(-180, 180) & col("lat").between(-90, 90)


def haversine_km(origin: Column) -> Column:
    """Return the great-circle (haversine) distance in km from `origin`, a struct with `lon` and `lat`."""
    lat_term, lon_term = (
        sin(radians(col(axis) - origin[axis]) / 2) ** 2 for axis in ("lat", "lon")
    )
    haversine = lat_term + cos(radians("lat")) * cos(radians(origin["lat"])) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
