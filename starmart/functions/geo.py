"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from starmart.functions import ColumnLike

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnLike, lng_a: ColumnLike, lat_b: ColumnLike, lng_b: ColumnLike
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = (
        radians(degrees) for degrees in (lat_a, lng_a, lat_b, lng_b)
    )
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )
