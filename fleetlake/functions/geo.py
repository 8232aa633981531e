"""Coordinates given as decimal text, and distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Sign, whole degrees without leading zeros, first decimal place, further ones.
_COORDINATE = r"^(-?)0*([0-9]*[0-9])(?:\.([0-9])([0-9]*))?\z"


def tenths_below(col: str, limit: int) -> Column:
    """The greatest whole number of tenths of a degree that is not above a coordinate.

    The text must be an optional '-', digits and optionally '.' with more
    digits, and lie within ``limit`` degrees of zero; else the result is null.
    It follows the exact decimal value, however many places that has.
    """
    whole = F.regexp_extract(col, _COORDINATE, 2)
    tenths = F.concat(whole, F.rpad(F.regexp_extract(col, _COORDINATE, 3), 1, "0"))
    size = F.when(F.length(whole).between(1, 3), tenths.try_cast("int"))
    beyond = F.regexp_extract(col, _COORDINATE, 4).rlike("[1-9]").cast("int")
    inside = size + beyond <= 10 * limit
    return F.when(inside, F.when(F.col(col).startswith("-"), -size - beyond).otherwise(size))


def degrees(col: str, limit: int) -> Column:
    """A coordinate as a number, or null where ``tenths_below`` finds it invalid."""
    value = F.col(col).try_cast("double")
    # A value barely beyond the limit can become the limit itself as a double.
    beyond = F.col(col).rlike(rf"^-?0*{limit}\.0*[1-9]")
    return F.when(F.col(col).rlike(r"^-?[0-9]+(\.[0-9]+)?\z") & (F.abs(value) <= limit) & ~beyond, value)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    part = F.sin(half_lat) * F.sin(half_lat) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(
        half_lon) * F.sin(half_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))
