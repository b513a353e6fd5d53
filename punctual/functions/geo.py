"""Geospatial functions in WGS84 degrees. Points are `struct<lon, lat>`; lines are point arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    greatest,
    least,
    lit,
    named_struct,
    radians,
    rint,
    sin,
    sqrt,
    when,
    xxhash64,
)

# Mean radius of the Earth, used for all straight-line distances.
EARTH_RADIUS_M = 6371008.8

_INFINITY = float("inf")


def make_point(lon: str, lat: str) -> Column:
    """Build a point struct from two coordinate columns, longitude first."""
    return named_struct(lit("lon"), lon, lit("lat"), lat)


def is_finite(lon: str, lat: str) -> Column:
    """Check that both coordinates are finite. NaN fails because Spark orders it above infinity."""
    return (F.abs(lon) < _INFINITY) & (F.abs(lat) < _INFINITY)


def is_valid_coordinate(lon: str, lat: str) -> Column:
    """Check that both coordinates are within their valid ranges."""
    return col(lon).between(-180, 180) & col(lat).between(-90, 90)


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(sin(radians(col(end) - col(start)) / 2), 2)

    lon_scale = cos(radians(lat1)) * cos(radians(lat2))
    hav_angle = haversine(lat1, lat2) + lon_scale * haversine(lon1, lon2)
    return asin(sqrt(greatest(lit(0.0), least(lit(1.0), hav_angle)))) * (
        2 * EARTH_RADIUS_M
    )


def planar_bearing(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the bearing in degrees clockwise from north, in [0, 360).

    Uses unscaled coordinates. Returns null if the two points are identical.
    """
    dlon = col(lon2) - col(lon1)
    dlat = col(lat2) - col(lat1)
    return when((dlon != 0) | (dlat != 0), (degrees(atan2(dlon, dlat)) + 360) % 360)


def map_tile_id(lon: str, lat: str, tile_size_deg: float) -> Column:
    """Return a hashed ID for the map tile containing a position."""
    return xxhash64(rint(col(lon) / tile_size_deg), rint(col(lat) / tile_size_deg))


def cartesian_m(lon: str, lat: str) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z) in metres.

    A grid on these coordinates has no discontinuity at the date line or singularity at the poles.
    """
    parallel_radius = cos(radians(lat)) * EARTH_RADIUS_M
    return {
        "x": parallel_radius * cos(radians(lon)),
        "y": parallel_radius * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_M,
    }
