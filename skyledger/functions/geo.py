"""Geospatial expressions in 3D Cartesian coordinates, which avoid special cases at the antimeridian and poles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def to_point(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to an Earth-centred (x, y, z) struct in metres. Equivalent coordinates give equal points."""
    normalized_lon = (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(normalized_lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean length of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def chord_to_arc_metres(chord: Column) -> Column:
    """Convert a chord length to great-circle distance, rounded to the nearest metre."""
    half_angle = F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    return F.floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5).cast("int")


def distance_metres(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    return chord_to_arc_metres(
        length(*(point_a[axis] - point_b[axis] for axis in AXES))
    )
