"""Geospatial helpers that use 3D Cartesian coordinates to avoid edge cases at the antimeridian and poles."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin

from tilth.functions import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` columns in km, assuming a spherical Earth."""
    latitude = radians(latitude)
    longitude = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_to_arc_km(chord: ColumnLike) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, both in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * asin(least(as_column(chord) / (2 * EARTH_RADIUS_KM), lit(1.0)))
    )


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / (2 * EARTH_RADIUS_KM), math.pi / 2))
