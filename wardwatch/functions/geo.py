"""Geospatial column expressions.

Distance checks use 3D chord length rather than angles. Chord length increases monotonically with
great-circle distance, so the checks are equivalent, but they need no per-pair trigonometry and no
special cases at the poles or the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(longitude: str, latitude: str) -> Column:
    """Check that the coordinates are in range and not (0, 0), the sentinel for "unknown"."""
    lon, lat = F.col(longitude), F.col(latitude)
    return lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))


def to_cartesian(longitude: str, latitude: str) -> list[Column]:
    """Convert coordinates to Earth-centered ``x``, ``y`` and ``z`` columns, in meters."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [
        (EARTH_RADIUS_M * component).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to a chord length, in meters."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))


def within(deltas: Iterable[Column], chord_m: float) -> Column:
    """Check that the Euclidean norm of the per-axis deltas is at most ``chord_m``."""
    return sum(delta * delta for delta in deltas) <= chord_m * chord_m
