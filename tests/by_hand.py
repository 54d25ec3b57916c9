"""Simple, unoptimized Python reference implementations of formulas shared across tests."""

from __future__ import annotations

import math

Coordinate = tuple[float, float]


def distance_km(start: Coordinate, end: Coordinate, radius: float = 6371.0) -> float:
    """Return the great-circle distance, computed from the chord between the points."""
    chord = math.dist(_to_unit_vector(start), _to_unit_vector(end))
    return 2 * radius * math.asin(chord / 2)


def bearing_deg(start: Coordinate, end: Coordinate) -> float:
    """Return the initial compass bearing in degrees."""
    lon1, lat1, lon2, lat2 = map(math.radians, (*start, *end))
    east = math.sin(lon2 - lon1) * math.cos(lat2)
    north = math.cos(lat1) * math.sin(lat2)
    north -= math.sin(lat1) * math.cos(lat2) * math.cos(lon2 - lon1)
    return math.degrees(math.atan2(east, north)) % 360


def bearing_difference(first: float, second: float) -> float:
    """Return the smallest angle between two bearings."""
    return abs((first - second + 180) % 360 - 180)


def _to_unit_vector(point: Coordinate) -> tuple[float, float, float]:
    lon, lat = map(math.radians, point)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
