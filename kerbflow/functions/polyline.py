"""Expressions for JSON polyline strings (``[[lon, lat], ...]``) and their parsed arrays.

Most jobs need only the endpoints and the point count. These are extracted directly from the string
to avoid parsing thousands of intermediate coordinates.
"""

from __future__ import annotations

from kerbflow.functions.geo import Point
from kerbflow.functions.json_values import JSON_NUMBER

_OPTIONAL_WHITESPACE = r"[ \t\n\r]*+"
_PAIR = rf"{_OPTIONAL_WHITESPACE}\[{_OPTIONAL_WHITESPACE}{JSON_NUMBER}{_OPTIONAL_WHITESPACE},{_OPTIONAL_WHITESPACE}{JSON_NUMBER}{_OPTIONAL_WHITESPACE}\]{_OPTIONAL_WHITESPACE}"
_POLYLINE = rf"{_OPTIONAL_WHITESPACE}\[{_PAIR}(?:,{_PAIR})*+\]{_OPTIONAL_WHITESPACE}"

# Fast path: try the common format (plain decimals, no whitespace) first.
_PLAIN_PAIR = r"\[-?[1-9]\d*+\.\d++,-?[1-9]\d*+\.\d++\]"
_PLAIN_POLYLINE = rf"\[{_PLAIN_PAIR}(?:,{_PLAIN_PAIR})*+\]"


def is_polyline(text: str) -> str:
    """Check whether the entire string is a non-empty JSON array of number pairs."""
    return rf"coalesce({text} RLIKE r'\A(?:{_PLAIN_POLYLINE}|{_POLYLINE})\z', false)"


def point_count(text: str) -> str:
    """Count the points in a valid polyline string."""
    return f"(octet_length({text}) - octet_length(replace({text}, '[', '')) - 1)"


def first_point(text: str) -> Point:
    """Extract the first point of a valid polyline string."""
    return _parse_point(f"substring_index({text}, ',', 2)")


def last_point(text: str) -> Point:
    """Extract the last point of a valid polyline string."""
    return _parse_point(f"substring_index({text}, ',', -2)")


def _parse_point(pair: str) -> Point:
    def extract_coordinate(position: int) -> str:
        return rf"try_cast(btrim(substring_index({pair}, ',', {position}), '[] \t\n\r') AS DOUBLE)"

    return extract_coordinate(1), extract_coordinate(-1)


def parse_coordinates(text: str) -> str:
    """Parse a valid polyline string into a flat array: ``[lon, lat, lon, lat, ...]``."""
    return f"CAST(split(replace(replace({text}, '['), ']'), ',') AS ARRAY<DOUBLE>)"


def point_at(coordinates: str, index: str) -> Point:
    """Return the point at a zero-based index in an array from :func:`parse_coordinates`."""
    return f"{coordinates}[2 * ({index})]", f"{coordinates}[2 * ({index}) + 1]"


def format_coordinate_pairs(points: str, decimals: int = 6) -> str:
    """Format a ``struct<lon, lat>`` array as comma-separated JSON pairs, without outer brackets."""
    pair = f"concat('[', round(spot.lon, {decimals}), ',', round(spot.lat, {decimals}), ']')"
    return f"array_join(transform({points}, spot -> {pair}), ',')"
