"""Geospatial expressions for longitude/latitude coordinates in degrees."""

from __future__ import annotations

from dataclasses import dataclass

from kerbflow.functions.scalars import clamp, literal, is_between

EARTH_RADIUS_KM = 6371.0
MEAN_EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = 111.32
KM_PER_MILE = 1.60934

# A (longitude, latitude) pair of SQL expressions.
Point = tuple[str, str]


def point(prefix: str) -> Point:
    """Build a point from the columns ``<prefix>_lon`` and ``<prefix>_lat``."""
    return f"{prefix}_lon", f"{prefix}_lat"


def point_literal(lon: float, lat: float) -> Point:
    """Build a point from constant coordinates."""
    return literal(float(lon)), literal(float(lat))


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude bounding box with inclusive bounds."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float

    def contains(self, coords: Point) -> str:
        """Check whether the point is inside the box."""
        lon_in_range = is_between(coords[0], self.lon_min, self.lon_max)
        return (
            f"({lon_in_range} AND {is_between(coords[1], self.lat_min, self.lat_max)})"
        )

    def clamp(self, coords: Point) -> Point:
        """Clamp the point to the bounds of the box."""
        return clamp(coords[0], self.lon_min, self.lon_max), clamp(
            coords[1], self.lat_min, self.lat_max
        )

    def map_onto(self, target: BoundingBox, coords: Point) -> Point:
        """Linearly rescale the point from this box to ``target``."""
        return (
            _rescale(
                coords[0], self.lon_min, self.lon_max, target.lon_min, target.lon_max
            ),
            _rescale(
                coords[1], self.lat_min, self.lat_max, target.lat_min, target.lat_max
            ),
        )

    def landmarks(self) -> list[tuple[float, float]]:
        """Return the four corners and the centre."""
        lons = (self.lon_min, self.lon_max)
        lats = (self.lat_min, self.lat_max)
        return [
            *((lon, lat) for lon in lons for lat in lats),
            (sum(lons) / 2, sum(lats) / 2),
        ]


def _rescale(
    value: str, low: float, high: float, new_low: float, new_high: float
) -> str:
    fraction = f"(({value}) - {literal(low)}) / {literal(high - low)}"
    return f"({literal(new_low)} + {fraction} * {literal(new_high - new_low)})"


@dataclass(frozen=True)
class Grid:
    """A uniform grid indexed east and north. The origin is the south-west corner of cell (0, 0)."""

    lon_origin: float
    lat_origin: float
    cell_width: float
    cell_height: float

    def cell_of(self, coords: Point, tolerance: float = 1e-9) -> tuple[str, str]:
        """Return the (x, y) indices of the cell containing the point.

        Coordinates up to ``tolerance`` degrees below a grid line are snapped to it, so that
        floating-point error cannot move the point to the neighbouring cell.
        """

        def cell_index(value: str, origin: float, size: float) -> str:
            offset = f"({value}) - {literal(origin)} + {literal(tolerance)}"
            return f"floor(({offset}) / {literal(size)})"

        return (
            cell_index(coords[0], self.lon_origin, self.cell_width),
            cell_index(coords[1], self.lat_origin, self.cell_height),
        )

    def point_in(
        self, x: str, y: str, x_frac: str = "0.5D", y_frac: str = "0.5D"
    ) -> Point:
        """Return the point at a fractional offset within a cell, defaulting to its centre."""
        return (
            f"({literal(self.lon_origin)} + ({x} + {x_frac}) * {literal(self.cell_width)})",
            f"({literal(self.lat_origin)} + ({y} + {y_frac}) * {literal(self.cell_height)})",
        )


def haversine_km(start: Point, end: Point, radius_km: float = EARTH_RADIUS_KM) -> str:
    """Compute the great-circle distance in km, or null if any coordinate is null."""
    (lon1, lat1), (lon2, lat2) = start, end
    haversine = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1}))"
        f" * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    distance_km = f"{literal(2.0 * radius_km)} * asin(sqrt(least({haversine}, 1D)))"
    return f"IF(({lon1} + {lat1} + {lon2} + {lat2}) IS NULL, NULL, {distance_km})"


def plane_degrees(start: Point, end: Point) -> str:
    """Compute the Euclidean distance in degrees, treating the coordinates as planar."""
    return (
        f"sqrt(pow(({end[0]}) - ({start[0]}), 2) + pow(({end[1]}) - ({start[1]}), 2))"
    )


def bearing_deg(start: Point, end: Point) -> str:
    """Compute the initial bearing, clockwise from north, in [0, 360); 0 for identical points."""
    lat1 = f"radians({start[1]})"
    lat2 = f"radians({end[1]})"
    delta_lon = f"radians(({end[0]}) - ({start[0]}))"
    east = f"sin({delta_lon}) * cos({lat2})"
    north = f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    return f"((degrees(atan2({east}, {north})) + 360) % 360)"


def angle_between(first_deg: str, second_deg: str) -> str:
    """Compute the smallest angle between two bearings, in [0, 180]."""
    difference = f"abs(({first_deg}) - ({second_deg}))"
    return f"least({difference}, 360 - {difference})"


def is_heading_towards(
    start: Point, end: Point, target: Point, tolerance_deg: float = 60.0
) -> str:
    """Check whether the bearings from ``start`` to ``end`` and ``target`` are within tolerance."""
    deviation = angle_between(bearing_deg(start, end), bearing_deg(start, target))
    return f"({deviation} < {literal(tolerance_deg)})"


def destination_point(
    start: Point, bearing_rad: str, distance_km: str, radius_km: float = EARTH_RADIUS_KM
) -> Point:
    """Compute the destination from a start point, initial bearing and great-circle distance."""
    lat = f"radians({start[1]})"
    arc = f"({distance_km}) / {literal(radius_km)}"
    sin_end_lat = (
        f"(sin({lat}) * cos({arc}) + cos({lat}) * sin({arc}) * cos({bearing_rad}))"
    )
    y = f"sin({bearing_rad}) * sin({arc}) * cos({lat})"
    x = f"cos({arc}) - sin({lat}) * {sin_end_lat}"
    return f"({start[0]} + degrees(atan2({y}, {x})))", f"degrees(asin({sin_end_lat}))"


def is_below_line(coords: Point, slope: float, intercept: float) -> str:
    """Check whether the point is strictly south of the line ``lat = slope * lon + intercept``."""
    return f"(({coords[1]}) < {literal(slope)} * ({coords[0]}) + {literal(intercept)})"


def box_area_km2(
    lon_span: str, lat_span: str, centre_lat: str, min_area_km2: float = 0.01
) -> str:
    """Approximate the area of a small box, with a lower bound to keep densities finite."""
    scale = literal(KM_PER_DEGREE)
    width = f"({lon_span}) * {scale} * cos(radians({centre_lat}))"
    return f"greatest({width} * ({lat_span}) * {scale}, {literal(min_area_km2)})"
