"""Point-level trip transformations: path lengths, zones, speeds, resampling and heat maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow import city
from kerbflow.errors import DataQualityError
from kerbflow.functions import polyline
from kerbflow.functions.calendar import add_seconds
from kerbflow.functions.geo import (
    MEAN_EARTH_RADIUS_KM,
    BoundingBox,
    Grid,
    Point,
    haversine_km,
    point,
)
from kerbflow.functions.scalars import clamp, literal, positive_or_null, ratio
from kerbflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    local_table,
    column_or_null,
    aggregate_by,
)
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.trips.curation import (
    NO_ZONE,
    project_to_city,
    filter_valid_polylines,
)
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.catalog import read_input, read_zones

PINGS_PER_HOUR = 3600 // city.PING_INTERVAL_SECONDS
PING_COUNT_LIMITS = (2, 400)
ROUND_TRIP_DEGREES = 0.001

TRIP_POINTS_LAYOUT = TableLayout(
    "trip_id STRING, taxi_id STRING, start_epoch BIGINT, call_type STRING, point_index INT,"
    " lon DOUBLE, lat DOUBLE, zone_id BIGINT, zone_name STRING"
)

_CURRENT_POINT = ("lon", "lat")
_PREVIOUS_POINT = point("before")

# Spark copies the whole aggregate() accumulator at every step, so long arrays are summed in chunks.
_PREFIX_SUM_CHUNK_SIZE = 256


def is_round_trip() -> str:
    """Return a SQL predicate for whether a trip's ``first`` and ``last`` points nearly coincide."""
    tolerance = literal(ROUND_TRIP_DEGREES)
    return f"(abs(last_lon - first_lon) < {tolerance} AND abs(last_lat - first_lat) < {tolerance})"


def _explode_recorded_legs(trips: DataFrame) -> DataFrame:
    """Explode to one row per point with its previous point; the first is paired with itself."""
    parsed = trips.selectExpr(
        "* EXCEPT (polyline)",
        f"{polyline.parse_coordinates('polyline')} AS _path",
        "int(size(_path) div 2) AS gps_point_count",
    )
    points = with_columns(
        parsed, point_index="explode(sequence(0, int(size(_path) div 2) - 1))"
    )
    current = polyline.point_at("_path", "point_index")
    previous = polyline.point_at("_path", "greatest(point_index - 1, 0)")
    return with_columns(points, **_leg(current, previous)).drop("_path")


def _leg(current: Point, previous: Point) -> dict[str, str]:
    return dict(
        zip((*_CURRENT_POINT, *_PREVIOUS_POINT), (*current, *previous), strict=True)
    )


def _build_city_legs(trips: DataFrame) -> DataFrame:
    legs = with_columns(
        _explode_recorded_legs(trips),
        **_leg(project_to_city(_CURRENT_POINT), project_to_city(_PREVIOUS_POINT)),
    )
    return with_columns(legs, leg_km=haversine_km(_PREVIOUS_POINT, _CURRENT_POINT))


def compute_path_lengths(trips: DataFrame) -> DataFrame:
    """Compute each deduplicated trip's recorded path length, or null if the length is zero."""
    endpoint_exprs = {
        f"{endpoint}_{axis}": f"{agg_func}({axis}, point_index)"
        for endpoint, agg_func in (("first", "min_by"), ("last", "max_by"))
        for axis in _CURRENT_POINT
    }
    per_trip = aggregate_by(
        _explode_recorded_legs(trips),
        "trip_id",
        gps_point_count="int(count(*))",
        length_km=f"nullif(sum({haversine_km(_PREVIOUS_POINT, _CURRENT_POINT, MEAN_EARTH_RADIUS_KM)}), 0)",
        **endpoint_exprs,
    )
    return with_columns(per_trip, is_round_trip=is_round_trip()).drop(*endpoint_exprs)


def build_zoned_pings(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each deduplicated trip's points in city coordinates, with time, zone and speed."""
    return zones.assign(
        _build_city_legs(trips), _CURRENT_POINT, "zone_id", on_miss=NO_ZONE
    ).selectExpr(
        "trip_id",
        "point_index",
        f"{add_seconds('event_time', f'{city.PING_INTERVAL_SECONDS} * point_index')} AS ping_time",
        "lon",
        "lat",
        "zone_id",
        f"{PINGS_PER_HOUR} * leg_km AS speed_kmh",
    )


def build_heat_map(trips: DataFrame, grid: Grid = city.CITY_GRID) -> DataFrame:
    """Count points, distinct trips and origins per non-empty grid cell for deduplicated trips."""
    x, y = grid.cell_of(_CURRENT_POINT)
    per_trip_cell = aggregate_by(
        _build_city_legs(trips),
        "trip_id",
        f"int({x}) AS grid_x",
        f"int({y}) AS grid_y",
        points="count(*)",
        origins="count_if(point_index = 0)",
    )
    return aggregate_by(
        per_trip_cell,
        "grid_x",
        "grid_y",
        points="sum(points)",
        trips="count(*)",
        origins="sum(origins)",
    )


def resample_pings(trips: DataFrame) -> DataFrame:
    """Resample deduplicated trips into evenly spaced, timestamped pings in city coordinates.

    Trips need an event time and at least two points. The ping count is derived from
    ``duration_sec`` if available, otherwise from ``distance_km`` or the path length at cruising
    speed. Each trip is processed within its own row, so a task never sorts points or pings and
    holds them for only one trip at a time.
    """
    legs = _assign_pings_to_legs(
        _with_cumulative_distances(trips.filter("event_time IS NOT NULL"))
    )
    pings = with_columns(
        legs, ping_index="explode(sequence(_from_ping, _until_ping - 1))"
    )
    pings = _interpolate_ping(pings, "ping_index", "_leg", _CURRENT_POINT)
    previous_ping_leg = (
        "IF(ping_index = _from_ping AND ping_index > 0, _earlier_leg, _leg)"
    )
    return _interpolate_ping(
        pings, "greatest(ping_index - 1, 0)", previous_ping_leg, _PREVIOUS_POINT
    ).selectExpr(
        "trip_id",
        "ping_index",
        "taxi_id",
        f"{add_seconds('event_time', f'{city.PING_INTERVAL_SECONDS} * ping_index')} AS ping_time",
        *_CURRENT_POINT,
        f"{PINGS_PER_HOUR} * {haversine_km(_PREVIOUS_POINT, _CURRENT_POINT)} AS speed_kmh",
    )


def _with_cumulative_distances(trips: DataFrame) -> DataFrame:
    """Keep trips with two or more points and add city points, cumulative km and ``last_ping``.

    Spark interprets lambdas, so these take their inputs as arguments to avoid row lookups.
    """
    coordinates = polyline.parse_coordinates("polyline")
    paths = with_columns_no_pushdown(trips, _path=coordinates).filter(
        "size(_path) >= 4"
    )
    lons, lats = (f"filter(_path, (number, n) -> n % 2 = {axis})" for axis in (0, 1))
    city_point_expr = "struct({} AS lon, {} AS lat)".format(
        *project_to_city(_CURRENT_POINT)
    )
    paths = with_columns(
        paths, _points=f"zip_with({lons}, {lats}, (lon, lat) -> {city_point_expr})"
    )
    starts, ends = (
        f"slice(_points, {start_index}, size(_points) - 1)" for start_index in (1, 2)
    )
    leg_km = haversine_km(("a.lon", "a.lat"), ("b.lon", "b.lat"))
    paths = with_columns(
        paths, _leg_km=f"zip_with({starts}, {ends}, (a, b) -> {leg_km})"
    )
    paths = with_columns(paths, _km_before=_prefix_sums_expr("_leg_km"))
    paths = with_columns(paths, path_km="element_at(_km_before, -1)")
    return with_columns_no_pushdown(paths, last_ping=f"{_ping_count_expr(trips)} - 1")


def _prefix_sums_expr(array_expr: str) -> str:
    """Return SQL for the prefix sums of a non-empty array, with a leading 0."""
    append_sum = "(sums, number) -> array_append(sums, element_at(sums, -1) + number)"
    chunk_sums = f"aggregate(slice({array_expr}, n, {_PREFIX_SUM_CHUNK_SIZE}), slice(done, -1, 1), {append_sum})"
    append_chunk = (
        f"(done, n) -> concat(done, slice({chunk_sums}, 2, {_PREFIX_SUM_CHUNK_SIZE}))"
    )
    return f"aggregate(sequence(1, size({array_expr}), {_PREFIX_SUM_CHUNK_SIZE}), array(0D), {append_chunk})"


def _assign_pings_to_legs(trips: DataFrame) -> DataFrame:
    """Return one row per leg with pings, with its ping index range and the previous such leg."""
    pings_before_expr = f"int(ceil({ratio('km', 'path_km', 0)} * last_ping))"
    trips = with_columns(
        trips, _pings_before=f"transform(_km_before, km -> {pings_before_expr})"
    )
    legs = with_columns(
        with_columns(trips, _leg="explode(sequence(0, size(_leg_km) - 1))"),
        _from_ping="_pings_before[_leg]",
        _until_ping="IF(_leg = size(_leg_km) - 1, last_ping + 1, _pings_before[_leg + 1])",
    ).filter("_from_ping < _until_ping")
    return with_columns(
        legs, _earlier_leg="int(array_position(_pings_before, _from_ping)) - 2"
    )


def _city_point(index: str) -> Point:
    return f"_points[{index}].lon", f"_points[{index}].lat"


def _interpolate_ping(
    pings: DataFrame, ping_index: str, leg_index: str, output_columns: Point
) -> DataFrame:
    """Interpolate a ping's coordinates along its leg; the last ping uses the path's final point."""
    pings = with_columns(pings, _index=ping_index, _on=leg_index)
    fraction_expr = ratio(
        "_index * path_km / last_ping - _km_before[_on]", "_leg_km[_on]", 0
    )
    pings = with_columns(pings, _fraction=clamp(fraction_expr, 0.0, 1.0))
    axes = zip(output_columns, _city_point("_on"), _city_point("_on + 1"), strict=True)
    coordinate_exprs = {
        name: f"IF(_index = last_ping, {end}, {start} + _fraction * ({end} - {start}))"
        for name, start, end in axes
    }
    return with_columns(pings, **coordinate_exprs)


def _ping_count_expr(trips: DataFrame) -> str:
    seconds = positive_or_null(column_or_null(trips, "duration_sec", "DOUBLE"))
    km = f"coalesce({positive_or_null(column_or_null(trips, 'distance_km', 'DOUBLE'))}, path_km)"
    intervals_from_distance = (
        f"{km} / {literal(city.CRUISING_SPEED_KMH)} * {PINGS_PER_HOUR}"
    )
    intervals = (
        f"coalesce({seconds} / {city.PING_INTERVAL_SECONDS}, {intervals_from_distance})"
    )
    return f"int({clamp(f'rint({intervals}) + 1', *PING_COUNT_LIMITS)})"


def points_in_all_zones(raw: DataFrame, zones: ZoneMap) -> DataFrame:
    """Project valid polylines to the service area and return a row per point and containing zone.

    A point outside all zones appears once, with zone ID -1.
    """
    lon, lat = city.SOURCE_BBOX.map_onto(city.SERVICE_AREA, _CURRENT_POINT)
    points = with_columns(
        _explode_recorded_legs(filter_valid_polylines(raw)), lon=lon, lat=lat
    )
    zoned = zones.containing(points, _CURRENT_POINT, "zone_ids")
    exploded = with_columns(
        zoned, zone_id="explode(IF(size(zone_ids) = 0, array(-1L), zone_ids))"
    )
    return zones.attach(exploded, "zone_id", zone_name="zone_name").select(
        *TRIP_POINTS_LAYOUT.columns
    )


def check_mapping(
    spark: SparkSession,
    source: BoundingBox,
    target: BoundingBox,
    tolerance: float = 1e-9,
) -> None:
    """Raise unless the corners and centre of ``source`` map onto those of ``target``."""
    pairs = zip(source.landmarks(), target.landmarks(), strict=True)
    schema = "lon DOUBLE, lat DOUBLE, wanted_lon DOUBLE, wanted_lat DOUBLE"
    control_points = local_table(
        spark, [(*original, *expected) for original, expected in pairs], schema
    )
    lon, lat = source.map_onto(target, _CURRENT_POINT)
    error_expr = f"greatest(abs({lon} - wanted_lon), abs({lat} - wanted_lat))"
    if mismatches := control_points.filter(
        f"{error_expr} > {literal(tolerance)}"
    ).collect():
        raise DataQualityError(f"the frame mapping misplaces {mismatches}")


def export_trip_points(
    spark: SparkSession, trips_path: str, zones_path: str, output_path: str
) -> DataFrame:
    """Write every point of CSV or Parquet trips with all its zones, and return the table."""
    check_mapping(spark, city.SOURCE_BBOX, city.SERVICE_AREA)
    raw = read_input(spark, "taxi_trips", trips_path)
    table = ParquetTable(spark, output_path, TRIP_POINTS_LAYOUT)
    table.overwrite(points_in_all_zones(raw, read_zones(spark, zones_path)))
    return table.read()
