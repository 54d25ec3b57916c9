"""Clean taximeter records and project them to city coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow import city
from kerbflow.functions.calendar import year_month
from kerbflow.functions.geo import KM_PER_MILE, is_below_line, destination_point, point
from kerbflow.functions.scalars import hash_uniform, is_finite, literal, is_between
from kerbflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.catalog import read_input

PROJECTED_RIDES_LAYOUT = TableLayout(
    "pickup_at TIMESTAMP, dropoff_at TIMESTAMP, passenger_count INT, pu_location_id BIGINT,"
    " do_location_id BIGINT, fare_amount DOUBLE, distance_km DOUBLE, duration_sec BIGINT,"
    " pickup_cell STRING, hour_of_day INT, day_of_week INT, pickup_lon DOUBLE, pickup_lat DOUBLE,"
    " dropoff_lon DOUBLE, dropoff_lat DOUBLE, on_land BOOLEAN"
)

# Conditions a valid ride must meet. A rejected record's outcome is the first rule it fails.
QUALITY_RULES = {
    "incomplete": (
        "duration_sec IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"
        f" AND {is_finite('trip_distance')} AND {is_finite('fare_amount')}"
    ),
    "distance": "trip_distance > 0.1D",
    "fare": "fare_amount > 2.5D",
    "duration": is_between("duration_sec", 60, 10_800),
    "speed": "try_divide(distance_km, duration_sec / 3600) <= 100",
}

_RIDE_KEYS = (
    "pickup_at",
    "dropoff_at",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "fare_amount",
)


def _with_distance_and_duration(records: DataFrame) -> DataFrame:
    return with_columns(
        records,
        distance_km=f"trip_distance * {literal(KM_PER_MILE)}",
        duration_sec="unix_seconds(dropoff_at) - unix_seconds(pickup_at)",
    )


def _cell(location_col: str) -> tuple[str, str]:
    x = f"pmod({location_col}, {city.GRID_CELLS_PER_SIDE})"
    return (
        x,
        f"pmod({location_col}, {city.GRID_CELLS_PER_SIDE**2}) div {city.GRID_CELLS_PER_SIDE}",
    )


def filter_valid_rides(records: DataFrame) -> DataFrame:
    """Keep records that pass every quality rule, and add the pickup cell, hour and weekday."""
    cell_x, cell_y = _cell("pu_location_id")
    return with_columns(
        _with_distance_and_duration(records).filter(
            " AND ".join(QUALITY_RULES.values())
        ),
        cell_x=cell_x,
        cell_y=cell_y,
        pickup_cell=f"concat({cell_x}, '_', {cell_y})",
        hour_of_day="hour(pickup_at)",
        day_of_week="dayofweek(pickup_at)",
    )


def count_quality_outcomes(records: DataFrame) -> DataFrame:
    """Count valid records and those rejected by each quality rule, per pickup month."""
    when_clauses = " ".join(
        f"WHEN NOT ({rule}) THEN '{name}'" for name, rule in QUALITY_RULES.items()
    )
    counts = aggregate_by(
        _with_distance_and_duration(records),
        "trunc(pickup_at, 'month') AS month",
        f"CASE {when_clauses} ELSE 'kept' END AS outcome",
        row_count="count(*)",
    )
    return counts.selectExpr(
        f"coalesce({year_month('month')}, 'unknown') AS pickup_month",
        "outcome",
        "row_count",
        "row_count / sum(row_count) OVER (PARTITION BY month) AS share",
    )


def projected_rides(records: DataFrame) -> DataFrame:
    """Generate pickup and dropoff coordinates for valid rides.

    The pickup lies within its grid cell, and the dropoff at the recorded distance in the direction
    of the dropoff cell. Pseudorandom values come from a hash of the record, so results are
    deterministic across reruns and task retries.
    """
    dropoff_x, dropoff_y = _cell("do_location_id")
    dx = f"({dropoff_x} - cell_x)"
    dy = f"({dropoff_y} - cell_y)"
    rand_x, rand_y, rand_bearing = (
        hash_uniform(salt, *_RIDE_KEYS) for salt in ("x", "y", "bearing")
    )
    pickup_lon, pickup_lat = city.CITY_GRID.point_in("cell_x", "cell_y", rand_x, rand_y)
    rides = with_columns_no_pushdown(
        filter_valid_rides(records),
        pickup_lon=pickup_lon,
        pickup_lat=pickup_lat,
        bearing=f"IF({dx} = 0 AND {dy} = 0, 2 * pi() * {rand_bearing}, atan2({dx}, {dy}))",
    )
    dropoff_lon, dropoff_lat = destination_point(
        point("pickup"), "bearing", "distance_km"
    )
    rides = with_columns_no_pushdown(
        rides, dropoff_lon=dropoff_lon, dropoff_lat=dropoff_lat
    )
    coast_conditions = [
        is_below_line(point(endpoint), city.COAST_SLOPE, city.COAST_INTERCEPT)
        for endpoint in ("pickup", "dropoff")
    ]
    on_land = " AND ".join(
        [*coast_conditions, is_between("dropoff_lon", *city.LAND_LONGITUDES)]
    )
    return with_columns(rides, on_land=on_land).select(*PROJECTED_RIDES_LAYOUT.columns)


def project_rides(
    spark: SparkSession, records_path: str, output_path: str
) -> DataFrame:
    """Write the on-land projected rides, log the row count and return all projected rides."""
    rides = projected_rides(read_input(spark, "meter_trips", records_path))
    ParquetTable(spark, output_path, PROJECTED_RIDES_LAYOUT).overwrite(
        rides.filter("on_land")
    )
    return rides
