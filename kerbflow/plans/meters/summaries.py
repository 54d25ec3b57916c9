"""Demand and fare aggregates for valid taximeter rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow import city
from kerbflow.functions.scalars import literal, is_between
from kerbflow.operators.frames import with_columns, aggregate_by
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.meters.rides import filter_valid_rides
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.catalog import read_input, read_zones

URBAN_RIDE_KM = (0.5, 20.0)
FARE_PERCENTILES = (5, 50, 95, 99)

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

CELL_DEMAND_LAYOUT = TableLayout(
    "pickup_cell STRING, day_of_week INT, hour_of_day INT, zone_id BIGINT, trip_count BIGINT,"
    " avg_distance_km DOUBLE, avg_fare DOUBLE"
)


def aggregate_demand_by_cell(rides: DataFrame, zones: ZoneMap) -> DataFrame:
    """Aggregate urban rides by pickup cell, weekday and hour.

    Each cell is assigned the zone containing its centre, or 0 if no zone matches.
    """
    demand = aggregate_by(
        rides.filter(is_between("distance_km", *URBAN_RIDE_KM)),
        "cell_x",
        "cell_y",
        "day_of_week",
        "hour_of_day",
        trip_count="count(*)",
        avg_distance_km="avg(distance_km)",
        avg_fare="avg(fare_amount)",
    )
    lon, lat = (
        f"round({coord}, 6)" for coord in city.CITY_GRID.point_in("cell_x", "cell_y")
    )
    zoned_demand = zones.assign(demand, (lon, lat), "zone_id", on_miss=0)
    return with_columns(zoned_demand, pickup_cell="concat(cell_x, '_', cell_y)").select(
        *CELL_DEMAND_LAYOUT.columns
    )


def estimate_fare_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate fare percentiles per pickup location using mergeable quantile sketches."""
    fractions = ", ".join(literal(percent / 100) for percent in FARE_PERCENTILES)
    quantiles = aggregate_by(
        rides,
        "pu_location_id",
        trips="count(*)",
        fares=f"approx_percentile(fare_amount, array({fractions}), {SKETCH_ACCURACY})",
    )
    pairs = f"arrays_zip(array{FARE_PERCENTILES}, fares)"
    exploded = quantiles.selectExpr("*", f"inline({pairs}) AS (percent, fare)")
    return exploded.select("pu_location_id", "percent", "trips", "fare")


def publish_cell_demand(
    spark: SparkSession, records_path: str, zones_path: str, output_path: str
) -> DataFrame:
    """Compute demand per grid cell from raw taximeter records, then write and return the table."""
    rides = filter_valid_rides(read_input(spark, "meter_trips", records_path))
    table = ParquetTable(spark, output_path, CELL_DEMAND_LAYOUT)
    table.overwrite(aggregate_demand_by_cell(rides, read_zones(spark, zones_path)))
    return table.read()
