"""Catalog of input tables: their schemas and paths within a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.zones import ZoneMap, clean_zones
from kerbflow.sources.files import exists, read_table

MESSAGE_SCHEMA = (
    "msg_id BIGINT, shard BIGINT, received_at TIMESTAMP, msg_key STRING, payload STRING"
)

SCHEMAS = {
    "city_zones": (
        "zone_id BIGINT, zone_name STRING,"
        " lon_min DOUBLE, lon_max DOUBLE, lat_min DOUBLE, lat_max DOUBLE"
    ),
    "zone_residents": "zone_name STRING, population BIGINT",
    "weather_hours": "observed_at TIMESTAMP, temperature_2m DOUBLE, precipitation DOUBLE",
    "road_nodes": "node_id BIGINT, lon DOUBLE, lat DOUBLE",
    "road_edges": (
        "edge_id BIGINT, from_node BIGINT, to_node BIGINT, length_m DOUBLE, road_class STRING,"
        " shape ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>"
    ),
    "points_of_interest": (
        "poi_id BIGINT, poi_name STRING, category STRING, geometry_type STRING,"
        " lon DOUBLE, lat DOUBLE"
    ),
    "taxi_trips": (
        "trip_id STRING, call_type STRING, origin_call STRING, origin_stand STRING,"
        " taxi_id STRING, start_epoch BIGINT, day_type STRING, missing_data BOOLEAN,"
        " polyline STRING"
    ),
    "trip_estimates": (
        "trip_id STRING, submission STRING, travel_sec DOUBLE, dest_lat DOUBLE, dest_lon DOUBLE"
    ),
    "meter_trips": (
        "pickup_at TIMESTAMP, dropoff_at TIMESTAMP, passenger_count INT, trip_distance DOUBLE,"
        " pu_location_id BIGINT, do_location_id BIGINT, payment_type INT,"
        " fare_amount DOUBLE, tip_amount DOUBLE"
    ),
    "gps_messages": MESSAGE_SCHEMA,
    "position_messages": MESSAGE_SCHEMA,
    "request_messages": MESSAGE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table within a data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read an input table from CSV or Parquet files at the given path."""
    return read_table(spark, path, SCHEMAS[table])


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load an input table from a data directory."""
    return read_input(spark, table, table_path(data_dir, table))


def read_zones(spark: SparkSession, path: str) -> ZoneMap:
    """Read the valid zones from a CSV or Parquet table. Raises ``FileNotFoundError`` if missing."""
    return ZoneMap(clean_zones(read_input(spark, "city_zones", path)))


def load_zones(spark: SparkSession, data_dir: str) -> ZoneMap:
    """Load the valid zones from a data directory."""
    return read_zones(spark, table_path(data_dir, "city_zones"))


def register_inputs(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in a data directory as a temp view of the same name."""
    for table in SCHEMAS:
        if exists(spark, table_path(data_dir, table)):
            load(spark, data_dir, table).createOrReplaceTempView(table)
