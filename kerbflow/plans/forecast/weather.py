"""Hourly weather features for the demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.frames import with_columns
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.catalog import read_input

COLD, MILD, HOT = 0, 1, 2
MILD_CELSIUS = (15, 28)

WEATHER_LAYOUT = TableLayout(
    "observed_at TIMESTAMP, temperature_2m DOUBLE, precipitation DOUBLE,"
    " is_raining BOOLEAN, temperature_bucket INT"
)


def classify_weather(readings: DataFrame) -> DataFrame:
    """Add ``is_raining`` and ``temperature_bucket``. Missing values default to dry and mild."""
    celsius = "nanvl(temperature_2m, NULL)"
    return with_columns(
        readings,
        is_raining="nanvl(precipitation, NULL) > 0 IS TRUE",
        temperature_bucket=(
            f"CASE WHEN {celsius} < {MILD_CELSIUS[0]} THEN {COLD}"
            f" WHEN {celsius} > {MILD_CELSIUS[1]} THEN {HOT} ELSE {MILD} END"
        ),
    )


def get_or_create_weather_table(
    spark: SparkSession, readings_path: str, weather_path: str
) -> DataFrame:
    """Read the weather table, first building it from the readings if it does not exist."""
    table = ParquetTable(spark, weather_path, WEATHER_LAYOUT)
    if not table.is_written():
        table.overwrite(
            classify_weather(read_input(spark, "weather_hours", readings_path))
        )
    return table.read()
