"""Feature table for the demand model: one row per zone and half-hour slot, including empty slots.

Trips are aggregated to counts first. After that, row counts depend on the zones and the period
rather than on trip volume, so windows partitioned by zone are not skewed by busy zones.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbflow import city
from kerbflow.functions.calendar import calendar_features, time_slot_index, year_month
from kerbflow.functions.scalars import is_between
from kerbflow.operators.frames import (
    broadcast_if_small,
    with_columns,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.forecast.weather import MILD, get_or_create_weather_table
from kerbflow.plans.trips.curation import filter_demand_trips, read_curated
from kerbflow.session import parallelism
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.catalog import read_zones

SLOTS_PER_DAY = 86_400 // city.SLOT_SECONDS
SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY
ROW_COUNT_TOLERANCE = 0.10

FEATURES_LAYOUT = TableLayout(
    "zone_id BIGINT, slot_start TIMESTAMP, zone_population_density BIGINT,"
    " zone_type_residential INT, zone_type_commercial INT, zone_type_transit_hub INT,"
    " hour_of_day INT, day_of_week INT, is_weekend BOOLEAN, is_friday BOOLEAN,"
    " is_raining BOOLEAN, temperature_bucket INT, demand_lag_1d BIGINT, demand_lag_7d BIGINT,"
    " rolling_7d_mean DOUBLE, trip_count BIGINT, year INT, month INT",
    partition_by=("year", "month"),
    bounded=True,
)

_CENTRE, _RING = city.ZONE_RING_LIMITS
_ZONE_FEATURES = {
    "zone_population_density": "zone_id * 1000 + 5000",
    "zone_type_residential": f"int(zone_id > {_CENTRE} AND zone_id <= {_RING})",
    "zone_type_commercial": f"int(zone_id <= {_CENTRE})",
    "zone_type_transit_hub": f"int(zone_id > {_RING})",
}
_ZONE_WINDOW = "PARTITION BY zone_id ORDER BY slot"
_LAGS = {
    "demand_lag_1d": f"lag(trip_count, {SLOTS_PER_DAY}, 0) OVER ({_ZONE_WINDOW})",
    "demand_lag_7d": f"lag(trip_count, {SLOTS_PER_WEEK}, 0) OVER ({_ZONE_WINDOW})",
}


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole UTC days."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before {self.first_day}"
            )

    @property
    def slots(self) -> range:
        """The period's slot indices, counted from the Unix epoch."""
        first, last = (
            (day - date(1970, 1, 1)).days for day in (self.first_day, self.last_day)
        )
        return range(first * SLOTS_PER_DAY, (last + 1) * SLOTS_PER_DAY)

    def holds(self, time_col: str) -> str:
        """Return a SQL predicate that tests whether ``time_col`` falls within the period."""
        return f"({time_col} >= DATE '{self.first_day}' AND {time_col} < DATE '{self.last_day}' + 1)"


HISTORY_PERIOD = Period(date(2013, 7, 1), date(2014, 6, 30))


def _build_dense_series(counts: DataFrame, zones: ZoneMap, slots: range) -> DataFrame:
    """Zero-fill ``trip_count`` for every zone and slot, and add lag, calendar and zone features."""
    grid = zones.frame.selectExpr(
        "zone_id",
        f"explode(sequence({slots[0]}L, {slots[-1]}L)) AS slot",
        "0L AS trip_count",
    )
    counts = zones.known_only(counts).filter(is_between("slot", slots[0], slots[-1]))
    by_zone = union_by_name([counts, grid]).repartition(
        parallelism(counts.sparkSession), "zone_id"
    )
    series = aggregate_by(by_zone, "zone_id", "slot", trip_count="sum(trip_count)")
    series = with_columns(
        series, **_LAGS, slot_start=f"timestamp_seconds(slot * {city.SLOT_SECONDS})"
    )
    return with_columns(series, **_ZONE_FEATURES, **calendar_features("slot_start"))


def _with_weather(df: DataFrame, weather: DataFrame, period: Period) -> DataFrame:
    """Left-join each slot to the reading at the exact start of its hour (at most one match)."""
    on_the_hour = "observed_at = date_trunc('hour', observed_at)"
    readings = weather.filter(f"{period.holds('observed_at')} AND {on_the_hour}")
    readings = broadcast_if_small(
        readings, len(period.slots) * city.SLOT_SECONDS // 3600
    )
    with_join_key = with_columns(df, observed_at="date_trunc('hour', slot_start)")
    return with_join_key.join(readings, "observed_at", "left")


def compute_features(
    curated: DataFrame,
    zones: ZoneMap,
    weather: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compute the feature table for a period. Lags that precede the period default to 0."""
    slot = f"{time_slot_index('event_time', city.SLOT_SECONDS)} AS slot"
    trips = filter_demand_trips(curated).filter(period.holds("event_time"))
    counts = aggregate_by(trips, "zone_id", slot, trip_count="count(*)")
    # Subtracting cumulative sums is O(1) per row; a sliding frame would rescan a week of rows.
    series = with_columns(
        _build_dense_series(counts, zones, period.slots),
        earlier=f"sum(trip_count) OVER ({_ZONE_WINDOW} ROWS UNBOUNDED PRECEDING) - trip_count",
    )
    rolling_sum = f"earlier - lag(earlier, {SLOTS_PER_WEEK}, 0) OVER ({_ZONE_WINDOW})"
    window_size = f"greatest(least(slot - {period.slots[0]}, {SLOTS_PER_WEEK}), 1)"
    series = with_columns(series, rolling_7d_mean=f"({rolling_sum}) / {window_size}")
    return with_columns(
        _with_weather(series, weather, period),
        is_raining="coalesce(is_raining, false)",
        temperature_bucket=f"coalesce(temperature_bucket, {MILD})",
        year="year(slot_start)",
        month="month(slot_start)",
    ).select(*FEATURES_LAYOUT.columns)


def build_inputs_for_day(features: DataFrame, zones: ZoneMap, day: date) -> DataFrame:
    """Build model inputs for each slot of a day from the prior week, assuming dry, mild weather."""
    slots = Period(day, day).slots
    counts = features.filter(
        f"slot_start < DATE '{day}' AND slot_start >= DATE '{day}' - 7"
    )
    counts = counts.selectExpr(
        "zone_id",
        f"{time_slot_index('slot_start', city.SLOT_SECONDS)} AS slot",
        "trip_count",
    )
    return with_columns(
        _build_dense_series(
            counts, zones, range(slots.start - SLOTS_PER_WEEK, slots.stop)
        ),
        rolling_7d_mean=f"sum(trip_count) OVER (PARTITION BY zone_id) / {SLOTS_PER_WEEK}",
        is_raining="false",
        temperature_bucket=str(MILD),
    ).filter(f"slot >= {slots.start}")


def build_inputs_for_slots(features: DataFrame, slots: DataFrame) -> DataFrame:
    """Like :func:`build_inputs_for_day`, for distinct (``zone_id``, ``slot``) pairs on any days."""
    history = features.selectExpr(
        "zone_id",
        f"{time_slot_index('slot_start', city.SLOT_SECONDS)} AS past_slot",
        "trip_count",
        "sum(trip_count) OVER (PARTITION BY zone_id, to_date(slot_start)) AS day_total",
    )
    day_offsets = with_columns(slots, back="explode(sequence(1, 7))")
    lookback_slots = with_columns(
        day_offsets, past_slot=f"slot - back * {SLOTS_PER_DAY}"
    )
    lagged = aggregate_by(
        lookback_slots.join(history, ["zone_id", "past_slot"], "left"),
        "zone_id",
        "slot",
        f"timestamp_seconds(slot * {city.SLOT_SECONDS}) AS slot_start",
        demand_lag_1d="coalesce(sum(IF(back = 1, trip_count, 0)), 0)",
        demand_lag_7d="coalesce(sum(IF(back = 7, trip_count, 0)), 0)",
        rolling_7d_mean=f"coalesce(sum(day_total), 0) / {SLOTS_PER_WEEK}",
    )
    weather = {"is_raining": "false", "temperature_bucket": str(MILD)}
    return with_columns(
        lagged, **_ZONE_FEATURES, **calendar_features("slot_start"), **weather
    )


def check_monthly_completeness(
    features: DataFrame,
    zones: ZoneMap,
    weather: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Check that each month of the period has a feature row count within tolerance and no nulls."""
    first_day = f"DATE '{period.first_day}'"
    last_day = f"DATE '{period.last_day}'"
    expected_counts = features.sparkSession.sql(
        f"SELECT explode(sequence({first_day}, {last_day})) AS day,"
        f" {zones.count * SLOTS_PER_DAY}L AS expected"
    )
    readings = weather.selectExpr("observed_at", "true AS observed")
    flagged = _with_weather(features, readings, period).selectExpr(
        "to_date(slot_start) AS day",
        "trip_count",
        "observed IS NULL AS unobserved",
        f"{' OR '.join(f'{column} IS NULL' for column in features.columns)} AS has_null",
    )
    monthly_stats = aggregate_by(
        union_by_name([flagged.filter(period.holds("day")), expected_counts]),
        "trunc(day, 'month') AS year_month",
        row_count="count(has_null)",
        expected_rows="sum(expected)",
        null_rows="count_if(has_null)",
        empty_rows="count_if(trip_count = 0)",
        trips="coalesce(sum(trip_count), 0)",
        rows_without_weather="count_if(unobserved)",
    )
    within_tolerance = (
        f"abs(row_count - expected_rows) <= {ROW_COUNT_TOLERANCE} * expected_rows"
    )
    return with_columns(
        monthly_stats,
        year_month=year_month("year_month"),
        passed=f"null_rows = 0 AND {within_tolerance}",
    )


def read_features(
    spark: SparkSession, path: str, partition_filter: str = "true"
) -> DataFrame:
    """Read a feature table, optionally pruning partitions by ``year`` and ``month``."""
    features = ParquetTable(spark, path, FEATURES_LAYOUT).read()
    return features.filter(partition_filter).drop(*FEATURES_LAYOUT.partition_by)


def build_features(
    spark: SparkSession,
    curated_path: str,
    zones_path: str,
    readings_path: str,
    weather_path: str,
    output_path: str,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Write the feature table from the curated trips, log its size, and read it back.

    Raises if the trips cannot be read. The weather table is built from the readings if missing.
    """
    curated = read_curated(spark, curated_path)
    weather = get_or_create_weather_table(spark, readings_path, weather_path)
    features = compute_features(curated, read_zones(spark, zones_path), weather, period)
    ParquetTable(spark, output_path, FEATURES_LAYOUT).overwrite(features)
    return read_features(spark, output_path)
