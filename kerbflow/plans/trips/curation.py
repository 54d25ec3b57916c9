"""Clean, deduplicate and enrich raw trips to build the curated trip table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbflow import city
from kerbflow.errors import DataQualityError
from kerbflow.functions import polyline
from kerbflow.functions.calendar import from_epoch_seconds, year_month
from kerbflow.functions.geo import Point, point
from kerbflow.functions.scalars import bucket, literal, ratio
from kerbflow.operators.frames import (
    broadcast_if_small,
    with_columns,
    with_columns_no_pushdown,
    local_table,
    aggregate_by,
)
from kerbflow.operators.ordering import first_per_key
from kerbflow.operators.zones import ZoneMap
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.catalog import load, load_zones, read_input, read_zones
from kerbflow.sources.files import needs_spreading, repartition_small_scan
from kerbflow.workspace import checkpoint, checkpoint_with_metrics, make_unique_path

log = logging.getLogger(__name__)

ENDPOINTS = ("origin", "dest")
NO_ZONE = 0
NO_ZONE_NAME = "Out-of-bounds"

# Deduplication keeps the first row per trip ID, in ascending order of these columns.
DEDUP_ORDER_COLUMNS = (
    "call_type",
    "origin_call",
    "origin_stand",
    "taxi_id",
    "start_epoch",
    "day_type",
    "missing_data",
    "polyline",
)
DEDUP_ORDER = ", ".join(f"{column} NULLS LAST" for column in DEDUP_ORDER_COLUMNS)

# Number of leading characters to compare before falling back to the full polyline.
_POLYLINE_PREFIX_LENGTH = 48

CURATED_TRIPS_LAYOUT = TableLayout(
    "trip_id STRING, call_type STRING, origin_call STRING, origin_stand STRING, taxi_id STRING,"
    " start_epoch BIGINT, day_type STRING, event_time TIMESTAMP, year_month STRING,"
    " gps_point_count INT, origin_lon DOUBLE, origin_lat DOUBLE, dest_lon DOUBLE, dest_lat DOUBLE,"
    " origin_zone BIGINT, origin_zone_name STRING, dest_zone BIGINT, dest_zone_name STRING,"
    " zone_type STRING",
    partition_by=("year_month",),
)

_QUALITY_METRICS = {
    "trips": "count(*)",
    **{
        f"{endpoint}_out_of_bounds": f"count_if({endpoint}_zone = {NO_ZONE})"
        for endpoint in ENDPOINTS
    },
    **{
        f"{endpoint}_clamped": f"count_if({endpoint}_clamped)" for endpoint in ENDPOINTS
    },
}


@dataclass(frozen=True)
class QualityGate:
    """Thresholds on the share of trip endpoints that are clamped (warn) or in no zone (fail)."""

    clamped_share: float = 0.10
    out_of_bounds_share: float = 0.30

    def audit(self, trips: DataFrame) -> DataFrame:
        """Return quality counts, rates and a verdict per endpoint of :func:`zoned_trips` output."""
        return self._verdicts(aggregate_by(trips, **_QUALITY_METRICS))

    def enforce(self, tally: Mapping[str, int], spark: SparkSession) -> None:
        """Log a warning or raise if precomputed quality metrics exceed the thresholds."""
        schema = ", ".join(f"{name} BIGINT" for name in tally)
        for row in self._verdicts(
            local_table(spark, [list(tally.values())], schema)
        ).collect():
            if row.clamped_rate > self.clamped_share:
                percent = 100 * row.clamped_rate
                log.warning("%.1f%% of %s points were clamped", percent, row.trip_end)
            if row.verdict == "fail":
                share = f"{row.out_of_bounds_rate:.1%}"
                raise DataQualityError(
                    f"{share} of {row.trip_end} points lie in no zone"
                )

    def _verdicts(self, tally: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{endpoint}', {endpoint}_out_of_bounds, {endpoint}_clamped"
            for endpoint in ENDPOINTS
        )
        unpivot_expr = f"stack(2, {stack_args}) AS (trip_end, out_of_bounds, clamped)"
        per_endpoint = tally.selectExpr("trips", unpivot_expr)
        return per_endpoint.selectExpr(
            "trip_end",
            "trips",
            "out_of_bounds",
            f"{ratio('out_of_bounds', 'trips', 0)} AS out_of_bounds_rate",
            "clamped",
            f"{ratio('clamped', 'trips', 0)} AS clamped_rate",
            f"CASE WHEN out_of_bounds_rate > {literal(self.out_of_bounds_share)} THEN 'fail'"
            f" WHEN clamped_rate > {literal(self.clamped_share)} THEN 'warn'"
            " ELSE 'pass' END AS verdict",
        )


DEFAULT_QUALITY_GATE = QualityGate()


def project_to_city(source_point: Point) -> Point:
    """Where a recorded point lies in the city; points beyond the frame land on its edge."""
    return city.CITY_BBOX.clamp(city.SOURCE_BBOX.map_onto(city.CITY_BBOX, source_point))


def filter_valid_polylines(raw: DataFrame) -> DataFrame:
    """Return rows whose polyline is a non-empty array of coordinate pairs."""
    flagged = with_columns_no_pushdown(
        repartition_small_scan(raw, "trip_id"), _usable=polyline.is_polyline("polyline")
    )
    return flagged.filter("_usable").drop("_usable")


def _filter_complete_rows(raw: DataFrame) -> DataFrame:
    return filter_valid_polylines(raw.filter("missing_data IS NOT TRUE"))


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Return one complete row per trip ID, including its polyline and ``event_time``.

    Duplicates are dropped map-side before the shuffle. The output is partitioned by trip, so
    downstream processing of a trip's points needs no second shuffle.
    """
    deduplicated = first_per_key(_filter_complete_rows(raw), ["trip_id"], DEDUP_ORDER)
    return with_columns(deduplicated, event_time=from_epoch_seconds("start_epoch"))


def _polyline_summary_expr() -> str:
    """Return SQL for a struct of a polyline's point count and ``first`` and ``last`` points."""
    names = ("gps_point_count", *point("first"), *point("last"))
    values = (
        polyline.point_count("polyline"),
        *polyline.first_point("polyline"),
        *polyline.last_point("polyline"),
    )
    return f"struct({', '.join(map('{} AS {}'.format, values, names))})"


def deduplicate_by_polyline_prefix(raw: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_trips`, but without shuffling full polylines.

    Each polyline is compared by prefix only and replaced with an ``outline`` summary. ``is_open``
    flags the rare unresolved trips where rows with different summaries tie in that comparison.
    """
    attribute_columns = DEDUP_ORDER_COLUMNS[:-1]
    sort_keys = ", ".join(f"{column} IS NULL, {column}" for column in attribute_columns)
    candidates = _filter_complete_rows(raw).selectExpr(
        "trip_id",
        f"struct({sort_keys}, left(polyline, {_POLYLINE_PREFIX_LENGTH})) AS version",
        f"{_polyline_summary_expr()} AS outline",
    )
    per_trip = aggregate_by(
        candidates,
        "trip_id",
        low="min(struct(version, xxhash64(outline) AS lot, outline))",
        high="min(struct(version, ~xxhash64(outline) AS lot))",
    )
    return per_trip.selectExpr(
        "trip_id",
        *(f"low.version.{column}" for column in attribute_columns),
        "low.outline",
        "low.lot <> ~high.lot AS is_open",
    )


def _deduplicate_by_full_polyline(raw: DataFrame) -> DataFrame:
    """Run :func:`deduplicate_trips`, replace polylines with summaries and checkpoint the result."""
    columns = (
        "trip_id",
        *DEDUP_ORDER_COLUMNS[:-1],
        f"{_polyline_summary_expr()} AS outline",
    )
    return checkpoint(deduplicate_trips(raw).selectExpr(*columns))


def _deduplicate_by_summary(raw: DataFrame) -> DataFrame:
    """Deduplicate by prefix, rereading and shuffling full polylines only to break ties."""
    trips, metrics = checkpoint_with_metrics(
        deduplicate_by_polyline_prefix(raw), open="count_if(is_open)"
    )
    resolved = trips.filter("NOT is_open").drop("is_open")
    if not metrics["open"]:
        return resolved
    unresolved_ids = trips.filter("is_open").selectExpr("trip_id AS open_id")
    join_condition = raw.trip_id.eqNullSafe(unresolved_ids.open_id)
    unresolved = raw.join(
        broadcast_if_small(unresolved_ids, metrics["open"]), join_condition, "semi"
    )
    return resolved.union(_deduplicate_by_full_polyline(unresolved))


def located_trips(raw: DataFrame) -> DataFrame:
    """Return deduplicated, checkpointed trips with endpoints in place of the polyline.

    ``first`` and ``last`` are source coordinates; ``origin`` and ``dest`` are city coordinates.
    Shuffling full polylines is avoided unless the input is small enough to be repartitioned by
    trip ID for parallelism anyway. Both strategies return the same rows.
    """
    trips = (
        _deduplicate_by_full_polyline(raw)
        if needs_spreading(raw)
        else _deduplicate_by_summary(raw)
    )
    event_time_expr = f"{from_epoch_seconds('start_epoch')} AS event_time"
    flattened = trips.selectExpr("*", event_time_expr, "outline.*")
    endpoint_exprs = {}
    for endpoint, source_point in zip(
        ENDPOINTS, (point("first"), point("last")), strict=True
    ):
        endpoint_exprs |= zip(
            point(endpoint), project_to_city(source_point), strict=True
        )
        endpoint_exprs[f"{endpoint}_clamped"] = (
            f"NOT {city.SOURCE_BBOX.contains(source_point)}"
        )
    return with_columns(flattened.drop("outline", "missing_data"), **endpoint_exprs)


def zoned_trips(
    raw: DataFrame, zones: ZoneMap, ends: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Enrich :func:`located_trips` with the zone and partition columns of the curated table.

    Jobs that only count departures can omit the destination from ``ends`` to skip its zone lookup.
    """
    trips = located_trips(raw)
    for endpoint in ends:
        trips = zones.assign(
            trips, point(endpoint), f"{endpoint}_zone", on_miss=NO_ZONE
        )
        trips = zones.attach(
            trips, f"{endpoint}_zone", **{f"{endpoint}_zone_name": "zone_name"}
        )
    zone_types = ("out_of_bounds", "commercial", "residential", "suburban")
    return with_columns(
        trips,
        **{
            f"{endpoint}_zone_name": f"IF({endpoint}_zone = {NO_ZONE}, '{NO_ZONE_NAME}', {endpoint}_zone_name)"
            for endpoint in ends
        },
        year_month=year_month("event_time"),
        zone_type=bucket("origin_zone", (NO_ZONE, *city.ZONE_RING_LIMITS), zone_types),
    )


def filter_demand_trips(curated: DataFrame) -> DataFrame:
    """Keep trips with an event time and an origin zone, renaming ``origin_zone`` to ``zone_id``."""
    demand_trips = curated.filter(
        f"origin_zone <> {NO_ZONE} AND event_time IS NOT NULL"
    )
    return demand_trips.withColumnRenamed("origin_zone", "zone_id")


def curate_trips(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_path: str,
    gate: QualityGate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Curate CSV or Parquet trips into a table partitioned by month, and return the written table.

    If the quality gate fails, raise :class:`DataQualityError` and leave any existing table intact.
    """
    trips = zoned_trips(
        read_input(spark, "taxi_trips", trips_path), read_zones(spark, zones_path)
    )
    metrics = aggregate_by(trips, **_QUALITY_METRICS).first().asDict()
    gate.enforce(metrics, spark)
    table = ParquetTable(spark, output_path, CURATED_TRIPS_LAYOUT)
    table.overwrite(trips)
    table.verify(metrics["trips"])
    return table.read()


def load_curated(
    spark: SparkSession, data_dir: str, zones: ZoneMap | None = None
) -> DataFrame:
    """Compute curated trips from a data directory without writing the curated table."""
    return zoned_trips(
        load(spark, data_dir, "taxi_trips"), zones or load_zones(spark, data_dir)
    )


def load_departures(
    spark: SparkSession, data_dir: str, zones: ZoneMap | None = None
) -> DataFrame:
    """Like :func:`load_curated`, but without the destination zone."""
    raw = load(spark, data_dir, "taxi_trips")
    return zoned_trips(raw, zones or load_zones(spark, data_dir), ends=["origin"])


def store_curated(
    spark: SparkSession, data_dir: str, zones: ZoneMap | None = None
) -> str:
    """Write a data directory's curated trips for one downstream job run, and return the path."""
    path = make_unique_path(spark, "curated-trips")
    ParquetTable(spark, path, CURATED_TRIPS_LAYOUT).overwrite(
        load_curated(spark, data_dir, zones)
    )
    return path


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated trip table, raising if it is missing, incomplete or incompatible."""
    return ParquetTable(spark, path, CURATED_TRIPS_LAYOUT).read()
