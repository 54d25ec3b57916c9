"""Publish and incrementally refresh the KPI tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.calendar import week_start
from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import with_columns
from kerbflow.plans.kpis.weekly import aggregate_hourly_trips, hourly_kpis, weekly_kpis
from kerbflow.plans.trips.curation import filter_demand_trips, read_curated
from kerbflow.session import run_concurrently
from kerbflow.sinks.keyed import KeyedTable, ServingTable
from kerbflow.sinks.tables import TableLayout, ParquetTable, with_fallback
from kerbflow.workspace import checkpoint

WEEKLY_KPIS_LAYOUT = TableLayout(
    "kpi_name STRING, week_start DATE, zone_id BIGINT, kpi_rank INT, hour_of_day INT,"
    " zone_name STRING, metric_value DOUBLE",
    partition_by=("kpi_name",),
    newest_first="week_start",
    bounded=True,
)
HOURLY_KPIS_LAYOUT = TableLayout(
    "week_start DATE, zone_id BIGINT, hour_of_day INT, trip_count BIGINT"
)


def weekly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the weekly KPI Parquet table, partitioned by KPI name."""
    key = ("kpi_name", "week_start", "zone_id", "kpi_rank")
    return KeyedTable(ParquetTable(spark, path, WEEKLY_KPIS_LAYOUT), key)


def hourly_table(spark: SparkSession, path: str, with_runs: bool = False) -> KeyedTable:
    """Return the hourly KPI Parquet table, optionally with a ``written_by_run`` audit column."""
    schema = HOURLY_KPIS_LAYOUT.schema + (", written_by_run INT" if with_runs else "")
    layout = TableLayout(
        f"{schema}, quarter DATE", ("quarter",), "week_start", bounded=True
    )
    return KeyedTable(
        ParquetTable(spark, path, layout),
        key=("week_start", "zone_id", "hour_of_day"),
        derived={"quarter": "trunc(week_start, 'quarter')"},
    )


def publish_weekly(
    hourly_trips: DataFrame, table: ServingTable, fallback_path: str | None
) -> DataFrame:
    """Upsert the weekly KPIs and return the stored rows.

    If the upsert fails, write Parquet partitioned by KPI to ``fallback_path``, if given.
    """
    return _publish(weekly_kpis(hourly_trips), table, fallback_path, WEEKLY_KPIS_LAYOUT)


def publish_hourly(
    hourly_trips: DataFrame, table: ServingTable, fallback_path: str | None
) -> DataFrame:
    """Upsert the hourly KPI and return the stored rows.

    If the upsert fails, write Parquet to ``fallback_path``, if given.
    """
    return _publish(hourly_kpis(hourly_trips), table, fallback_path, HOURLY_KPIS_LAYOUT)


def _publish(
    kpis: DataFrame, table: ServingTable, fallback_path: str | None, layout: TableLayout
) -> DataFrame:
    def upsert() -> DataFrame:
        table.upsert(kpis)
        return table.read()

    def write_fallback() -> DataFrame:
        fallback_table = ParquetTable(kpis.sparkSession, fallback_path, layout)
        fallback_table.overwrite(kpis)
        return fallback_table.read()

    return with_fallback(upsert, write_fallback if fallback_path else None)


def publish_kpis(
    spark: SparkSession,
    curated_path: str,
    weekly: ServingTable,
    hourly: ServingTable,
    fallback_path: str | None = None,
) -> list[DataFrame]:
    """Refresh both KPI tables from one scan of the curated trips and return their contents."""
    hourly_trips = checkpoint(aggregate_hourly_trips(read_curated(spark, curated_path)))
    return run_concurrently(
        spark,
        lambda: publish_weekly(
            hourly_trips, weekly, fallback_path and f"{fallback_path}/weekly"
        ),
        lambda: publish_hourly(
            hourly_trips, hourly, fallback_path and f"{fallback_path}/hourly"
        ),
    )


def refresh_weeks(
    curated: DataFrame, table: ServingTable, run_id: int, since: date | None = None
) -> None:
    """Recompute and upsert the hourly KPI for weeks with a trip on or after ``since``.

    Month partitions that end before the week of ``since`` are pruned. If ``since`` is None, all
    weeks are recomputed.
    """
    if since is None:
        counts = hourly_kpis(aggregate_hourly_trips(curated))
    else:
        first_week_start = week_start(literal(since))
        recent_trips = curated.filter(
            f"year_month >= date_format({first_week_start}, 'yyyy-MM')"
        )
        new_trips = filter_demand_trips(recent_trips).filter(
            f"event_time >= {literal(since)}"
        )
        affected_weeks = new_trips.selectExpr(
            f"{week_start('event_time')} AS week_start"
        ).distinct()
        counts = hourly_kpis(aggregate_hourly_trips(recent_trips)).join(
            affected_weeks, "week_start"
        )
    table.upsert(with_columns(counts, written_by_run=str(run_id)))
