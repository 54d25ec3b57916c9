"""End-to-end batch pipeline from raw trips to the curated, KPI and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.frames import union_by_name
from kerbflow.plans.forecast.features import HISTORY_PERIOD, Period, build_features
from kerbflow.plans.kpis.publishing import hourly_table, publish_kpis, weekly_table
from kerbflow.plans.trips.curation import curate_trips
from kerbflow.session import run_concurrently
from kerbflow.sources.catalog import table_path


def run_batch_chain(
    spark: SparkSession, data_dir: str, output_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Write all four tables, then read them back and return their row counts and trip totals.

    If the curation quality check fails, its error aborts the pipeline before any table is
    modified. The pipeline is idempotent: rerunning it on the same input produces the same tables.
    """
    zones_path = table_path(data_dir, "city_zones")
    curated_path = f"{output_dir}/curated_trips"
    curated_trips = curate_trips(
        spark, table_path(data_dir, "taxi_trips"), zones_path, curated_path
    )
    (weekly_kpis, hourly_kpis), features = run_concurrently(
        spark,
        lambda: publish_kpis(
            spark,
            curated_path,
            weekly=weekly_table(spark, f"{output_dir}/weekly_kpis"),
            hourly=hourly_table(spark, f"{output_dir}/hourly_kpis"),
            fallback_path=f"{output_dir}/kpi_fallback",
        ),
        lambda: build_features(
            spark,
            curated_path,
            zones_path,
            readings_path=table_path(data_dir, "weather_hours"),
            weather_path=f"{output_dir}/weather",
            output_path=f"{output_dir}/features",
            period=period,
        ),
    )
    outputs = {
        "trips_curate": (curated_trips, "1"),
        "kpi_weekly": (weekly_kpis, "IF(kpi_name = 'trips_per_zone', metric_value, 0)"),
        "kpi_hourly_rollup": (hourly_kpis, "IF(zone_id = 0, trip_count, 0)"),
        "demand_features": (features, "trip_count"),
    }
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"coalesce(sum(bigint({trip_count_expr})), 0) AS trip_total",
        )
        for name, (df, trip_count_expr) in outputs.items()
    )
