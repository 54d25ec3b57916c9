"""Score external travel time and destination estimates against recorded trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow import city
from kerbflow.functions.geo import haversine_km, point
from kerbflow.functions.scalars import finite_or_null
from kerbflow.operators.frames import with_columns, union_by_name, aggregate_by
from kerbflow.plans.trips.curation import located_trips
from kerbflow.sources.catalog import read_input


def compute_submission_scores(estimates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute travel time RMSE and mean destination error for each submission.

    Estimates with a null trip ID bypass the join. ``trips`` should be materialized, as the output
    of :func:`located_trips` is, so that Spark can split a skewed join key across tasks.
    """
    ground_truth = trips.selectExpr(
        "trip_id",
        f"{city.PING_INTERVAL_SECONDS} * (gps_point_count - 1) AS true_sec",
        "last_lon",
        "last_lat",
    )
    predictions = estimates.selectExpr(
        "trip_id",
        "submission",
        *(
            f"{finite_or_null(name)} AS {name}"
            for name in ("travel_sec", *point("dest"))
        ),
    )
    joined = predictions.filter("trip_id IS NOT NULL").join(
        ground_truth, "trip_id", "left"
    )
    errors = with_columns(
        union_by_name([joined, predictions.filter("trip_id IS NULL")]),
        error_sec="travel_sec - true_sec",
        error_km=haversine_km(point("dest"), point("last")),
    )
    return aggregate_by(
        errors,
        "submission",
        estimates="count(*)",
        unknown_trips="count_if(true_sec IS NULL)",
        timed="count(error_sec)",
        rmse_sec="sqrt(avg(error_sec * error_sec))",
        placed="count(error_km)",
        mean_error_km="avg(error_km)",
    )


def score_submissions(
    spark: SparkSession, estimates_path: str, trips_path: str
) -> DataFrame:
    """Score submissions in CSV or Parquet files against raw recorded trips."""
    trips = located_trips(read_input(spark, "taxi_trips", trips_path))
    return compute_submission_scores(
        read_input(spark, "trip_estimates", estimates_path), trips
    )
