"""Forecast error metrics per zone. Zone 0 is the aggregate over all zones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.scalars import ratio
from kerbflow.operators.frames import with_total_group, with_columns, aggregate_by


def rmse(prediction_col: str) -> str:
    """Return a SQL aggregate for the root mean squared error against ``trip_count``."""
    return f"sqrt(avg(pow({prediction_col} - trip_count, 2)))"


def mae(prediction_col: str) -> str:
    """Return a SQL aggregate for the mean absolute error against ``trip_count``."""
    return f"avg(abs({prediction_col} - trip_count))"


def evaluate_baseline(features: DataFrame) -> DataFrame:
    """Compute error metrics for the seasonal naive baseline, which repeats last week's demand."""
    return aggregate_by(
        with_total_group(features, "zone_id"),
        "zone_id",
        slots="count(*)",
        trips="sum(trip_count)",
        rmse=rmse("demand_lag_7d"),
        mae=mae("demand_lag_7d"),
    )


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Compute metrics for ``prediction`` and its percentage RMSE improvement over ``baseline``."""
    scores = aggregate_by(
        with_total_group(predictions, "zone_id"),
        "zone_id",
        slots="count(*)",
        baseline_rmse=rmse("baseline"),
        model_rmse=rmse("prediction"),
        model_mae=mae("prediction"),
    )
    improvement = ratio("100 * (baseline_rmse - model_rmse)", "baseline_rmse", 0)
    return with_columns(scores, improvement_pct=improvement)
