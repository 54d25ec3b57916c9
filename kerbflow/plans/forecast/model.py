"""Training, persistence and inference for the gradient-boosted demand model."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date
from functools import partial
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from kerbflow import city
from kerbflow.errors import DataQualityError
from kerbflow.functions.calendar import time_slot_index
from kerbflow.functions.scalars import bin_index
from kerbflow.operators.frames import with_columns, local_table, aggregate_by
from kerbflow.plans.forecast.features import (
    read_features,
    build_inputs_for_slots,
    build_inputs_for_day,
)
from kerbflow.plans.forecast.scores import evaluate_model
from kerbflow.session import run_concurrently
from kerbflow.sinks.reports import write_report
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.catalog import read_zones
from kerbflow.sources.files import is_write_complete
from kerbflow.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

log = logging.getLogger(__name__)

HOLDOUT_START = date(2014, 5, 1)

INPUT_COLUMNS = (
    "zone_id",
    "zone_population_density",
    "zone_type_residential",
    "zone_type_commercial",
    "zone_type_transit_hub",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_friday",
    "is_raining",
    "temperature_bucket",
    "demand_lag_1d",
    "demand_lag_7d",
    "rolling_7d_mean",
)

SPLIT_BINS = 32
_BINNED_COLUMNS = (*INPUT_COLUMNS[:-1], "rolling_7d_bin")

# Each level of each tree is a Spark job, so scheduling overhead dominates for smaller tasks.
ROWS_PER_TASK = 250_000

_IMPORTANCES_LAYOUT = TableLayout(
    "feature STRING, importance DOUBLE, importance_rank INT"
)
_SCORES_LAYOUT = TableLayout(
    "zone_id BIGINT, slots BIGINT, baseline_rmse DOUBLE, model_rmse DOUBLE, model_mae DOUBLE,"
    " improvement_pct DOUBLE"
)


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameters: boosting iterations and candidate tree depths for cross-validation."""

    iterations: int = 50
    depths: tuple[int, ...] = (5, 7)
    folds: int = 3
    seed: int = 42

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit the preprocessing and GBT pipeline, using the depth with the lowest mean RMSE.

        Each fit is a long sequence of short jobs, so all folds and depths run concurrently;
        ``CrossValidator`` would run the folds sequentially.
        """
        spark = train_df.sparkSession
        binning = _fit_binning(train_df)
        fold_expr = (
            f"pmod(xxhash64({self.seed}, zone_id, slot_start), {self.folds}) AS fold"
        )
        binned = binning.transform(train_df)
        aggregated = aggregate_by(
            binned, *_BINNED_COLUMNS, "trip_count", fold_expr, slots="count(*)"
        )
        rows, metrics = checkpoint_with_metrics(aggregated, rows="count(*)")
        if not metrics["rows"]:
            raise DataQualityError("there are no feature rows to train on")
        tasks = math.ceil(metrics["rows"] / ROWS_PER_TASK)
        subsets = [
            *(rows.filter(f"fold <> {fold}") for fold in range(self.folds)),
            rows,
        ]
        *cv_train_sets, full_train_set = run_concurrently(
            spark, *(partial(_build_weighted_examples, s, tasks) for s in subsets)
        )

        def evaluate_fold(depth: int, fold: int) -> float:
            gbt_model = self._boost(cv_train_sets[fold], depth)
            predictions = gbt_model.transform(
                _build_assembler().transform(rows.filter(f"fold = {fold}"))
            )
            rmse_expr = (
                "sqrt(sum(slots * pow(prediction - trip_count, 2)) / sum(slots))"
            )
            return predictions.selectExpr(rmse_expr).first()[0]

        def cross_validate(depth: int) -> float:
            trials = (partial(evaluate_fold, depth, fold) for fold in range(self.folds))
            mean_rmse = fmean(run_concurrently(spark, *trials))
            log.info("depth %d has a cross-validated RMSE of %.4f", depth, mean_rmse)
            return mean_rmse

        cv_errors = run_concurrently(
            spark, *(partial(cross_validate, depth) for depth in self.depths)
        )
        _, best_depth = min(zip(cv_errors, self.depths, strict=True))
        return PipelineModel(
            [binning, _build_assembler(), self._boost(full_train_set, best_depth)]
        )

    def _boost(self, examples: DataFrame, depth: int) -> GBTRegressionModel:
        regressor = GBTRegressor(
            labelCol="trip_count",
            weightCol="slots",
            maxIter=self.iterations,
            maxDepth=depth,
            maxBins=SPLIT_BINS,
            checkpointInterval=4,
            seed=self.seed,
        )
        return regressor.fit(examples)


def _fit_binning(train_df: DataFrame) -> SQLTransformer:
    """Fit quantile bins for the only continuous feature, as the trees would do internally.

    ``QuantileDiscretizer`` would mark the bins as categorical, so the trees would ignore bin order.
    """
    probabilities = [i / SPLIT_BINS for i in range(1, SPLIT_BINS)]
    quantiles = train_df.approxQuantile("rolling_7d_mean", probabilities, 1e-4)
    # Make bins right-inclusive so that the many zeros are binned separately from small means.
    boundaries = sorted({math.nextafter(quantile, math.inf) for quantile in quantiles})
    bin_expr = bin_index("rolling_7d_mean", boundaries)
    return SQLTransformer(
        statement=f"SELECT *, {bin_expr} AS rolling_7d_bin FROM __THIS__"
    )


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(_BINNED_COLUMNS), outputCol="features")


def _build_weighted_examples(rows: DataFrame, tasks: int) -> DataFrame:
    """Aggregate rows into one weighted example per distinct feature vector.

    Under squared error loss this produces the same trees. A fixed row order makes the
    floating-point sums, and therefore the model, deterministic.
    """
    weighted_mean = "sum(slots * trip_count) / sum(slots)"
    examples = aggregate_by(
        rows, *_BINNED_COLUMNS, trip_count=weighted_mean, slots="sum(slots)"
    )
    ordered = examples.repartition(tasks, *_BINNED_COLUMNS).sortWithinPartitions(
        *_BINNED_COLUMNS
    )
    return checkpoint(
        _build_assembler().transform(ordered).select("features", "trip_count", "slots")
    )


DEFAULT_TUNING_CONFIG = TuningConfig()


@dataclass(frozen=True)
class ModelArtifacts:
    """A saved model with its holdout metrics and feature importances."""

    spark: SparkSession
    path: str

    @property
    def scores(self) -> ParquetTable:
        """The table of per-zone error metrics on the holdout set."""
        return ParquetTable(self.spark, f"{self.path}/scores", _SCORES_LAYOUT)

    @property
    def importances(self) -> ParquetTable:
        """The table of feature importances, as shares of the total error reduction."""
        return ParquetTable(self.spark, f"{self.path}/importances", _IMPORTANCES_LAYOUT)

    def is_saved(self) -> bool:
        """Return whether a :meth:`save` has completed."""
        return is_write_complete(self.spark, f"{self.path}/report")

    def save(self, model: PipelineModel, scores: DataFrame) -> None:
        """Overwrite the model and its tables, then write the human-readable score report last."""
        run_concurrently(
            self.spark,
            lambda: model.write().overwrite().save(f"{self.path}/pipeline"),
            lambda: self.importances.overwrite(
                rank_feature_importances(self.spark, model)
            ),
            lambda: self.scores.overwrite(scores),
        )
        write_report(
            self.scores.read().orderBy("zone_id"), f"{self.path}/report", replace=True
        )

    def load(self) -> PipelineModel:
        """Load the model and its preprocessing stages; raise ``FileNotFoundError`` if not saved."""
        if not self.is_saved():
            raise FileNotFoundError(f"no demand model at {self.path}; train one first")
        return PipelineModel.load(f"{self.path}/pipeline")


def rank_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by importance, i.e. their share of the error reduction across tree splits."""
    importances = zip(
        INPUT_COLUMNS, model.stages[-1].featureImportances.toArray(), strict=True
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (name, float(importance), rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return local_table(spark, rows, _IMPORTANCES_LAYOUT.schema).coalesce(1)


def split_features(
    spark: SparkSession, features_path: str, held_out_from: date = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split the feature table into training and holdout sets.

    The holdout set starts on ``held_out_from``. Each set reads only its own monthly partitions.
    """
    month = "make_date(year, month, 1)"
    cutoff = f"DATE '{held_out_from}'"
    train_df = read_features(spark, features_path, f"{month} < {cutoff}")
    holdout_df = read_features(spark, features_path, f"last_day({month}) >= {cutoff}")
    return train_df.filter(f"slot_start < {cutoff}"), holdout_df.filter(
        f"slot_start >= {cutoff}"
    )


def train_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    held_out_from: date = HOLDOUT_START,
    search: TuningConfig = DEFAULT_TUNING_CONFIG,
) -> DataFrame:
    """Train, evaluate and save the model, and return its predictions for the holdout set."""
    train_df, holdout_df = split_features(spark, features_path, held_out_from)
    model = search.fit(train_df)
    predictions = with_columns(
        model.transform(holdout_df),
        baseline="demand_lag_7d",
        max_depth=str(model.stages[-1].getMaxDepth()),
    ).select(
        "zone_id", "slot_start", "trip_count", "baseline", "prediction", "max_depth"
    )
    artifacts = ModelArtifacts(spark, model_path)
    artifacts.save(model, evaluate_model(predictions))
    if overall := artifacts.scores.read().filter("zone_id = 0").first():
        log.info(
            "model RMSE %.4f and MAE %.4f; last week's demand has RMSE %.4f",
            overall.model_rmse,
            overall.model_mae,
            overall.baseline_rmse,
        )
        if overall.model_rmse >= overall.baseline_rmse:
            log.warning("the model is no better than repeating last week's demand")
    return predictions


def forecast_day(
    spark: SparkSession, model_path: str, features_path: str, zones_path: str, day: date
) -> DataFrame:
    """Forecast demand for every zone and slot of a day using the saved model and prior history."""
    model = ModelArtifacts(spark, model_path).load()
    inputs = build_inputs_for_day(
        read_features(spark, features_path), read_zones(spark, zones_path), day
    )
    return model.transform(inputs).selectExpr(
        "zone_id",
        "slot_start",
        "demand_lag_1d",
        "demand_lag_7d",
        "rolling_7d_mean",
        "prediction AS predicted_demand",
    )


def forecast_rows(
    df: DataFrame, model_path: str, features_path: str, zones_path: str
) -> DataFrame:
    """Add ``predicted_demand`` for each row's ``zone_id`` and the half-hour slot containing ``at``.

    Each distinct zone and slot is scored once, consistently with :func:`forecast_day`. The
    prediction is null for an unknown zone or a null timestamp.
    """
    spark = df.sparkSession
    model = ModelArtifacts(spark, model_path).load()
    join_keys = ["zone_id", "slot"]
    with_slot = with_columns(df, slot=time_slot_index("at", city.SLOT_SECONDS))
    slots = read_zones(spark, zones_path).known_only(
        with_slot.select(join_keys).dropna().distinct()
    )
    scored = model.transform(
        build_inputs_for_slots(read_features(spark, features_path), slots)
    )
    scored = materialize_to_parquet(
        scored.selectExpr(*join_keys, "prediction AS predicted_demand"), "forecasts"
    )
    return with_slot.join(scored, join_keys, "left").select(
        *df.columns, "predicted_demand"
    )
