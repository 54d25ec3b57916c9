"""Trip length distribution: histograms, distance decay and comparison with taximeter data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.scalars import clamp, literal, ratio
from kerbflow.operators.frames import aggregate_by
from kerbflow.operators.statistics import Bins, histogram, ks_two_sample

PLAUSIBLE_LENGTH = "length_km > 0.2D AND length_km < 80"
LINEAR_BINS = Bins.linear(0.0, 40.0, 79)
LOG_BINS = Bins.logarithmic(0.2, 50.0, 24)

# Minimum data for a decay fit, below which FALLBACK_BETA is used. A fitted exponent is clamped.
MIN_SAMPLES = 2000
MIN_BINS = 3
BETA_RANGE = (1.2, 2.5)
FALLBACK_BETA = 1.8


def build_length_histogram(lengths: DataFrame) -> DataFrame:
    """Compute counts and densities of plausible trip lengths in linear and logarithmic bins."""
    scales = {"linear": LINEAR_BINS, "log": LOG_BINS}
    bins = histogram(lengths.filter(PLAUSIBLE_LENGTH), "length_km", scales)
    density = ratio(
        "frequency / (high - low)", "sum(frequency) OVER (PARTITION BY bin_scale)", 0
    )
    return bins.filter("bin_index IS NOT NULL").selectExpr(
        "bin_scale",
        "bin_index",
        "low AS low_km",
        "high AS high_km",
        "frequency AS trips",
        f"{density} AS density",
    )


def fit_decay(lengths: DataFrame) -> DataFrame:
    """Fit the power-law distance decay exponent ``beta`` and return it in a single row."""
    bins = histogram(lengths.filter(PLAUSIBLE_LENGTH), "length_km", {"log": LOG_BINS})
    points = bins.selectExpr(
        "frequency",
        "ln(nullif(frequency, 0) / (high - low)) AS y",
        "ln(sqrt(low * high)) AS x",
    )
    fit = aggregate_by(
        points,
        samples="sum(frequency)",
        bins_used="int(count(y))",
        fitted="regr_slope(y, x)",
    )
    insufficient_data = f"samples < {MIN_SAMPLES} OR bins_used < {MIN_BINS}"
    return fit.selectExpr(
        "samples",
        "bins_used",
        f"IF(bins_used < {MIN_BINS}, NULL, fitted) AS slope",
        f"IF({insufficient_data}, {literal(FALLBACK_BETA)}, {clamp('-fitted', *BETA_RANGE)}) AS beta",
        f"{insufficient_data} AS is_fallback",
    )


def compare_with_meters(lengths: DataFrame, rides: DataFrame) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on recorded trip and taximeter ride distances."""
    recorded = lengths.filter(PLAUSIBLE_LENGTH).selectExpr("length_km AS value")
    ks_result = ks_two_sample(recorded, rides.selectExpr("distance_km AS value"))
    return ks_result.withColumnsRenamed(
        {"first_n": "recorded_n", "second_n": "meter_n"}
    )
