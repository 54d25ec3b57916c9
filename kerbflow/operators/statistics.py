"""Exact order statistics, histograms and column profiles over any number of rows.

Spark's built-in ``percentile`` collects every distinct value in one task. These operators compute
value counts first and then rank the distinct values across range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from kerbflow.functions.scalars import (
    bin_index,
    finite_or_null,
    literal,
    ratio,
    is_between,
)
from kerbflow.operators.frames import (
    with_columns,
    local_table,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.ordering import in_ranges, with_preceding_aggregates

# The Kolmogorov-Smirnov coefficient at the 5% significance level.
KS_COEFFICIENT = 1.358


def describe_distribution(
    df: DataFrame,
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact summary statistics of ``value`` for each ``measure``, ignoring nulls.

    Returns one row per name in ``measures``, with ``samples``, ``mean``, ``min``, ``max`` and one
    column per quantile. Quantile q is linearly interpolated at the 0-based rank
    ``q * (samples - 1)``, or taken at rank ``floor(q * samples)`` if ``interpolate`` is false.
    """
    counts = aggregate_by(
        df.filter("value IS NOT NULL"), "measure", "value", copies="count(*)"
    )
    counts = in_ranges(counts, "measure, value")
    totals = aggregate_by(counts, "measure", total="sum(copies)")
    ranked = with_preceding_aggregates(
        counts, ["measure"], "value", "range_id", below=("sum", "copies")
    )

    def value_at_rank_expr(rank: str) -> str:
        return f"max(IF(below <= {rank}, value, NULL))"

    def quantile_expr(fraction: str) -> str:
        if not interpolate:
            return value_at_rank_expr(f"floor({fraction} * total)")
        position = f"{fraction} * (total - 1)"
        low = value_at_rank_expr(f"floor({position})")
        high = value_at_rank_expr(f"ceil({position})")
        return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

    all_measures = local_table(
        df.sparkSession, [(name,) for name in measures], "measure STRING"
    )
    return aggregate_by(
        union_by_name([ranked.join(totals, "measure"), all_measures]),
        "measure",
        samples="coalesce(sum(copies), 0)",
        mean="sum(value * copies) / sum(copies)",
        min="min(value)",
        max="max(value)",
        **{
            name: quantile_expr(literal(float(fraction)))
            for name, fraction in quantiles.items()
        },
    )


def unpivot_measures(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Unpivot each row into one ``measure`` and ``value`` row per named expression."""
    stack_args = ", ".join(
        f"{literal(name)}, double({sql})" for name, sql in expressions.items()
    )
    return df.selectExpr(f"stack({len(expressions)}, {stack_args}) AS (measure, value)")


def ks_two_sample(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test on two ``value`` columns at the 5% level.

    Returns one row with the sample sizes ``first_n`` and ``second_n``, ``ks_statistic``,
    ``critical_value`` and ``passed``; the last three are null if either sample is empty.
    """
    combined = with_columns(first_df, in_first="true").unionByName(
        with_columns(second_df, in_first="false")
    )
    counts = aggregate_by(
        combined, "value", a="count_if(in_first)", b="count_if(NOT in_first)"
    )
    counts = in_ranges(counts, "value")
    n, m = counts.selectExpr("coalesce(sum(a), 0)", "coalesce(sum(b), 0)").first()
    ranked = with_preceding_aggregates(
        counts, [], "value", "range_id", a_below=("sum", "a"), b_below=("sum", "b")
    )
    critical_value = KS_COEFFICIENT * ((n + m) / (n * m)) ** 0.5 if n and m else None
    cdf_diff = f"abs({ratio('a_below + a', str(n))} - {ratio('b_below + b', str(m))})"
    return aggregate_by(ranked, ks_statistic=f"max({cdf_diff})").selectExpr(
        f"{n}L AS first_n",
        f"{m}L AS second_n",
        "ks_statistic",
        f"double({literal(critical_value)}) AS critical_value",
        "ks_statistic <= critical_value AS passed",
    )


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges. Each bin includes its lower edge; the last includes both edges."""

    edges: tuple[float, ...]

    @classmethod
    def linear(cls, low: float, high: float, num_bins: int) -> Bins:
        """Create bins of equal width."""
        return cls(
            (*(low + (high - low) * step / num_bins for step in range(num_bins)), high)
        )

    @classmethod
    def logarithmic(cls, low: float, high: float, num_bins: int) -> Bins:
        """Create bins with logarithmically spaced edges."""
        return cls(
            (
                *(low * (high / low) ** (step / num_bins) for step in range(num_bins)),
                high,
            )
        )

    def index_of(self, value: str) -> str:
        """Return SQL for the value's 0-based bin index, which is null when out of range."""
        is_in_range = is_between(value, self.edges[0], self.edges[-1])
        return f"IF({is_in_range}, {bin_index(value, self.edges[1:-1])}, NULL)"


def histogram(df: DataFrame, column: str, scales: Mapping[str, Bins]) -> DataFrame:
    """Compute a column's histogram on several scales in one pass, including empty bins.

    Returns ``bin_scale``, ``bin_index``, ``low``, ``high`` and ``frequency``. Any values outside a
    scale's range are counted in a row with a null index.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {bins.index_of(column)}" for name, bins in scales.items()
    )
    binned = df.selectExpr(
        f"stack({len(scales)}, {stack_args}) AS (bin_scale, bin_index)", "1 AS hit"
    )
    all_bins = local_table(
        df.sparkSession,
        [
            (name, index, low, high)
            for name, bins in scales.items()
            for index, (low, high) in enumerate(pairwise(bins.edges))
        ],
        "bin_scale STRING, bin_index INT, low DOUBLE, high DOUBLE",
    )
    return aggregate_by(
        union_by_name([binned, all_bins]),
        "bin_scale",
        "bin_index",
        low="max(low)",
        high="max(high)",
        frequency="count(hit)",
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its counts, mean, standard deviation and range.

    Non-finite values are treated as missing.
    """
    finite_df = df.selectExpr(
        *(f"{finite_or_null(f'double({name})')} AS {name}" for name in columns)
    )
    profiles = ", ".join(
        f"struct({literal(name)} AS column_name, count({name}) AS present,"
        f" count(*) - count({name}) AS missing, avg({name}) AS mean_value,"
        f" stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value)"
        for name in columns
    )
    return finite_df.selectExpr(f"array({profiles}) AS profiles").selectExpr(
        "inline(profiles)"
    )
