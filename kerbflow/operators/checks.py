"""Declarative data quality checks, evaluated as a batch."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import with_columns, union_by_name, aggregate_by
from kerbflow.operators.statistics import unpivot_measures, describe_distribution
from kerbflow.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quantile:
    """The exact, interpolated quantile of a SQL expression."""

    expression: str
    fraction: float


@dataclass(frozen=True)
class Check:
    """A data quality check: a label, a measure, and a SQL condition on the ``measured`` value.

    The measure is a SQL aggregate or a :class:`Quantile`.
    """

    label: str
    measure: str | Quantile
    condition: str


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``check_name``, ``measured`` and ``passed`` for each check, and log how many passed.

    A check fails if its measure is null, and a failed check does not stop the others. All
    aggregates are computed in one pass over ``df`` and all quantiles in a second.
    """
    aggregates = {c.label: c.measure for c in checks if isinstance(c.measure, str)}
    quantiles = {c.label: c.measure for c in checks if isinstance(c.measure, Quantile)}
    measure_dfs = []
    if aggregates:
        aggregated = aggregate_by(df, **aggregates)
        measure_dfs.append(
            unpivot_measures(aggregated, {label: f"`{label}`" for label in aggregates})
        )
    if quantiles:
        measure_dfs.append(_compute_quantiles(df, quantiles))
    when_clauses = " ".join(
        f"WHEN {literal(c.label)} THEN {c.condition}" for c in checks
    )
    results = with_columns(
        union_by_name(measure_dfs).toDF("check_name", "measured"),
        passed=f"coalesce(CASE check_name {when_clauses} END, false)",
    )
    results, metrics = checkpoint_with_metrics(results, passed="count_if(passed)")
    log.info("%d of %d checks passed", metrics["passed"], len(checks))
    return results


def _compute_quantiles(df: DataFrame, quantiles: dict[str, Quantile]) -> DataFrame:
    expressions = {
        quantile.expression: quantile.expression for quantile in quantiles.values()
    }
    fractions = {
        f"q_{label}": quantile.fraction for label, quantile in quantiles.items()
    }
    stats = describe_distribution(
        unpivot_measures(df, expressions), list(expressions), fractions
    )
    stack_args = ", ".join(
        f"{literal(label)}, {literal(quantile.expression)}, `q_{label}`"
        for label, quantile in quantiles.items()
    )
    return (
        stats.selectExpr(
            "measure", f"stack({len(quantiles)}, {stack_args}) AS (label, of, value)"
        )
        .filter("measure = of")
        .selectExpr("label AS measure", "value")
    )
