"""Deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.scalars import hash_uniform, literal
from kerbflow.workspace import checkpoint_with_metrics


def hash_sample(
    df: DataFrame, key: str, fraction: float, row_budget: int, seed: int
) -> DataFrame:
    """Sample rows with probability ``fraction``, reduced if needed to about ``row_budget`` rows.

    Whether a row is sampled depends only on its key, the seed and the row count, not on ordering
    or partitioning. A smaller sample with the same seed is a subset of a larger one.
    """
    uniform_expr = hash_uniform(seed, key)
    candidates, metrics = checkpoint_with_metrics(
        df, f"{uniform_expr} < {literal(fraction)}", rows="count(*)"
    )
    return candidates.filter(
        f"{uniform_expr} < {literal(row_budget / max(metrics['rows'], 1))}"
    )
