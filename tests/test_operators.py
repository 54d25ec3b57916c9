"""Tests for the generic operators against naive local implementations, below and above size thresholds."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from kerbflow.operators import balancing, ordering, statistics
from kerbflow.operators.checks import Check, Quantile, run_checks
from kerbflow.operators.frames import enforce_schema, local_table
from kerbflow.operators.intervals import IntervalIndex
from kerbflow.operators.sampling import hash_sample
from tests.comparing import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def skewed_rows():
    rng = Random(1)
    positions = sorted(rng.sample(range(-500, 500), 300))
    return [
        (rng.choice("aaaabc"), pos, rng.choice([None, *range(50)])) for pos in positions
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return local_table(
        spark, skewed_rows, "key STRING, at BIGINT, value BIGINT"
    ).repartition(3)


def test_running_aggregates_cross_block_boundaries(skewed, skewed_rows):
    running_df = ordering.with_preceding_aggregates(
        skewed,
        ["key"],
        "at",
        "shiftright(at, 4)",
        total=("sum", "value"),
        top=("max", "value"),
    )
    expected = []
    for key, pos, _ in skewed_rows:
        preceding = [
            v for k, p, v in skewed_rows if k == key and p < pos and v is not None
        ]
        expected.append((pos, sum(preceding), max(preceding, default=None)))
    assert collect_tuples(running_df, "at", "total", "top") == expected


def test_lead_values_cross_block_boundaries(skewed, skewed_rows):
    lead_df = ordering.with_lead_values(
        skewed, ["key"], "at", "shiftright(at, 5)", following="at"
    )
    expected = [
        (pos, min((p for k, p, _ in skewed_rows if k == key and p > pos), default=None))
        for key, pos, _ in skewed_rows
    ]
    assert collect_tuples(lead_df, "at", "following") == expected


def test_rows_are_numbered_with_nulls_last(skewed, skewed_rows):
    sorted_rows = sorted(skewed_rows, key=lambda row: (row[2] is None, row[2], row[1]))
    numbered_df = ordering.with_row_number(skewed, [], "value NULLS LAST, at", "number")
    assert collect_tuples(numbered_df, "number", "at") == [
        (n, row[1]) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_per_key_below_and_above_optimizer_threshold(spark, limit):
    df = spark.range(4000).selectExpr("id % 2 AS key", "id")
    top_df = ordering.top_per_key(df, ["key"], "id", limit)
    assert collect_tuples(top_df, "id", "rank") == [
        (n, n // 2 + 1) for n in range(2 * limit)
    ]


@pytest.mark.parametrize("interpolate", [True, False])
def test_quantiles_are_exact(skewed, skewed_rows, interpolate):
    probabilities = {"low": 0.0, "middle": 0.5, "high": 0.95}
    values_df = skewed.selectExpr("key AS measure", "double(value) AS value")
    summary_df = statistics.describe_distribution(
        values_df, ["a", "b", "c", "none"], probabilities, interpolate
    )
    *summaries, empty_summary = collect_tuples(
        summary_df, "measure", "samples", *probabilities
    )
    assert empty_summary == ("none", 0, None, None, None)
    for key, sample_count, *quantiles in summaries:
        sorted_values = sorted(
            v for k, _, v in skewed_rows if k == key and v is not None
        )
        expected = [
            (
                np.quantile(sorted_values, q)
                if interpolate
                else sorted_values[int(q * len(sorted_values))]
            )
            for q in probabilities.values()
        ]
        assert (sample_count, quantiles) == (
            len(sorted_values),
            pytest.approx(expected),
        )


def test_ks_statistic_handles_ties(spark):
    def create_sample_df(*values):
        return local_table(spark, [(float(value),) for value in values], "value DOUBLE")

    assert (
        statistics.ks_two_sample(create_sample_df(1, 2, 2, 3), create_sample_df(2, 2))
        .first()
        .ks_statistic
        == 0.25
    )
    assert collect_tuples(
        statistics.ks_two_sample(create_sample_df(1), create_sample_df())
    ) == [(1, 0, None, None, None)]


def test_only_last_bin_includes_upper_edge(spark):
    values_df = local_table(
        spark, [(v,) for v in (-1.0, 0.0, 1.0, 3.0, 3.5)], "km DOUBLE"
    )
    histogram_df = statistics.histogram(
        values_df, "km", {"even": statistics.Bins.linear(0.0, 3.0, 3)}
    )
    assert collect_tuples(histogram_df, "bin_index", "frequency") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (None, 2),
    ]


def test_interval_index_finds_covering_intervals_of_any_length(spark):
    rng = Random(2)
    intervals = []
    for name in range(150):
        start = rng.randrange(-3000, 3000)
        length = rng.choice([0, 1, 15, 16, 300, 5000, None])
        intervals.append(
            (name % 2, name, start, None if length is None else start + length)
        )
    ticks = [-2000, 2600, *rng.sample(range(-1999, 2600), 60)]
    probes = [(tick % 2, tick, rng.randint(1, 4)) for tick in ticks]
    schema = "key INT, name INT, from_tick BIGINT, until_tick BIGINT"
    index = IntervalIndex(local_table(spark, intervals, schema), "key", -2000, 2600)
    probes_df = local_table(spark, probes, "key INT, tick BIGINT, wanted INT")
    covering = {
        tick: [
            n
            for k, n, a, b in intervals
            if k == key and a <= tick and (b is None or tick < b)
        ]
        for key, tick, _ in probes
    }
    expected_counts = sorted(
        (tick, len(names)) for tick, names in covering.items() if names
    )
    assert collect_tuples(index.count(probes_df, "n"), "tick", "n") == expected_counts
    expected_first = [
        (t, *pair)
        for _, t, limit in probes
        for pair in enumerate(covering[t][:limit], 1)
    ]
    assert collect_tuples(
        index.first(probes_df, "name"), "tick", "rank", "name"
    ) == sorted(expected_first)


def test_interval_index_ignores_null_keys_null_ticks_and_empty_intervals(spark):
    intervals = [
        (None, 0, 0, None),
        (1, 1, 2, 2),
        (1, 2, 0, 3),
        (1, 2, 0, 3),
        (1, 3, 1, None),
    ]
    schema = "key INT, name INT, from_tick BIGINT, until_tick BIGINT"
    index = IntervalIndex(local_table(spark, intervals, schema), "key", 0, 4)
    probes = [(None, 2, 9), (1, None, 9), (1, 2, 2), (1, 4, 9), (2, 2, 9)]
    probes_df = local_table(spark, probes, "key INT, tick BIGINT, wanted INT")
    assert collect_tuples(index.count(probes_df, "n")) == [(1, 2, 3), (1, 4, 1)]
    first_df = index.first(probes_df, "name")
    assert collect_tuples(first_df, "tick", "rank", "name") == [
        (2, 1, 2),
        (2, 2, 2),
        (4, 1, 3),
    ]


@pytest.mark.parametrize("local_cells", [0, 100])
def test_balancing_matches_row_and_column_totals(spark, local_cells):
    observed = np.array([[4, 1, 0], [2, 9, 0], [0, 0, 0]])
    weight = np.array([[1.0, 1.3, 2.0], [1.2, 1.0, 0.5], [1.0, 1.0, 1.0]])
    cells = [
        (r, c, int(observed[r, c]), float(weight[r, c])) for r, c in np.ndindex(3, 3)
    ]
    cells_df = local_table(
        spark, cells, "r BIGINT, c BIGINT, observed BIGINT, weight DOUBLE"
    )
    balanced_df = balancing.balance(cells_df, "r", "c", local_cells=local_cells)
    flow = np.array(
        [row[2] for row in collect_tuples(balanced_df, "r", "c", "flow")]
    ).reshape(3, 3)
    for axis in (0, 1):
        assert flow.sum(axis) == pytest.approx(observed.sum(axis), rel=1e-10)
    assert np.linalg.matrix_rank(flow / weight, tol=1e-9) == 1


def test_hash_sample_ignores_partitioning_and_respects_row_budget(spark):
    df = spark.range(20_000)
    sample = collect_tuples(hash_sample(df, "id", 0.05, 10**6, seed=42))
    assert 850 < len(sample) < 1150
    assert (
        collect_tuples(hash_sample(df.repartition(7), "id", 0.05, 10**6, seed=42))
        == sample
    )
    smaller_sample = collect_tuples(hash_sample(df, "id", 0.05, 200, seed=42))
    assert 140 < len(smaller_sample) < 260 and set(smaller_sample) < set(sample)


def test_failed_or_null_check_does_not_stop_other_checks(spark):
    checks = [
        Check("rows", "count(*)", "measured > 100"),
        Check("nothing", "max(nullif(id, id))", "measured > 0"),
        Check("median", Quantile("id * 2", 0.5), "measured = 3"),
    ]
    expected = [("median", 3.0, True), ("nothing", None, False), ("rows", 4.0, False)]
    assert collect_tuples(run_checks(spark.range(4), checks)) == expected


def test_enforce_schema_reorders_casts_and_requires_columns(spark):
    df = spark.sql("SELECT '1' AS b, 2 AS a, 3 AS extra")
    assert collect_dicts(enforce_schema(df, "a STRING, b INT")) == [{"a": "2", "b": 1}]
    with pytest.raises(ValueError, match="missing columns: c"):
        enforce_schema(df, "a INT, c INT")
