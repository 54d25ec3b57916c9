"""Tests for source mixing: per-source targets, shard quotas and the sampled output."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbflow.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    permute_indices,
    plan_mix,
    compute_shard_quotas,
)
from kerbflow.llm.queries import assign_weights_round_robin
from kerbflow.operators.frames import local_table
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text

SOURCES = ["web"] * 6 + ["books", "books", "Wiki", None]
ROWS = [(n, generate_text(n, 5 + n % 60), SOURCES[n % 10]) for n in range(600)]
ROWS += [(*row, "web") for row in EDGE_CASE_ROWS] + [(999, "", "empty")]
SMALL_SIZE_OPTIONS = {"block_words": 100, "shard_words": 8000}


@pytest.fixture(scope="module")
def docs(spark):
    return local_table(spark, ROWS, "doc_id BIGINT, text STRING, source STRING")


def count_words(text):
    return len((text or "").encode().split())


def assert_usage_near_target(usage, target):
    """Assert that documents are sampled whole and their sample counts differ by at most one.

    The total may miss the target by at most half the largest document that could be added or
    removed next.
    """
    assert all(sampled_words % size == 0 for size, sampled_words in usage if size)
    sample_counts = [
        (sampled_words // size, size) for size, sampled_words in usage if size
    ] or [(0, 0)]
    min_count = min(sample_counts)[0]
    max_count = max(sample_counts)[0]
    excess = sum(sampled_words for _, sampled_words in usage) - target
    boundary_sizes = [
        size
        for count, size in sample_counts
        if count == (max_count if excess > 0 else min_count)
    ]
    assert max_count - min_count <= 1 and 2 * abs(excess) <= max(boundary_sizes)


@pytest.mark.parametrize(
    ("share", "draws"), [(0.04, 0), (0.34, 3), (0.36, 4), (1.27, 13)]
)
def test_sampling_rounds_to_whole_documents(spark, share, draws):
    rows = [(n, generate_text(n, 10), "web") for n in range(10)]
    docs = local_table(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    sampled_rows = mix_sources(docs, {"web": 1}, share=share).collect()
    assert [row.taken for row in sampled_rows] == [10] * draws
    assert {row[:3] for row in sampled_rows} <= set(rows)


def test_excess_over_cap_is_redistributed():
    assert compute_capped_targets([10, 60, 930, 0], [5, 2, 1, 5], 1, 3) == [
        30,
        180,
        790,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [3, 1, 0], 0.5, 3) == [
        112.5,
        37.5,
        0,
    ]
    assert compute_capped_targets([10, 10], [1, 1], 10, 3) == [30, 30]


def test_shard_quotas_sum_exactly_and_match_random_shuffle_variance():
    quotas = np.array([60_000, 0, 30_000, 10_000, 3])
    num_shards = 201
    offsets, shard_quotas = map(
        np.array,
        zip(
            *(compute_shard_quotas(quotas, num_shards, n, 1) for n in range(num_shards))
        ),
    )
    assert (shard_quotas.sum(axis=0) == quotas).all() and np.ptp(
        shard_quotas.sum(axis=1)
    ) <= 1
    assert (offsets == shard_quotas.cumsum(axis=0) - shard_quotas).all()
    assert shard_quotas[:, 0].var() == pytest.approx(
        quotas.sum() / num_shards * 0.6 * 0.4, rel=0.3
    )


@pytest.mark.parametrize("size", [1, 2, 17, 1000])
def test_blocks_are_permuted(size):
    permuted = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 5, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(size)) and (
        size < 3 or permuted != sorted(permuted)
    )


def test_every_source_meets_its_target(docs):
    weights = assign_weights_round_robin(docs)
    assert weights == {"Wiki": 5, "books": 2, "empty": 1, "web": 5, None: 2}
    usage = plan_mix(docs, weights, **SMALL_SIZE_OPTIONS).usage().collect()
    assert Counter(row[:2] for row in usage) == Counter(
        (i, count_words(text)) for i, text, _ in ROWS
    )
    by_source = defaultdict(list)
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert_usage_near_target(
            [(row.size, row.taken) for row in rows], rows[0].target
        )
    targets = {source: rows[0].target for source, rows in by_source.items()}
    assert targets["Wiki"] == 3 * by_source["Wiki"][0].source_size
    assert targets["web"] / targets["books"] == pytest.approx(2.5)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))


def test_mix_matches_plan_regardless_of_partitioning(docs):
    weights = {"web": 1, "books": 2, None: 1}
    mixed_df = mix_sources(docs, weights, **SMALL_SIZE_OPTIONS)
    rows = mixed_df.collect()
    planned_words = Counter()
    for row in plan_mix(docs, weights, **SMALL_SIZE_OPTIONS).usage().collect():
        planned_words[row.doc_id] += row.taken
    rows_by_shard = defaultdict(list)
    for row in rows:
        assert count_words(row.text) == row.taken and row.source != "Wiki"
        planned_words[row.doc_id] -= row.taken
        rows_by_shard[row.shard].append(row)
    assert not any(planned_words.values()) and len(rows_by_shard) > 5
    for shard_rows in rows_by_shard.values():
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert {row.source for row in shard_rows} == weights.keys()
    assert collect_multiset(
        mix_sources(docs.repartition(7), weights, **SMALL_SIZE_OPTIONS)
    ) == Counter(map(tuple, rows))
    assert collect_multiset(
        mix_sources(docs, weights, seed=1, **SMALL_SIZE_OPTIONS)
    ) != Counter(map(tuple, rows))
