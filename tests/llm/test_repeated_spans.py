"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import repeated_spans
from kerbflow.llm.packets import deserialize_packets
from kerbflow.llm.queries import repeated_span_report
from kerbflow.llm.repeated_spans import remove_repeated_spans
from kerbflow.llm.tables import load
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    replace_random_words,
    create_documents_df,
)


def remove_spans_reference(rows, window):
    """Yield (doc_id, byte count, removed byte count, removed spans, retained bytes) per row."""
    texts = [
        (math.inf if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    first_seen = {}
    for rank, _, data in sorted(texts, key=lambda row: row[0]):
        for start in range(len(data) - window + 1):
            first_seen.setdefault(data[start : start + window], rank)
    for rank, doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_seen[data[start : start + window]] < rank:
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), spans, retained_bytes


def corpus():
    rng = random.Random(5)
    passage = generate_text(50, 30)
    texts = [
        replace_random_words(generate_text(n % 5, 100), n, n % 7) for n in range(30)
    ]
    texts += [
        generate_text(100 + n, n) + passage[n % 9 : 40 + n] + generate_text(200 + n, 9)
        for n in range(60)
    ]
    texts += ["x" * n for n in (49, 50, 51, 700)] + [
        "ab" * 400,
        "ba" * 30,
        "\0" * 60,
        "\0" * 70,
    ]
    texts += ["".join(rng.choices(["a" * 11, "ab", "é", "è"], k=60)) for _ in range(40)]
    halves = "0123456789" * 2 + "ABCDEFGHIJ" * 2, "KLMNOPQRST" * 4
    texts += [*halves, "".join(halves), generate_text(60, 20) * 3]
    return [
        *zip(rng.sample(range(800), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("window", "partitions", "probed"), [(50, 7, 0.0), (50, 1, 1.0), (19, 3, 1.0)]
)
def test_span_removal_matches_brute_force(spark, window, partitions, probed):
    result_df = remove_repeated_spans(
        create_documents_df(spark, corpus(), partitions), window, probed
    )
    assert collect_multiset(result_df.drop("text")) == Counter(
        remove_spans_reference(corpus(), window)
    )


def test_line_shared_by_all_documents_does_not_skew_shards(spark):
    line = "this line of forty bytes is in each text"
    rows = [
        (n, f"{n * 7919 % 10**5:05}{n:05}{line}{n:05}{n * 31:05}") for n in range(2000)
    ]
    docs = create_documents_df(spark, rows)
    hot_minimisers = repeated_spans._find_hot_minimisers(docs, 50, shards=40)
    ids, texts = zip(*rows, strict=True)
    block = pa.record_batch({"rank": ids, "text_hash": ids, "text": texts})

    def get_max_shard_fraction(hot_minimisers):
        packets = deserialize_packets(
            repeated_spans._partition_block_segments(block, 50, 40, hot_minimisers)
        )
        shard_sizes = [columns[-1].nbytes for columns in packets]
        return max(shard_sizes) / sum(shard_sizes)

    assert (
        get_max_shard_fraction(np.array([])) > 0.3
        and get_max_shard_fraction(hot_minimisers) < 0.06
    )
    result_df = remove_repeated_spans(docs, probed_share=1.0).drop("text")
    assert collect_multiset(result_df) == Counter(remove_spans_reference(rows, 50))


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (*doc_stats, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *doc_stats, spans, retained_bytes in remove_spans_reference(rows, 50)
    )
    assert collect_multiset(repeated_span_report(spark, sample_dir)) == expected
