"""Test the executor-side algorithms against naive reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import packets
from kerbflow.llm.arrays import merge_spans
from kerbflow.llm.blocks import iter_text_blocks
from kerbflow.llm.fm_index import FmIndex
from kerbflow.llm.jaccard_join import hamming_lower_bound
from kerbflow.llm.packets import (
    PACKET_SCHEMA,
    partition_into_packets,
    serialize_packets,
    map_shards,
    deserialize_packets,
)
from kerbflow.llm.suffix_sorting import build_suffix_array
from kerbflow.llm.words import ALPHANUMERIC, NON_SPACE, Words

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aAbé\x00 \n\x1c.", max_size=40), max_size=6))
def test_tokenizes_and_hashes_words(texts):
    for word_bytes, pattern in (
        (NON_SPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[a-z\x80-\xff]+"),
    ):
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        tokens = sum(expected, [])
        words = Words.of(
            pa.array(["skipped", *texts], pa.string()).slice(1), word_bytes
        )
        assert words.counts.tolist() == list(map(len, expected))
        assert words.strings().to_pylist() == tokens
        hashes = words.hashes().tolist()
        assert (
            len(set(zip(tokens, hashes, strict=True)))
            == len(set(tokens))
            == len(set(hashes))
        )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 1, 1, 2, 255]), st.booleans()), max_size=150
    ),
    st.integers(1, 30),
)
def test_two_stage_suffix_sorting(flagged_bytes, depth):
    text = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array([flag for _, flag in flagged_bytes], bool)
    suffix_array, lcp = build_suffix_array(np.frombuffer(text, np.uint8), mask, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == np.flatnonzero(mask).tolist()
    assert prefixes == sorted(prefixes)
    for previous, current, length in zip(prefixes, prefixes[1:], lcp[1:], strict=False):
        assert length == max(n for n in range(depth + 1) if previous[:n] == current[:n])


@hypothesis_settings
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=5), max_size=6),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    lengths = np.array(list(map(len, phrases)), np.int64)
    symbols = np.array(sum(phrases, []), np.int64)
    starts = lengths.cumsum() - lengths
    matches = FmIndex(np.array(text, np.int32), 5).find(symbols, starts, lengths)
    assert sorted(zip(*matches, strict=True)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@hypothesis_settings
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_hamming_lower_bound_never_overestimates(left, right):
    bounds = [
        hamming_lower_bound(sorted(left), sorted(right), depth) for depth in range(8)
    ]
    assert bounds == sorted(bounds) and bounds[-1] == len(left ^ right)


def test_merges_overlapping_and_adjacent_spans_per_row():
    spans = [(0, 8, 12), (0, 0, 5), (1, 4, 6), (0, 2, 3), (0, 5, 7), (0, 9, 10)]
    merged = merge_spans(*np.array(spans).T)
    assert np.column_stack(merged).tolist() == [[0, 0, 7], [0, 8, 12], [1, 4, 6]]


def test_packets_round_trip():
    extremes = np.array([-(2**63), *range(-5, 5), 2**63 - 1])
    columns = [np.arange(300_000) % 70_000, np.zeros(9, int), extremes, extremes[::-1]]
    columns += [extremes / 3, extremes[:0], pa.array([b"ab", b"", b"c" * 300])]
    [deserialized] = deserialize_packets([serialize_packets([(7, columns)])])
    assert [column.tolist() for column in deserialized] == [
        column.tolist() for column in columns
    ]


@pytest.mark.parametrize("fan_out", [3, 512])
def test_routes_records_to_shards_regardless_of_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)

    def to_packets(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield partition_into_packets(
                [ids, batch["id"].cast(pa.string())], ids % 11, 11
            )

    def to_record_batch(ids, texts):
        return pa.record_batch({"id": ids, "text": texts.cast(pa.string())})

    packets_df = spark.range(500, numPartitions=5).mapInArrow(to_packets, PACKET_SCHEMA)
    sharded_df = map_shards(packets_df, 11, to_record_batch, "id BIGINT, text STRING")
    rows = sharded_df.selectExpr("*", "spark_partition_id()").collect()
    assert sorted(rows) == [(n, str(n), n % 11) for n in range(500)]


def test_blocks_split_on_row_boundaries():
    batch = pa.record_batch({"text": ["aaa", None, "bbb", "c" * 50, "d"]})
    blocks = iter_text_blocks([batch, batch.slice(0, 0)], block_bytes=5)
    assert [len(block) for block in blocks] == [3, 1, 1]
