"""Convert texts to sets of word shingles, ranked by document frequency across the corpus."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    to_list_array,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from kerbflow.llm.blocks import Batches, map_text_batches, iter_text_blocks
from kerbflow.llm.packets import (
    PACKET_SCHEMA,
    SKEW_SAMPLE_FRACTION,
    find_hot_keys,
    partition_into_packets,
    map_shards,
    estimate_shard_count,
)
from kerbflow.llm.words import NON_SPACE, Words, hash_ngrams
from kerbflow.operators.frames import with_columns

# Bytes of input text per shard when counting shingles.
SHARD_BYTES = 12 << 20

_DIGEST_BYTES = 16
DIGEST = f"substring(unhex(sha2(coalesce(string(text), ''), 256)), 1, {_DIGEST_BYTES})"

_HASH_BITS = 57
_MAX_FREQUENCY_RANK = 63


def shingle_sets(
    docs: DataFrame, width: int, probed_share: float = SKEW_SAMPLE_FRACTION
) -> DataFrame:
    """Return the ``digest``, shingle set ``size`` and ``tokens`` of each distinct text with words.

    A token encodes a shingle shared with other texts. Its low bits hold the hash and its high bits
    increase with document frequency, so ascending order puts the rarest first. Hot shingles are
    salted across all shards to avoid skew, since they sort last regardless of their exact count.
    """
    texts = docs.selectExpr("string(text) AS text")
    shards = estimate_shard_count(texts, SHARD_BYTES)

    def extract_shingle_keys(batches: Batches) -> Batches:
        for block in _deduplicate_texts(batches):
            yield pa.record_batch({"key": _extract_shingles(block["text"], width)[0]})

    sample = with_columns(texts.sample(probed_share, seed=0), digest=DIGEST)
    hot_keys = find_hot_keys(
        map_text_batches(sample, extract_shingle_keys, "key BIGINT"), shards
    )
    partition_fn = partial(
        _partition_shingles, width=width, shards=shards, crowded=hot_keys
    )
    packets = map_text_batches(
        with_columns(texts, digest=DIGEST), partition_fn, PACKET_SCHEMA
    )
    rank_fn = partial(_rank_shingles, shards=shards, crowded=hot_keys)
    ranked = map_shards(packets, shards, rank_fn, PACKET_SCHEMA)
    return map_shards(
        ranked,
        shards,
        _build_shingle_sets,
        "digest BINARY, size BIGINT, tokens ARRAY<BIGINT>",
    )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their row indices."""
    words = Words.of(texts, NON_SPACE)
    word_counts = words.counts
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = (
        hash_ngrams(padded, width)[ranges(offsets[:-1], shingle_counts)]
        >> 64 - _HASH_BITS
    )
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    rows = lengths_to_parent_indices(shingle_counts)
    distinct_indices, _ = find_runs(rows, shingles)
    return shingles[distinct_indices].view(np.int64), rows[distinct_indices]


def _deduplicate_texts(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        _, first_indices = np.unique(
            block["digest"].dictionary_encode().indices, return_index=True
        )
        yield block.take(first_indices)


def _partition_shingles(
    batches: Batches, width: int, shards: int, crowded: np.ndarray
) -> Batches:
    """Partition shingles across the shards, tagged with both halves of their text's digest.

    The first shingle of each text also stores the set size.
    """
    for block in _deduplicate_texts(batches):
        digest_hi, digest_lo = (
            flatten_strings(block["digest"])[0].view(np.int64).reshape(-1, 2).T
        )
        shingles, rows = _extract_shingles(block["text"], width)
        run_starts, run_lengths = find_runs(rows)
        set_sizes = np.zeros(len(rows), np.int32)
        set_sizes[run_starts] = run_lengths
        routes = (shingles + digest_hi[rows] * np.isin(shingles, crowded)) % shards
        yield partition_into_packets(
            [digest_hi[rows], digest_lo[rows], set_sizes, shingles], routes, shards
        )


def _rank_shingles(
    *columns: np.ndarray, shards: int, crowded: np.ndarray
) -> pa.RecordBatch:
    """Rank a shard's shingles by distinct text count and repartition the shared ones by text."""
    digest_hi, digest_lo, set_sizes, shingles = columns
    # A text's shingles strictly increase, so a non-increase separates consecutive copies of it.
    run_starts, run_lengths = find_runs(
        digest_hi, digest_lo, np.cumsum(np.diff(shingles, prepend=-1) <= 0)
    )
    digest_order = np.lexsort([digest_lo[run_starts], digest_hi[run_starts]])
    distinct_runs = digest_order[
        find_runs(
            digest_hi[run_starts[digest_order]], digest_lo[run_starts[digest_order]]
        )[0]
    ]
    indices = ranges(run_starts[distinct_runs], run_lengths[distinct_runs])

    shingles = shingles[indices]
    order = shingles.argsort()
    _, doc_freqs = find_runs(shingles[order])
    ranks = np.empty(len(shingles), np.int8)
    ranks[order] = (
        np.minimum(3 * np.log2(doc_freqs), _MAX_FREQUENCY_RANK)
        .astype(np.int8)
        .repeat(doc_freqs)
    )
    ranks[np.isin(shingles, crowded)] = _MAX_FREQUENCY_RANK
    output_indices = np.flatnonzero(ranks + set_sizes[indices])
    digest_hi, digest_lo, set_sizes, shingles = (
        column[indices[output_indices]] for column in columns
    )
    ranks = ranks[output_indices].astype(np.int64)
    tokens = np.where(ranks, ranks << _HASH_BITS | shingles, 0)
    return partition_into_packets(
        [digest_hi, digest_lo, set_sizes, tokens], digest_hi % shards, shards
    )


def _build_shingle_sets(*columns: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort(columns[:2])
    digest_hi, digest_lo, set_sizes, tokens = (column[order] for column in columns)
    run_starts, _ = find_runs(digest_hi, digest_lo)
    digests = (
        np.column_stack([digest_hi[run_starts], digest_lo[run_starts]])
        .view(np.uint8)
        .ravel()
    )
    digests = unflatten_strings(digests, np.arange(len(run_starts) + 1) * _DIGEST_BYTES)
    return pa.record_batch(
        {
            "digest": digests.cast(pa.binary()),
            "size": np.add.reduceat(set_sizes, run_starts),
            "tokens": to_list_array(
                tokens[tokens > 0], np.add.reduceat(tokens > 0, run_starts)
            ),
        }
    )
