"""Exact substring deduplication: remove text that already appears in an earlier document.

A *window* is a fixed-length byte substring starting at any position. Identical windows must end up
in the same suffix array, so each is partitioned by its *minimiser*, the minimum hash of its 16-byte
substrings. Adjacent windows usually share a minimiser and are shuffled together as one *segment*.
Each shard sorts the suffixes of its segments, where identical windows appear as runs of long common
prefixes. Hashes are used only for partitioning; all matches are decided by comparing bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    remove_spans,
    flatten_strings,
    to_list_array,
    merge_spans,
    mix,
    sliding_uint64_view,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from kerbflow.llm.blocks import (
    Batches,
    map_text_batches,
    iter_text_blocks,
    with_block_columns,
)
from kerbflow.llm.packets import (
    PACKET_SCHEMA,
    SKEW_SAMPLE_FRACTION,
    Column,
    group_indices_by_shard,
    find_hot_keys,
    partition_into_packets,
    map_shards,
    estimate_shard_count,
)
from kerbflow.llm.suffix_sorting import build_suffix_array
from kerbflow.llm.tables import attach
from kerbflow.workspace import materialize_to_parquet

WINDOW_BYTES = 50

# Bytes of input text per shard. A shard sorts its windows in parts that fit in the CPU cache.
SHARD_BYTES = 8 << 20
_PARTS_PER_SHARD = 64
_SEGMENTS_PER_SORT = 4096

_MINIMISER_BYTES = 16
_SEGMENT_WINDOWS = 128
_HASH_CHUNK_SIZE = 1 << 16

_SPANS_SCHEMA = "removed_spans ARRAY<STRUCT<start: INT, end: INT>>"
_DOCUMENT_KEY = {
    "rank": f"coalesce(bigint(doc_id), {2**63 - 1})",
    "text_hash": "xxhash64(string(text))",
}


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    probed_share: float = SKEW_SAMPLE_FRACTION,
) -> DataFrame:
    """Remove each UTF-8 byte inside a ``window`` that also occurs under a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (the maximal removed spans as half-open byte
    ranges) and ``kept`` (the remaining bytes). ``kept`` is binary because a span may end inside a
    character. Matches never cross document boundaries and are computed on the original input.

    Null texts are treated as empty and null IDs sort last. Rows with the same ID, including
    duplicate rows, are not deduplicated against each other, nor are repeats within one text.
    ``probed_share`` is the sample fraction for skew detection and affects only load balancing.
    """
    if window < _MINIMISER_BYTES:
        raise ValueError(f"a window must have at least {_MINIMISER_BYTES} bytes")
    key_exprs = (f"{sql} AS {name}" for name, sql in _DOCUMENT_KEY.items())
    texts = docs.selectExpr(*key_exprs, "string(text) AS text").filter(
        f"octet_length(text) >= {window}"
    )
    shards = estimate_shard_count(texts, SHARD_BYTES)
    hot_keys = _find_hot_minimisers(texts.sample(probed_share, seed=0), window, shards)
    partition_fn = partial(
        _partition_segments, window=window, shards=shards, crowded=hot_keys
    )
    # Map-side deduplication depends on each block's rows, so task retries must see the same order.
    packets = map_text_batches(
        texts.sortWithinPartitions(*_DOCUMENT_KEY), partition_fn, PACKET_SCHEMA
    )
    search_fn = partial(_search_shard, window=window, shards=shards)
    matches = map_shards(packets, shards, search_fn, PACKET_SCHEMA)
    spans = map_shards(
        matches,
        shards,
        _group_spans_by_document,
        f"rank BIGINT, text_hash BIGINT, {_SPANS_SCHEMA}",
    )
    return with_block_columns(
        attach(docs, materialize_to_parquet(spans, "repeated-spans"), **_DOCUMENT_KEY),
        f"n_bytes BIGINT, n_removed BIGINT, {_SPANS_SCHEMA}, kept BINARY",
        _remove_block_spans,
    )


@dataclass(frozen=True)
class _Segments:
    """Runs of windows in a block's ``data``, each with a start, window count and partition key."""

    data: np.ndarray
    window: int
    starts: np.ndarray
    counts: np.ndarray
    routes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, window: int) -> _Segments:
        """Split texts wherever the minimiser changes. Each must be at least one window long."""
        minimisers = _compute_minimisers(data, window)
        is_boundary = np.concatenate(
            [[True], minimisers[1:] != minimisers[:-1], [True]]
        )
        start_limits = offsets[1:] - window + 1
        is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        first, last = np.searchsorted(boundaries, [offsets[:-1], start_limits])
        valid_indices = ranges(first, last - first)
        starts = boundaries[valid_indices]
        segments = cls(
            data,
            window,
            starts,
            boundaries[valid_indices + 1] - starts,
            minimisers[starts],
        )
        return segments.divided(_SEGMENT_WINDOWS)

    @property
    def sizes(self) -> np.ndarray:
        return self.counts + self.window - 1

    def only(self, indices: np.ndarray) -> _Segments:
        return replace(
            self,
            starts=self.starts[indices],
            counts=self.counts[indices],
            routes=self.routes[indices],
        )

    def divided(self, max_windows: int | np.ndarray) -> _Segments:
        """Split the segments so that each has at most ``max_windows`` windows."""
        split_counts = -(-self.counts // max_windows)
        parent_indices = lengths_to_parent_indices(split_counts)
        max_windows = np.broadcast_to(max_windows, split_counts.shape)[parent_indices]
        split = self.only(parent_indices)
        offsets = ranges(0, split_counts) * max_windows
        counts = np.minimum(split.counts - offsets, max_windows)
        return replace(split, starts=split.starts + offsets, counts=counts)

    def scattered(self, crowded: np.ndarray) -> _Segments:
        """Rekey each window of the hot minimisers in ``crowded`` by a hash of all its bytes."""
        is_hot = np.isin(self.routes, crowded)
        if not is_hot.any():
            return self
        split = self.divided(np.where(is_hot, 1, self.counts))
        hot_indices = np.flatnonzero(np.isin(split.routes, crowded))
        hashes = np.zeros(len(hot_indices), np.uint64)
        for offset in (*range(0, self.window - 8, 8), self.window - 8):
            hashes = mix(
                hashes
                + sliding_uint64_view(self.data)[split.starts[hot_indices] + offset]
            )
        split.routes[hot_indices] = hashes >> 32
        return split

    def strings(self) -> pa.Array:
        """Copy the bytes of each segment out of the block using Arrow string views."""
        views = np.zeros((len(self.starts), 4), np.uint32)
        views[:, 0], views[:, 3] = self.sizes, self.starts
        views[:, 1] = sliding_uint64_view(self.data)[self.starts]
        buffers = [None, pa.py_buffer(views), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary_view(), len(views), buffers).cast(
            pa.large_binary()
        )


def _compute_minimisers(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the minimiser of the window at each position."""
    hashes_per_window = window - _MINIMISER_BYTES + 1
    chunks = []
    for start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        half_hashes = (
            sliding_uint64_view(data[start : start + _HASH_CHUNK_SIZE + window - 1])
            * GOLDEN_RATIO_64
        )
        half_hashes ^= half_hashes >> 32
        min_hashes = (
            ((half_hashes[:-8] * GOLDEN_RATIO_64 + half_hashes[8:]) * GOLDEN_RATIO_64)
            >> 32
        ).astype(np.uint32)
        covered = 1
        while step := min(covered, hashes_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        chunks.append(min_hashes)
    return np.concatenate(chunks)


def _find_hot_minimisers(sample: DataFrame, window: int, shards: int) -> np.ndarray:
    def extract_distinct_segment_keys(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            segments = _Segments.of(*flatten_strings(block["text"]), window)
            group_ids = segments.strings().dictionary_encode().indices.to_numpy()
            _, first_indices = np.unique(group_ids, return_index=True)
            yield pa.record_batch(
                {"key": segments.routes[first_indices].astype(np.int64)}
            )

    sampled_keys = map_text_batches(sample, extract_distinct_segment_keys, "key BIGINT")
    return find_hot_keys(sampled_keys, shards).astype(np.uint32)


def _min_rank_by_group(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum rank for each group ID."""
    min_ranks = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return min_ranks


def _partition_segments(
    batches: Batches, window: int, shards: int, crowded: np.ndarray
) -> Batches:
    for block in iter_text_blocks(batches):
        distinct_rows, _ = find_runs(
            block["rank"].to_numpy(), block["text_hash"].to_numpy()
        )
        yield from _partition_block_segments(
            block.take(distinct_rows), window, shards, crowded
        )


def _partition_block_segments(
    block: pa.RecordBatch, window: int, shards: int, crowded: np.ndarray
) -> Batches:
    """Partition a block's segments across the shards.

    Segments that also occur in an earlier document of the block are deduplicated map-side, so a
    passage is shuffled once per block however often it repeats. These resolved spans are sent
    without their bytes, under a reserved part ID, and are partitioned by position.
    """
    ranks = block["rank"].to_numpy()
    text_hashes = block["text_hash"].to_numpy()
    data, offsets = flatten_strings(block["text"])

    def find_rows(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, positions, side="right") - 1

    def locate_in_documents(positions: np.ndarray) -> list[np.ndarray]:
        rows = find_rows(positions)
        return [ranks[rows], text_hashes[rows], positions - offsets[rows]]

    segments = _Segments.of(data, offsets, window)
    rows = find_rows(segments.starts)
    group_ids = segments.strings().dictionary_encode().indices.to_numpy()
    is_duplicate = ranks[rows] > _min_rank_by_group(group_ids, ranks[rows])[group_ids]

    duplicates = segments.only(is_duplicate)
    _, starts, ends = merge_spans(
        rows[is_duplicate], duplicates.starts, duplicates.starts + duplicates.sizes
    )
    resolved = [
        ends - starts,
        np.full(len(starts), _PARTS_PER_SHARD),
        pa.repeat(b"", len(starts)),
    ]
    yield partition_into_packets(
        [*locate_in_documents(starts), *resolved],
        mix(starts ^ ranks[0]) % shards,
        shards,
    )

    unresolved = segments.only(~is_duplicate).scattered(crowded)
    routes, part_ids = np.divmod(mix(unresolved.routes), _PARTS_PER_SHARD)
    yield partition_into_packets(
        [
            *locate_in_documents(unresolved.starts),
            unresolved.sizes,
            part_ids,
            unresolved.strings(),
        ],
        routes % shards,
        shards,
    )


def _search_shard(*columns: Column, window: int, shards: int) -> pa.RecordBatch:
    """Find the duplicate spans in a shard's segments and repartition them by document."""
    ranks, text_hashes, offsets, sizes, part_ids, segments = columns
    resolved = np.flatnonzero(part_ids == _PARTS_PER_SHARD)
    matches = [(resolved, np.zeros_like(resolved), sizes[resolved])]
    unresolved = np.flatnonzero(part_ids < _PARTS_PER_SHARD)
    num_buckets = min(len(unresolved) // _SEGMENTS_PER_SORT + 1, _PARTS_PER_SHARD)
    for _, bucket_indices in group_indices_by_shard(part_ids[unresolved] % num_buckets):
        indices = unresolved[bucket_indices]
        match_indices, starts, ends = _find_segment_repeats(
            segments.take(indices), ranks[indices], window
        )
        matches.append((indices[match_indices], starts, ends))
    indices, starts, ends = map(np.concatenate, zip(*matches, strict=True))
    run_starts, run_lengths = find_runs(ranks, text_hashes)
    doc_indices = run_starts.repeat(run_lengths)[indices]
    doc_indices, starts, ends = merge_spans(
        doc_indices, offsets[indices] + starts, offsets[indices] + ends
    )
    ranks = ranks[doc_indices]
    text_hashes = text_hashes[doc_indices]
    return partition_into_packets(
        [ranks, text_hashes, starts, ends], mix(ranks ^ text_hashes) % shards, shards
    )


def _group_spans_by_document(*columns: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort(columns[:2])
    ranks, text_hashes, starts, ends = (column[order] for column in columns)
    run_starts, run_lengths = find_runs(ranks, text_hashes)
    rows, *bounds = merge_spans(lengths_to_parent_indices(run_lengths), starts, ends)
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    return pa.record_batch(
        {
            "rank": ranks[run_starts],
            "text_hash": text_hashes[run_starts],
            "removed_spans": to_list_array(spans, np.bincount(rows)),
        }
    )


def _find_duplicate_windows(segments: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Return the segment index, offset and group ID of each window that occurs more than once.

    Identical windows share a group ID. They are adjacent suffix array entries whose common prefix
    covers a full window.
    """
    text, offsets = flatten_strings(segments)
    counts = np.diff(offsets) - window + 1
    run_lengths = np.column_stack([counts, np.full(len(counts), window - 1)]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    suffix_array, lcp = build_suffix_array(text, is_window_start, window)

    equals_previous = np.append(lcp == window, False)
    duplicates = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    group_ids = np.cumsum(~equals_previous[duplicates]) - 1
    position_order = np.argsort(suffix_array[duplicates])
    positions = suffix_array[duplicates][position_order]
    segment_indices = np.searchsorted(offsets, positions, side="right") - 1
    return (
        segment_indices,
        positions - offsets[segment_indices],
        group_ids[position_order],
    )


def _find_segment_repeats(
    segments: pa.Array, ranks: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each span that also occurs at a lower rank.

    Segments are dictionary-encoded so that each distinct one enters the suffix array once. Its
    lowest-ranked occurrences are checked window by window; all others are duplicates in full.
    """
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ranks = _min_rank_by_group(codes, ranks)
    window_codes, offsets, group_ids = _find_duplicate_windows(
        encoded.dictionary, window
    )
    window_ranks = min_ranks[window_codes]
    is_duplicate_window = (
        window_ranks > _min_rank_by_group(group_ids, window_ranks)[group_ids]
    )
    counts_by_code = np.bincount(
        window_codes[is_duplicate_window], minlength=len(min_ranks)
    )

    is_duplicate = ranks > min_ranks[codes]
    duplicates = np.flatnonzero(is_duplicate)
    window_counts = np.where(is_duplicate, 0, counts_by_code[codes])
    starts = offsets[is_duplicate_window][
        ranges(lengths_to_offsets(counts_by_code)[codes], window_counts)
    ]
    return (
        np.concatenate([duplicates, lengths_to_parent_indices(window_counts)]),
        np.concatenate([np.zeros_like(duplicates), starts]),
        np.concatenate(
            [np.diff(flatten_strings(segments)[1])[duplicates], starts + window]
        ),
    )


def _remove_block_spans(block: pa.RecordBatch) -> tuple:
    spans = block["removed_spans"].fill_null([])
    rows = spans.value_parent_indices().to_numpy()
    starts, ends = (bound.to_numpy() for bound in spans.flatten().flatten())
    return (
        np.diff(flatten_strings(block["text"])[1]),
        np.bincount(rows, ends - starts, len(block)).astype(np.int64),
        spans,
        remove_spans(block["text"], rows, starts, ends),
    )
