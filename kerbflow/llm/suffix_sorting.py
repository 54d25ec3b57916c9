"""Two-stage suffix sorting (Itoh and Tanaka 1999, Ko and Aluru 2003) within a single task.

Only S-type suffixes (those smaller than their successors) are sorted by direct comparison. The
order of the remaining L-type suffixes is induced in one scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np

from kerbflow.llm.arrays import lengths_to_offsets, sliding_uint64_view


def build_suffix_array(
    text: np.ndarray, mask: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes selected by ``mask`` by their first ``depth`` bytes.

    Returns the suffix array and the LCP array: the length of each suffix's longest common prefix
    with the previous one, capped at ``depth``. The text is treated as zero-padded at the end.
    """
    padding = depth + 16
    text = np.concatenate([text, np.zeros(padding, np.uint8)])
    mask = np.concatenate([mask, np.zeros(padding, bool)])
    is_l_type = _l_type_mask(text)
    included = _include_successors(mask, is_l_type)
    s_suffixes = _sort_directly(text, np.flatnonzero(included & ~is_l_type), depth)
    suffix_array = _induced_sort(text, s_suffixes, included & is_l_type)
    suffix_array = suffix_array[mask[suffix_array]]
    return suffix_array, _compute_lcp_array(text, suffix_array, depth)


def _l_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag suffixes larger than their successor. A run of equal bytes takes its last one's type."""
    is_l_type = np.append(text[:-1] > text[1:], False)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=len(text) + 1) > 1)
    is_l_type[ties] = np.repeat(
        is_l_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_l_type


def _include_successors(mask: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
    """Extend ``mask`` with the successors needed to induce the selected suffixes."""
    included = mask.copy()
    missing = np.flatnonzero(included[:-1] & is_l_type[:-1] & ~included[1:]) + 1
    while len(missing):
        included[missing] = True
        missing = missing[is_l_type[missing] & ~included[missing + 1]] + 1
    return included


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes at a time, refining only those that are still tied.

    Each suffix's tie group, next bytes and index are packed into one integer key, since plain
    integers sort several times faster than other types.
    """
    uint64_view = sliding_uint64_view(text)
    suffix_array = positions.copy()
    slots = np.arange(len(positions))
    group_ids = np.zeros(len(positions), np.uint64)
    offset = 0
    while len(slots) > 1 and offset < depth:
        index_bits = len(slots).bit_length()
        text_bits = (64 - index_bits - int(group_ids[-1]).bit_length()) // 8 * 8
        keys = uint64_view[offset:][positions].byteswap(inplace=True)
        keys >>= 64 - text_bits
        keys |= group_ids << text_bits
        keys <<= index_bits
        keys |= np.arange(len(slots), dtype=np.uint64)
        keys.sort()
        suffix_array[slots] = positions = positions[
            (keys & ((1 << index_bits) - 1)).view(np.int64)
        ]
        keys >>= index_bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, positions = slots[tied], positions[tied]
        group_ids = np.cumsum(is_boundary[tied], dtype=np.uint64)
        offset += text_bits // 8
    return suffix_array


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, l_mask: np.ndarray
) -> np.ndarray:
    """Scan the buckets in order, inserting each suffix's predecessor if it is in ``l_mask``.

    Within a bucket, the induced L-type suffixes precede the directly sorted S-type suffixes.
    """
    s_offsets = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
    l_offsets = lengths_to_offsets(
        np.bincount(text[np.flatnonzero(l_mask)], minlength=256)
    )
    bucket_offsets = s_offsets + l_offsets
    suffix_array = np.empty(bucket_offsets[-1], np.int64)
    bucket_heads = bucket_offsets[:-1].copy()

    def insert_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes - 1
        predecessors = predecessors[np.flatnonzero(l_mask[predecessors])]
        first_bytes = text[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        bucket_heads[:] += counts
        slots = np.repeat(bucket_heads - counts.cumsum(), counts) + np.arange(
            len(predecessors)
        )
        suffix_array[slots] = predecessors[first_bytes.argsort(kind="stable")]

    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            insert_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        s_bucket = s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]
        suffix_array[scan_start : bucket_offsets[byte + 1]] = s_bucket
        insert_predecessors(s_bucket)
    return suffix_array


def _compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    uint64_view = sliding_uint64_view(text)

    def count_matching_bytes(xor: np.ndarray) -> np.ndarray:
        return np.bitwise_count(~xor & (xor - 1)) >> 3

    prefixes = uint64_view[suffix_array]
    lcp = np.zeros(len(suffix_array), np.int32)
    lcp[1:] = count_matching_bytes(prefixes[1:] ^ prefixes[:-1])
    unresolved = np.flatnonzero(lcp == 8)
    for offset in range(8, depth, 8):
        shifted = uint64_view[offset:]
        match_lengths = count_matching_bytes(
            shifted[suffix_array[unresolved]] ^ shifted[suffix_array[unresolved - 1]]
        )
        lcp[unresolved] += match_lengths
        unresolved = unresolved[match_lengths == 8]
    return np.minimum(lcp, depth)
