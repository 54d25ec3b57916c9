"""A task-local FM-index (Ferragina and Manzini 2000) over a sequence of integer symbols.

Searches are vectorised across all queries.
"""

from __future__ import annotations

import numpy as np

from kerbflow.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges

# Suffix array sampling interval, in text positions. Other positions are recovered by LF-mapping.
SAMPLE_INTERVAL = 16


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class _WaveletTree:
    """A wavelet tree whose nodes share one bit vector per level, left children first."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = symbols & 1 << level != 0
            left = symbols.compress(~bits)
            right = symbols.compress(bits)
            self._levels.append((_RankBitVector(bits), len(left)))
            symbols = np.concatenate([left, right])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones = bits.ones_before(positions)
            positions = np.where(
                symbols & 1 << level, n_zeros + n_ones, positions - n_ones
            )
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros_like(positions)
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_set = bits.at(positions)
            n_ones = bits.ones_before(positions)
            symbols += is_set << level
            positions = np.where(is_set, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """An FM-index over a text with symbols in the range ``[1, alphabet_size)``."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = sort_suffixes(text)
        self._length = len(text)
        self._smaller = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        self._transform = _WaveletTree(text[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for non-empty slices of ``symbols``; return each match's query index and position."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._length)
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            query_symbols = symbols[starts[active] + lengths[active] - step]
            for bound in (low, high):
                bound[active] = self._smaller[query_symbols] + self._transform.rank(
                    query_symbols, bound[active]
                )
            active = active[(low[active] < high[active]) & (lengths[active] > step)]
        return lengths_to_parent_indices(high - low), self._locate(
            ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            samples = self._samples[self._sampled.ones_before(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            symbols, ranks = self._transform.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
        return positions


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on ties. ``text`` must end in a unique zero sentinel."""
    suffix_array = np.arange(len(text))
    ranks = np.append(text, 0).astype(np.int64)
    tied_indices = suffix_array.copy()
    prefix_length = 1
    while len(tied_indices):
        suffixes = suffix_array[tied_indices]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_indices], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied_indices * is_boundary[:-1]
        )
        tied_indices = tied_indices.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length = 2 * prefix_length
    return suffix_array
