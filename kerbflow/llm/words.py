"""Vectorized word splitting for a block of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbflow.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    mix,
    sliding_uint64_view,
    ranges,
)

# Lookup tables of UTF-8 word bytes: all but ASCII whitespace, or all but ASCII non-alphanumerics.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a block of texts, stored as offsets into a byte buffer.

    Word k is ``data[starts[k]:ends[k]]``. Text i begins at ``data[text_starts[i]]`` and has the
    words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Split texts into maximal runs of ``word_bytes``. A null text has no words."""
        data, offsets = flatten_strings(texts)
        text_views = map(
            memoryview(data).__getitem__, map(slice, offsets[:-1], offsets[1:])
        )
        joined = b" ".join([b"", *text_views, b" " * 8]).lower()
        is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
        starts = np.flatnonzero(is_word_byte[1:] > is_word_byte[:-1]) + 1
        ends = np.flatnonzero(is_word_byte[1:] < is_word_byte[:-1]) + 1
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        bounds = np.searchsorted(starts, text_starts)
        return cls(np.frombuffer(joined, np.uint8), starts, ends, text_starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return each word as a byte string."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return unflatten_strings(self.data, offsets).take(
            2 * np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, summed over its 8-byte chunks."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[positions] << (8 * np.maximum(8 - remaining, 0)).view(
                np.uint64
            )

        hashes = (
            mix(read_chunks(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        offsets = 8 * ranges(1, extra_chunk_counts)
        chunk_hashes = mix(
            read_chunks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
            + mix(offsets)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_ngrams]
    return mix(combined)
