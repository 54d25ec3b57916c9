"""NumPy idioms for hashes, runs and ragged lists, used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers; different values never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, laid end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which no column changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The union of each row's half-open spans: ascending spans that neither overlap nor touch."""
    starts = np.sort((rows << 32) + starts)
    ends = np.sort((rows << 32) + ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return *np.divmod(starts[apart[:-1]], 1 << 32), ends[apart[1:]] % (1 << 32)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose element i is bytes i to i + 7 of the data as one little-endian number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of Arrow strings laid end to end, and their bounds. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without copying the data."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def remove_spans(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The bytes of the texts without some disjoint spans, which ascend by row and start."""
    data, bounds = flatten_strings(texts)
    cuts = np.column_stack([bounds[rows] + starts, bounds[rows] + ends]).ravel()
    stretches = np.diff(cuts, prepend=0, append=len(data))
    kept = data[np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)]
    return unflatten_strings(
        kept, bounds - lengths_to_offsets(np.bincount(rows, ends - starts, len(texts)))
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Values laid end to end as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
