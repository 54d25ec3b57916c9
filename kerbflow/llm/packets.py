"""Efficient shuffling of large numbers of tiny records, such as one per word of a corpus.

One Spark row per record would be several times the size of the text. Instead, a task batches all of
a block's records for one shard into a single row, a *packet* of compressed columns. With very many
shards these packets would be nearly empty, so the shuffle then runs in multiple hops: records first
go to a task in their shard range, which buffers records from many blocks and repartitions them.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    find_runs,
)
from kerbflow.llm.blocks import Batches
from kerbflow.operators.frames import aggregate_by
from kerbflow.session import shuffle_partition_count
from kerbflow.workspace import checkpoint_with_metrics

PACKET_SCHEMA = "shard INT, packet BINARY"

# Maximum number of destinations per task in one hop, and the bytes to buffer before repartitioning.
FAN_OUT = 512
_BUFFER_BYTES = 16 << 20

# Fraction of documents sampled up front to detect shard skew. It affects only load balancing, not
# the results.
SKEW_SAMPLE_FRACTION = 0.01
_HOT_KEY_NOISE_FLOOR = 8

# One value per record: 64-bit integers or floats, or an Arrow array of byte strings.
Column = np.ndarray | pa.Array

# Header fields: encoding, bytes per value, value count.
_COLUMN_HEADER = "<cBI"


def _encode_column(column: Column) -> Iterator[bytes | np.ndarray]:
    """Encode a column as chunks that compress best separately.

    Sorted integers are delta-encoded, and small integers are split into one plane per used byte.
    """
    pack_header = partial(struct.pack, _COLUMN_HEADER)
    if isinstance(column, pa.Array):
        data, offsets = flatten_strings(column)
        yield from (
            pack_header(b"s", 1, len(data)),
            data,
            *_encode_column(np.diff(offsets)),
        )
        return
    encoding = b"f"
    if column.dtype.kind != "f":
        encoding, column = b"i", column.astype(np.int64)
        if len(column) > 8 and (column[1:] >= column[:-1]).all():
            encoding = b"g"
            column = np.diff(column, prepend=0)
        width = -(-int(column.view(np.uint64).max(initial=0)).bit_length() // 8)
        if width < 7 or encoding == b"g":
            yield pack_header(encoding.upper(), width, len(column))
            yield from column.view(np.uint8).reshape(-1, 8).T[:width].copy()
            return
    yield from (pack_header(encoding, 8, len(column)), column)


def _decode_column(stream: BinaryIO) -> Column | None:
    if not (header := stream.read(struct.calcsize(_COLUMN_HEADER))):
        return None
    encoding, width, count = struct.unpack(_COLUMN_HEADER, header)
    data = np.frombuffer(stream.read(width * count), np.uint8)
    if encoding == b"s":
        return unflatten_strings(data, lengths_to_offsets(_decode_column(stream)))
    if encoding.islower():
        return data.view(f"{encoding.decode()}8")
    column = np.zeros(count, np.int64)
    for byte_index, plane in enumerate(data.reshape(width, count)):
        column.view(np.uint8)[byte_index::8] = plane
    return column.cumsum() if encoding == b"G" else column


def serialize_packets(
    packets: Iterable[tuple[int, Sequence[Column]]],
) -> pa.RecordBatch:
    """Serialize ``(shard, columns)`` pairs into compressed rows of :data:`PACKET_SCHEMA`."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for shard, columns in packets:
        stream, payload = compressor.compressobj(), []
        for chunk in (chunk for column in columns for chunk in _encode_column(column)):
            payload.append(stream.compress(chunk))
            if len(chunk) > 256:
                payload.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        rows.append({"shard": shard, "packet": b"".join([*payload, stream.flush()])})
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"shard": pa.int32(), "packet": pa.binary()})
    )


def deserialize_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Column]]:
    """Yield the decoded columns of each packet row."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for packet in batch["packet"]:
            stream = decompressor.stream_reader(packet.as_py())
            columns = []
            while (column := _decode_column(stream)) is not None:
                columns.append(column)
            yield columns


def coalesce_parts(
    parts: Iterable[Sequence[Column]], limit: float = _BUFFER_BYTES
) -> Iterator[list[Column]]:
    """Concatenate parts column by column, flushing whenever the buffer exceeds ``limit`` bytes."""

    def concat_chunks(chunks: Sequence[Column]) -> Column:
        return (
            pa.concat_arrays if isinstance(chunks[0], pa.Array) else np.concatenate
        )(chunks)

    def drain_buffer(buffer: list[list[Column]]) -> list[Column]:
        return [
            concat_chunks([part.pop(0) for part in buffer])
            for _ in range(len(buffer[0]))
        ]

    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(list(part))
        buffered_bytes += sum(column.nbytes for column in part)
        if buffered_bytes > limit:
            yield drain_buffer(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield drain_buffer(buffer)


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices where it occurs, in ascending order."""
    shard_ids = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    for start, length in zip(*find_runs(shard_ids[order]), strict=True):
        yield int(shard_ids[order[start]]), order[start : start + length]


def _hop_spans(shards: int) -> list[int]:
    """Return the size of the shard range that each hop routes a record to."""
    spans = [1]
    while spans[0] * FAN_OUT < shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def partition_into_packets(
    columns: Sequence[Column], routes: np.ndarray, shards: int, span: int | None = None
) -> pa.RecordBatch:
    """Partition records into next-hop packets by target shard (``routes``), preserving order."""
    span = span or _hop_spans(shards)[0]
    partition_id = TaskContext.get().partitionId() if span > 1 else 0
    if span > 1:
        columns, routes = [*columns, routes], routes // span * span
    return serialize_packets(
        (
            base_shard + partition_id % min(span, shards - base_shard),
            [column.take(indices) for column in columns],
        )
        for base_shard, indices in group_indices_by_shard(routes)
    )


def route_packets(packets: DataFrame, shards: int) -> DataFrame:
    """Shuffle the output of :func:`partition_into_packets` through every hop but the last.

    Each resulting packet is addressed to its final shard.
    """

    def repartition_packets(batches: Batches, span: int) -> Batches:
        for *columns, routes in coalesce_parts(deserialize_packets(batches)):
            yield partition_into_packets(columns, routes, shards, span)

    for span in _hop_spans(shards)[1:]:
        shuffled = packets.repartitionById(shards, "shard")
        packets = shuffled.mapInArrow(
            partial(repartition_packets, span=span), PACKET_SCHEMA
        )
    return packets


def map_shards(
    packets: DataFrame, shards: int, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Call ``func`` with the columns of all records in each shard, using one task per shard."""

    def process_shard(batches: Batches) -> Batches:
        pa.default_memory_pool().release_unused()
        return (
            func(*columns)
            for columns in coalesce_parts(deserialize_packets(batches), math.inf)
        )

    return (
        route_packets(packets, shards)
        .repartitionById(shards, "shard")
        .mapInArrow(process_shard, schema)
    )


def estimate_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Estimate the number of shards needed for at most ``shard_bytes`` of text per shard."""
    total_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    return max(
        shuffle_partition_count(docs.sparkSession), math.ceil(total_bytes / shard_bytes)
    )


def find_hot_keys(sample: DataFrame, shards: int) -> np.ndarray:
    """Return ``key`` values exceeding a quarter of the mean shard load (under four per shard)."""
    key_counts = aggregate_by(sample, "key", load="count(*)")
    key_counts, metrics = checkpoint_with_metrics(
        key_counts, f"load > {_HOT_KEY_NOISE_FLOOR}", total="sum(load)"
    )
    hot_keys = key_counts.filter(f"load > {(metrics['total'] or 0) // (4 * shards)}")
    return hot_keys.toArrow()["key"].to_numpy()
