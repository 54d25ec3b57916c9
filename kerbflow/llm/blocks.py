"""Helpers for applying vectorised Python functions to documents in size-limited blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from kerbflow.llm.arrays import lengths_to_offsets, find_runs

# Target text size per block. A block can exceed it by at most one document.
BLOCK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_text_batches(
    docs: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, setting the session's Arrow batch size to two blocks if it is unset.

    A task holds several off-heap copies of each batch, and Spark's default size is 64 MB.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)
    return docs.mapInArrow(func, schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches at row boundaries into non-empty blocks by ``text`` size."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // block_bytes)
        for start, end in pairwise(np.append(starts, len(batch)).tolist()):
            yield batch.slice(start, end - start)


def with_block_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns of a DDL ``schema`` by calling ``compute`` on each block."""
    docs = docs.withColumn("text", col("text").cast("string"))
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    input_cols = docs.columns
    fields = [*docs.schema.fields, *computed_schema.fields]
    computed_indices = {
        name: i for i, name in enumerate(computed_schema.names, len(input_cols))
    }
    replaced_cols = computed_indices.keys() - {"text"}
    base_indices = [
        computed_indices.get(name, i)
        for i, name in enumerate(input_cols)
        if name.lower() not in replaced_cols
    ]
    output_indices = list(dict.fromkeys([*base_indices, *computed_indices.values()]))

    def add_columns(batches: Batches) -> Batches:
        renamed_batches = (batch.rename_columns(input_cols) for batch in batches)
        for block in iter_text_blocks(renamed_batches, block_bytes):
            columns = [*block.columns, *map(_to_arrow, compute(block), arrow_types)]
            yield pa.record_batch({f"c{i}": columns[i] for i in output_indices})

    # Use positional aliases because Python UDFs do not support every column name.
    aliased_docs = docs.toDF(*(f"c{i}" for i in range(len(input_cols))))
    output_schema = StructType(
        [StructField(f"c{i}", fields[i].dataType) for i in output_indices]
    )
    return map_text_batches(aliased_docs, add_columns, output_schema).toDF(
        *(fields[i].name for i in output_indices)
    )


def _to_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
