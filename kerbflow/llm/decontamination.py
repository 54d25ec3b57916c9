"""Detect and remove benchmark contamination in training documents.

A word-level FM-index is built for each shard of a few megabytes of documents and queried for every
benchmark phrase. Documents are never shuffled, and words are compared as strings. The benchmark is
broadcast in size-limited parts, with one pass over the documents per part.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    remove_spans,
    to_list_array,
    merge_spans,
    lengths_to_parent_indices,
    ranges,
)
from kerbflow.llm.blocks import with_block_columns
from kerbflow.llm.fm_index import FmIndex
from kerbflow.llm.tables import unused_column_prefix, refresh_char_count
from kerbflow.llm.words import ALPHANUMERIC, Words
from kerbflow.workspace import checkpoint

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_PART_BYTES = 4 << 20

# FM-index symbols: document separator, benchmark word missing from the shard, and first word id.
_BORDER, _ABSENT, _FIRST_WORD = 1, 2, 3

_CONTAMINATION_COLUMNS = {
    "n_words": "BIGINT",
    "n_hit": "BIGINT",
    "hit_spans": "ARRAY<STRUCT<start: INT, end: INT>>",
    "item_ids": "ARRAY<STRING>",
    "clean_text": "STRING",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_PART_BYTES,
    prefix: str = "",
) -> DataFrame:
    """Annotate each document with the word spans that match a phrase of a ``benchmark`` item.

    Words are runs of ASCII letters, digits and code points above 127, with A-Z lowercased.
    A phrase is ``window`` consecutive words of an item's ``text``, or the whole item if shorter.
    Adds these columns, each with ``prefix``: ``n_words``, ``n_hit``, ``hit_spans`` (merged,
    half-open word ranges), ``item_ids`` (sorted strings) and ``clean_text`` (spans removed).

    Null text has no words and its clean text is null. Only ``text`` is read, so duplicate rows get
    identical results. Items without words are ignored, items with the same id count as one, and
    items with a null id are matched but omitted from ``item_ids``.
    """
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    n_parts = math.ceil(
        (items.selectExpr("sum(octet_length(text))").first()[0] or 1) / part_bytes
    )
    schema = ", ".join(
        f"{prefix}{name} {data_type}"
        for name, data_type in _CONTAMINATION_COLUMNS.items()
    )
    accumulated_cols = ("hit_spans", "item_ids")
    docs = docs.withColumns(
        {
            prefix + name: array().cast(_CONTAMINATION_COLUMNS[name])
            for name in accumulated_cols
        }
    )
    for part in range(n_parts):
        part_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_parts}) = {part}"
        ).distinct()
        phrases = docs.sparkSession.sparkContext.broadcast(
            _build_phrase_index(part_items.toArrow(), window)
        )
        search = partial(_search_shard, phrases=phrases, prefix=prefix)
        docs = with_block_columns(
            checkpoint(docs) if part else docs, schema, search, SHARD_BYTES
        )
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Remove the spans detected by :func:`find_contamination` from each document's ``text``.

    Documents that lose all their words are dropped. The output has the same columns as the input.
    """
    prefix = unused_column_prefix(docs, "found_")
    annotated = find_contamination(docs, benchmark, prefix=prefix, **options)
    filtered = annotated.filter(f"{prefix}n_hit = 0 OR {prefix}n_hit < {prefix}n_words")
    cleaned = filtered.withColumn("text", col(f"{prefix}clean_text"))
    cleaned = refresh_char_count(cleaned, changed=f"{prefix}n_hit > 0")
    return cleaned.drop(*(prefix + name for name in _CONTAMINATION_COLUMNS))


def _build_phrase_index(items: pa.Table, window: int) -> dict:
    """Build an inverted index from distinct phrases, stored as slices of word ``codes``, to items."""
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    word_counts = words.counts
    codes = encoded.indices.to_numpy()
    phrases_per_item = np.maximum(word_counts - window + 1, word_counts > 0)
    starts = ranges(words.bounds[:-1], phrases_per_item)
    lengths = np.minimum(word_counts, window).repeat(phrases_per_item)
    key_columns = [
        lengths,
        *(codes[starts + np.minimum(k, lengths - 1)] for k in range(window)),
    ]
    _, first_indices, phrase_ids, phrase_counts = np.unique(
        np.column_stack(key_columns),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    return {
        "vocabulary": encoded.dictionary,
        "codes": codes,
        "starts": starts[first_indices],
        "lengths": lengths[first_indices],
        "items": lengths_to_parent_indices(phrases_per_item)[phrase_ids.argsort()],
        "item_bounds": lengths_to_offsets(phrase_counts),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_phrase_occurrences(
    words: Words, phrases: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase id, row index and starting word offset within the row for each match."""
    encoded = words.strings().dictionary_encode()
    text = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _BORDER
    )
    index = FmIndex(text, _FIRST_WORD + len(encoded.dictionary))
    shard_codes = pc.index_in(phrases["vocabulary"], encoded.dictionary)
    symbols = shard_codes.fill_null(_ABSENT - _FIRST_WORD).to_numpy() + _FIRST_WORD
    phrase_ids, positions = index.find(
        symbols[phrases["codes"]], phrases["starts"], phrases["lengths"]
    )
    row_starts = lengths_to_offsets(words.counts + 1)
    rows = np.searchsorted(row_starts, positions, side="right") - 1
    return phrase_ids, rows, positions - row_starts[rows]


def _merge_item_ids(
    phrase_ids: np.ndarray, rows: np.ndarray, phrases: dict, previous_ids: pa.Array
) -> pa.Array:
    """Return the sorted, distinct union of ``previous_ids`` and newly matched item ids per row."""
    rows, phrase_ids = np.divmod(np.unique(rows << 32 | phrase_ids), 1 << 32)
    item_starts = phrases["item_bounds"][phrase_ids]
    item_counts = phrases["item_bounds"][phrase_ids + 1] - item_starts
    ids = phrases["item_ids"].take(phrases["items"][ranges(item_starts, item_counts)])
    rows = np.concatenate(
        [rows.repeat(item_counts), previous_ids.value_parent_indices()]
    )
    ids = pa.concat_arrays(
        [ids.cast(previous_ids.type.value_type), previous_ids.flatten()]
    )
    pairs = pa.table({"row": rows, "id": ids}).drop_null()
    pairs = pairs.group_by(["row", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("row", "ascending"), ("id", "ascending")])
    ids_per_row = np.bincount(pairs["row"].to_numpy(), minlength=len(previous_ids))
    return to_list_array(pairs["id"].combine_chunks(), ids_per_row)


def _search_shard(shard: pa.RecordBatch, phrases: Broadcast, prefix: str) -> tuple:
    """Match a shard against one benchmark part and merge with the results of previous parts."""
    words = Words.of(shard["text"], ALPHANUMERIC)
    phrase_ids, rows, starts = _find_phrase_occurrences(words, phrases.value)
    item_ids = _merge_item_ids(
        phrase_ids, rows, phrases.value, shard[f"{prefix}item_ids"]
    )

    previous_spans = shard[f"{prefix}hit_spans"]
    previous_starts, previous_ends = previous_spans.flatten().flatten()
    rows, starts, ends = merge_spans(
        np.concatenate([rows, previous_spans.value_parent_indices()]),
        np.concatenate([starts, previous_starts]),
        np.concatenate([starts + phrases.value["lengths"][phrase_ids], previous_ends]),
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    byte_starts = words.starts[words.bounds[rows] + starts] - words.text_starts[rows]
    byte_ends = words.ends[words.bounds[rows] + ends - 1] - words.text_starts[rows]
    clean_text = remove_spans(shard["text"], rows, byte_starts, byte_ends).view(
        pa.large_string()
    )
    return (
        words.counts,
        np.bincount(rows, ends - starts, len(shard)).astype(np.int64),
        to_list_array(spans, np.bincount(rows, minlength=len(shard))),
        item_ids,
        pc.if_else(shard["text"].is_valid(), clean_text, None),
    )
