"""Mix sources by target weight into evenly blended, shuffled output shards.

Each source's documents are concatenated in a seeded random order, repeating until the source's
target is reached, and this stream is split into *blocks* with a fixed word count. That determines
each source's block quota. The range of output shards is then bisected recursively, splitting the
quotas at every node with a multivariate hypergeometric draw, so the shards are mixed as if all
blocks had been shuffled globally. Each shard takes its own slice of a permutation of every source's
blocks and shuffles them locally. The assignment depends only on the seed, so task retries are
deterministic. Documents are never split; each belongs to the block in which it starts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbflow.functions.scalars import literal
from kerbflow.llm.arrays import mix, lengths_to_parent_indices, ranges
from kerbflow.llm.blocks import Batches, map_text_batches, iter_text_blocks
from kerbflow.llm.words import NON_SPACE, Words
from kerbflow.operators.frames import (
    broadcast_if_small,
    with_columns,
    local_table,
    aggregate_by,
)
from kerbflow.operators.ordering import first_per_key, with_preceding_aggregates
from kerbflow.session import shuffle_partition_count
from kerbflow.workspace import materialize_to_parquet

BLOCK_WORDS = 2048
SHARD_WORDS = 4_000_000
MAX_EPOCHS = 3

# NumPy's hypergeometric sampler requires under a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``rows`` has each input row's ``row_id``, ``row_key``, ``doc_id``, ``source``, ``size``,
    ``source_size`` and ``target``. ``draws`` has one row per sampled occurrence: its ``row_id``,
    ``row_key`` and ``size``, the ``shard``, its block's ``slot`` in that shard, the ``epoch``, the
    ``start`` offset in the source's stream and the number of words ``taken``.
    """

    rows: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with the total words ``taken`` from it across all epochs."""
        totals_df = aggregate_by(self.draws, "row_id", taken="sum(taken)")
        usage_df = self.rows.join(totals_df, "row_id", "left").fillna(0, "taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to the sources by weight.

    A document's size is its number of whitespace-delimited words. Each source's target is capped at
    ``max_epochs`` times its size; the excess is redistributed by weight. Documents are never split:
    one that would cross a source's target is included only if it brings the total closer to it.

    A null source uses the weight under the key ``None``, and sources without a weight are excluded.
    Null or blank texts have size 0 and are never sampled. IDs may be null or duplicated, and
    duplicate rows count separately. The plan is independent of input partitioning and order.
    """
    spark = docs.sparkSession
    doc_sizes_df = materialize_to_parquet(
        with_columns(
            _compute_document_sizes(docs), row_id="monotonically_increasing_id()"
        ),
        "document-sizes",
    )
    size_by_source = dict(
        aggregate_by(doc_sizes_df, "source", size="sum(size)").collect()
    )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    targets = compute_capped_targets(
        sizes, [weights.get(name, 0) for name in names], share, max_epochs
    )
    target_words = [round(target) for target in targets]
    block_words = max(block_words, math.ceil(sum(target_words) / _MAX_BLOCKS))
    quotas = np.array([-(-words // block_words) for words in target_words], np.int64)
    num_shards = max(math.ceil(sum(target_words) / shard_words), 1)

    sources_df = local_table(
        spark,
        zip(
            names,
            range(len(names)),
            sizes,
            map(float, targets),
            target_words,
            strict=True,
        ),
        "name STRING, source_id BIGINT, source_size BIGINT, target DOUBLE, wanted BIGINT",
    )
    rows_df = doc_sizes_df.join(
        broadcast_if_small(sources_df, len(names)), expr("source <=> name")
    )
    offsets_df = with_preceding_aggregates(
        with_columns(
            rows_df.filter("size > 0 AND wanted > 0"), lot=f"xxhash64({seed}L, row_key)"
        ),
        ["source_id"],
        order="lot, row_key, row_id",
        block=f"shiftright(lot, {62 - shuffle_partition_count(spark).bit_length()})",
        before=("sum", "size"),
    )
    sampled_df = (
        offsets_df.filter("before < wanted")
        .selectExpr(
            "*", "explode(sequence(0, (wanted - before - 1) div source_size)) AS epoch"
        )
        .selectExpr(
            "row_id",
            "row_key",
            "source_id",
            "epoch",
            "size",
            "epoch * source_size + before AS start",
            f"start div {block_words} AS block",
            "size AS taken",
            "target",
        )
        .filter("start + size / 2 < target")
        .drop("target")
    )
    blocks_df = spark.range(
        num_shards, numPartitions=min(num_shards, shuffle_partition_count(spark))
    ).mapInArrow(
        partial(_sample_blocks, quotas=quotas, shards=num_shards, seed=seed),
        "source_id BIGINT, block BIGINT, shard BIGINT, slot BIGINT",
    )
    draws_df = sampled_df.join(blocks_df.hint("shuffle_hash"), ["source_id", "block"])
    return MixPlan(rows_df, draws_df.drop("source_id", "block"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float], **settings
) -> DataFrame:
    """Apply :func:`plan_mix`, returning one row per sampled occurrence with all input columns.

    Adds ``shard``, the zero-based ``position`` within the shard, ``epoch`` and the number of words
    ``taken``. Each shard's rows are contiguous and sorted, ready to be written.
    """
    draws_df = plan_mix(docs, weights, **settings).draws
    sampled_df = draws_df.join(
        first_per_key(_with_row_key(docs), ["row_key"], "row_key"), "row_key"
    )
    shard_window = "OVER (PARTITION BY shard ORDER BY slot, start)"
    positioned_df = with_columns(
        sampled_df, position=f"row_number() {shard_window} - 1L"
    )
    added_cols = ["shard", "position", "epoch", "taken"]
    passthrough_cols = [
        (i, name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    ]
    return positioned_df.select(
        *(col(f"c{i}").alias(name) for i, name in passthrough_cols), *added_cols
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: int
) -> list[Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    weights = [Fraction(str(weight)) for weight in weights]
    remaining_words = Fraction(str(share)) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        uncapped_target = remaining_words * weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect the shard range to find this shard's block offset and block count for each source."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Permute each index within ``[0, size)`` using a keyed Feistel network with cycle walking."""
    moduli = np.ceil(np.sqrt(sizes)).astype(np.uint64)
    indices, pending = indices.astype(np.uint64), np.arange(len(indices))
    while len(pending):
        modulus = moduli[pending]
        left, right = np.divmod(indices[pending], modulus)
        for round_index in range(6):
            left, right = (
                right,
                (left + mix(keys[pending] + 8 * right + round_index) % modulus)
                % modulus,
            )
        indices[pending] = left * modulus + right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices.view(np.int64)


def _sample_blocks(
    batches: Batches, quotas: np.ndarray, shards: int, seed: int
) -> Batches:
    keys = np.random.default_rng(seed).integers(
        2**64, size=len(quotas), dtype=np.uint64
    )
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, shard_quotas = compute_shard_quotas(quotas, shards, shard, seed)
            source_ids = lengths_to_parent_indices(shard_quotas)
            yield pa.record_batch(
                {
                    "source_id": source_ids,
                    "block": permute_indices(
                        ranges(offsets, shard_quotas),
                        quotas[source_ids],
                        keys[source_ids],
                    ),
                    "shard": np.full(len(source_ids), shard),
                    "slot": np.random.default_rng([seed, shard, shard + 1]).permutation(
                        len(source_ids)
                    ),
                }
            )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Rename columns by position and add a ``row_key`` hash shared only by identical rows."""
    positional_cols = [f"c{i}" for i in range(len(docs.columns))]
    text_col = positional_cols[docs.columns.index("text")]
    renamed_df = with_columns(
        docs.toDF(*positional_cols), **{text_col: f"string({text_col})"}
    )
    fields_sql = ", ".join(
        f"xxhash64({name}) AS {name}" if name == text_col else name
        for name in positional_cols
    )
    return with_columns(
        renamed_df, row_key=f"unhex(sha2(to_json(struct({fields_sql})), 256))"
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            counts = Words.of(block["text"], NON_SPACE).counts
            yield block.drop_columns("text").append_column("size", pa.array(counts))

    column_types = {"doc_id": "bigint", "source": "string", "text": "string"}
    cast_exprs = (
        f"{dtype}(c{docs.columns.index(name)}) AS {name}"
        for name, dtype in column_types.items()
    )
    keyed_df = _with_row_key(docs).selectExpr("row_key", *cast_exprs)
    return map_text_batches(
        keyed_df,
        count_words,
        "row_key BINARY, doc_id BIGINT, source STRING, size BIGINT",
    )
