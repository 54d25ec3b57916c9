"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman 1998) with sharded counts.

For a word w following u and v, all statistics above the unigram level depend on v, so counts are
sharded by v. To limit skew, a frequent v is salted by u across several *lanes*: consecutive shards
that each hold a copy of v's bigram counts. Scoring routes every trigram in the corpus to its shard,
joins it with the counts there, and sums the log-probabilities per text.

Unigram counts are sharded too. A shard computes the ratio P(w | u v) / P(w), which depends on P(w)
only if v w is a known bigram, and known bigrams are stored with the count of w. It then multiplies
the ratio by P(v) instead of P(w). Each word appears once as w and once as v, and the start token
takes the probability of the end token, so the product over a text is unchanged.

Words are runs of non-whitespace characters, with A-Z lowercased. Words and n-grams are identified
by 64-bit hashes, and the vocabulary size is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    mix,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from kerbflow.llm.blocks import Batches, map_text_batches, iter_text_blocks
from kerbflow.llm.packets import (
    PACKET_SCHEMA,
    SKEW_SAMPLE_FRACTION,
    group_indices_by_shard,
    coalesce_parts,
    partition_into_packets,
    serialize_packets,
    map_shards,
    route_packets,
    deserialize_packets,
)
from kerbflow.llm.words import NON_SPACE, Words
from kerbflow.operators.frames import local_table, union_by_name, aggregate_by
from kerbflow.session import parallelism
from kerbflow.workspace import materialize_to_parquet

# Maximum number of frequent words shuffled as short codes instead of hashes. Results are unaffected.
SHORT_CODES = 1 << 18

# Unigrams back off to a uniform distribution over all known words plus this many unseen words.
UNSEEN_WORDS = 1 << 20

# Approximate number of training words whose counts are stored in each shard.
SHARD_WORDS = 2_000_000

# Each task gets a copy of its shard's counts; this many lookups amortize that cost.
LOOKUPS_PER_TASK = 8 * SHARD_WORDS

# The shards are joined in this many waves, each of which releases its shuffle files.
SCORING_WAVES = 3

_START, _END, _FIRST_WORD = 0, 1, 2

# Number of bigrams replicated to their lanes per batch.
_COPY_BATCH_NGRAMS = 1 << 17

# N-gram word columns: v, u, w for trigrams, v, w for bigrams, or a single word.
Ngrams = Sequence[np.ndarray]

# N-gram columns followed by their counts. Functions that convert counts to another representation
# consume the input list, so a task never holds both representations of its shard in memory.
NgramCounts = list[np.ndarray]


@dataclass(frozen=True)
class _VocabularyEncoding:
    """Maps words to integer codes and n-grams to shards.

    A ``frequent`` word's code is derived from its rank; any other word's code is its full hash.
    """

    frequent: Broadcast
    lanes: Broadcast
    shards: int

    def trigrams(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, Ngrams, np.ndarray]]:
        """Yield each block with the trigram and row index of every word and end token."""
        frequent_index = pd.Index(self.frequent.value)

        def extract_trigrams(
            block: pa.RecordBatch,
        ) -> tuple[pa.RecordBatch, Ngrams, np.ndarray]:
            words = Words.of(block["text"], NON_SPACE)
            hashes = words.hashes().view(np.int64)
            counts = words.counts
            ranks = frequent_index.get_indexer(hashes)
            starts = lengths_to_offsets(counts + 3)[:-1] + 2
            padded = np.full(len(hashes) + 3 * len(block), _START, np.int64)
            padded[ranges(starts, counts)] = np.where(
                ranks < 0, hashes, ranks + _FIRST_WORD
            )
            padded[starts + counts] = _END
            token_counts = counts + (counts > 0)
            positions = ranges(starts, token_counts)
            return (
                block,
                [padded[positions - lag] for lag in (1, 2, 0)],
                lengths_to_parent_indices(token_counts),
            )

        return map(extract_trigrams, iter_text_blocks(batches))

    def lanes_of(self, v: np.ndarray) -> np.ndarray:
        """Return the number of shards that each word's trigrams are split across."""
        lane_counts = np.append(self.lanes.value, 1)
        return lane_counts[np.minimum(v.view(np.uint64), len(lane_counts) - 1)]

    def shard_of(self, v: np.ndarray, u: np.ndarray | None = None) -> np.ndarray:
        """Return the shard for trigrams with context u v, or v's first lane if u is omitted."""
        base_shard = (mix(v) % self.shards).view(np.int64)
        if u is None:
            return base_shard
        return (base_shard + _ngram_keys([v, u]) % self.lanes_of(v)) % self.shards


@dataclass(frozen=True)
class _SmoothingParams:
    """Per-order discounts, the total unigram count, and the probability of an unseen word."""

    discounts: dict[int, np.ndarray]
    total: int
    unseen: float

    def unigram(self, uses: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for words with the continuation counts in ``uses``."""
        return (uses - self.discounts[1][np.minimum(uses, 3)]) / max(
            self.total, 1
        ) + self.unseen


@dataclass(frozen=True)
class TrigramModel:
    """A trained model: count packets keyed by ``order`` and ``shard``, plus shared parameters."""

    coding: _VocabularyEncoding
    counts: DataFrame
    smoothing: _SmoothingParams


def train(
    trusted: DataFrame, short_codes: int = SHORT_CODES, shard_words: int = SHARD_WORDS
) -> TrigramModel:
    """Train on the full ``text`` of every row. A corpus with no words gives a uniform model."""
    trusted = trusted.selectExpr("string(text) AS text")
    coding = _build_vocabulary_encoding(trusted, short_codes, shard_words)

    def count_trigrams(batches: Batches) -> Batches:
        for _, ngrams, row_indices in coding.trigrams(batches):
            counts = _merge_counts([*ngrams, np.ones_like(row_indices)])
            yield partition_into_packets(
                _split_by_width(counts), coding.shard_of(*counts[:2]), coding.shards
            )

    def count_bigrams(batches: Batches) -> Batches:
        """Compute bigram continuation counts (distinct preceding words), sharded by w."""
        for counts in map(_delta_decode_counts, deserialize_packets(batches)):
            counts = [counts[0], counts[2], np.ones_like(counts[3])]
            counts = _merge_counts(counts)
            yield partition_into_packets(
                _split_by_width(counts), coding.shard_of(counts[1]), coding.shards
            )

    def sum_counts(batches: Batches) -> Batches:
        if counts := _aggregate_counts(
            map(_merge_width_parts, deserialize_packets(batches))
        ):
            yield serialize_packets(
                [(TaskContext.get().partitionId(), _delta_encode_counts(counts))]
            )

    def reduce_by_shard(
        packets: DataFrame, reducer: Callable[[Batches], Batches]
    ) -> DataFrame:
        shuffled_df = route_packets(packets, coding.shards).repartitionById(
            coding.shards, "shard"
        )
        return materialize_to_parquet(
            shuffled_df.mapInArrow(reducer, PACKET_SCHEMA), "ngram-counts"
        )

    trigrams = reduce_by_shard(
        map_text_batches(trusted, count_trigrams, PACKET_SCHEMA), sum_counts
    )
    bigrams = reduce_by_shard(
        trigrams.mapInArrow(count_bigrams, PACKET_SCHEMA), sum_counts
    )
    replicated_df = bigrams.mapInArrow(
        partial(_copy_to_lanes, coding=coding), PACKET_SCHEMA
    )
    counts = _with_order(trigrams, 3).union(
        _with_order(reduce_by_shard(replicated_df, _derive_lower_order_counts), 2)
    )
    return TrigramModel(coding, counts, _estimate_smoothing(trigrams, bigrams))


def perplexities(
    model: TrigramModel, texts: DataFrame, waves: int = SCORING_WAVES
) -> DataFrame:
    """Compute the per-word ``perplexity`` for each 64-bit ``text_key`` whose ``text`` has words.

    Rows with the same key must have the same text. More ``waves`` reduce peak disk usage but
    scan the texts more often.
    """
    texts = texts.selectExpr("text_key", "string(text) AS text")
    replicas = _estimate_replica_counts(model.coding, texts, waves)
    partial_sums = []
    for shards in np.array_split(np.arange(len(replicas)), min(waves, len(replicas))):
        wave_replicas = np.zeros_like(replicas)
        wave_replicas[shards] = replicas[shards]
        partial_sums.append(
            materialize_to_parquet(
                _score_wave(model, texts, wave_replicas), "log-probabilities"
            )
        )
    return aggregate_by(
        union_by_name(partial_sums),
        "text_key",
        perplexity="exp(-sum(log_sum) / sum(predicted))",
    )


def _build_vocabulary_encoding(
    trusted: DataFrame, short_codes: int, shard_words: int
) -> _VocabularyEncoding:
    def count_words(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, 8 << 20):
            words = Words.of(block["text"], NON_SPACE)
            hashes, counts = np.unique(words.hashes(), return_counts=True)
            yield pa.record_batch({"word": hashes.view(np.int64), "uses": counts})

    partial_counts = map_text_batches(trusted, count_words, "word BIGINT, uses BIGINT")
    word_counts = materialize_to_parquet(
        aggregate_by(partial_counts, "word", uses="sum(uses)"), "word-counts"
    )
    # Safe to collect: N words have fewer than sqrt(2 N) distinct frequencies.
    histogram = aggregate_by(word_counts, "uses", words="count(*)").toArrow()
    histogram = histogram.sort_by([("uses", "descending")])
    frequencies = histogram["uses"].to_numpy()
    counts_of_counts = histogram["words"].to_numpy()
    frequency_cutoff = frequencies[counts_of_counts.cumsum() > short_codes].max(
        initial=0
    )
    frequent = word_counts.where(f"uses > {frequency_cutoff}").toArrow()
    frequent = frequent.sort_by([("uses", "descending"), ("word", "ascending")])
    spark = trusted.sparkSession
    total_words = int(frequencies @ counts_of_counts)
    num_shards = max(parallelism(spark), math.ceil(total_words / shard_words))
    # Limit each lane to a quarter of a shard's load.
    lane_counts = np.minimum(
        -(-4 * num_shards * frequent["uses"].to_numpy() // max(total_words, 1)),
        num_shards,
    )
    lane_counts = np.concatenate(
        [np.ones(_FIRST_WORD, np.int64), lane_counts[lane_counts > 1]]
    )
    broadcast = spark.sparkContext.broadcast
    return _VocabularyEncoding(
        broadcast(frequent["word"].to_numpy()), broadcast(lane_counts), num_shards
    )


def _ngram_keys(ngrams: Ngrams) -> np.ndarray:
    keys = ngrams[0]
    for words in ngrams[1:]:
        keys = mix(keys).view(np.int64) + words
    return keys


def _split_by_width(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Split each column into two that sum to it; short codes and hashes compress better apart."""
    parts = []
    for column in columns:
        short_values = np.where(column >> 24 == 0, column, 0)
        parts += [short_values, column - short_values]
    return parts


def _merge_width_parts(parts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Recombine the columns split by :func:`_split_by_width`."""
    return list(map(np.add, parts[::2], parts[1::2]))


def _delta_encode_counts(counts: NgramCounts) -> list[np.ndarray]:
    """Encode counts as a vocabulary plus sorted n-grams of delta-encoded vocabulary indices.

    A column's deltas restart from 0 wherever an earlier column changes.
    """
    vocab = _unique_words(
        np.concatenate([_unique_words(col.view(np.uint64)) for col in counts[:-1]])
    )
    frequencies = counts.pop()
    indices = [
        vocab.searchsorted(col.view(np.uint64)).astype(np.int32)
        for col in _drain_columns(counts)
    ]
    sort_order = np.lexsort(indices[::-1])
    deltas = []
    reset_mask = np.zeros(len(frequencies), bool)
    for column in _drain_columns(indices):
        column = column[sort_order]
        delta = np.diff(column, prepend=np.int32(0))
        deltas.append(np.where(reset_mask, column, delta))
        reset_mask |= delta != 0
    return [vocab.view(np.int64), *deltas, frequencies[sort_order]]


def _delta_decode_counts(listed: list[np.ndarray]) -> NgramCounts:
    """Decode the output of :func:`_delta_encode_counts`."""
    vocab, frequencies = listed.pop(0), listed.pop()
    ngrams = []
    reset_mask = np.zeros(len(frequencies), bool)
    for delta in _drain_columns(listed):
        indices = delta.cumsum()
        indices -= np.maximum.accumulate((indices - delta) * reset_mask)
        ngrams.append(vocab[indices])
        reset_mask |= delta != 0
    return [*ngrams, frequencies]


def _drain_columns(columns: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Pop and yield columns one at a time so that each can be freed as soon as it is used."""
    while columns:
        yield columns.pop(0)


def _unique_words(words: np.ndarray) -> np.ndarray:
    words = np.sort(words)
    return words[find_runs(words)[0]]


def _merge_counts(counts: NgramCounts) -> NgramCounts:
    sort_order = np.lexsort(counts[-2::-1])
    counts = [column[sort_order] for column in _drain_columns(counts)]
    del sort_order
    starts = find_runs(*counts[:-1])[0]
    frequencies = np.add.reduceat(counts.pop(), starts)
    return [*(words[starts] for words in _drain_columns(counts)), frequencies]


def _aggregate_counts(parts: Iterable[NgramCounts]) -> NgramCounts:
    """Sum counts by n-gram, keeping memory use to about twice the size of the result."""

    def merge_pending(pending: list[NgramCounts]) -> NgramCounts:
        return _merge_counts(
            list(map(np.concatenate, zip(*map(_drain_columns, pending), strict=True)))
        )

    pending, unmerged_rows = [], 0
    for part in parts:
        pending.append(part)
        unmerged_rows += len(part[0])
        if unmerged_rows > max(len(pending[0][0]), SHARD_WORDS):
            pending, unmerged_rows = [merge_pending(pending)], 0
    return merge_pending(pending) if pending else []


def _with_order(packets: DataFrame, order: int) -> DataFrame:
    return packets.withColumn("order", lit(order))


def _copy_to_lanes(batches: Batches, coding: _VocabularyEncoding) -> Batches:
    """Join bigrams sharded by w with w's unigram count and replicate them to v's lanes.

    A zero-count placeholder bigram w w also sends the unigram count to w's own lanes.
    """
    for v, w, frequencies in map(_delta_decode_counts, deserialize_packets(batches)):
        words, inverse, unigram_counts = np.unique(
            w, return_inverse=True, return_counts=True
        )
        unigrams = [words, words, np.zeros_like(words), unigram_counts]
        split_points = range(_COPY_BATCH_NGRAMS, len(frequencies), _COPY_BATCH_NGRAMS)
        bigrams = [
            np.split(column, split_points)
            for column in (v, w, frequencies, unigram_counts[inverse])
        ]
        for columns in (*zip(*bigrams, strict=True), unigrams):
            contexts = np.where(columns[0] == _END, _START, columns[0])
            lane_counts = coding.lanes_of(contexts)
            shards = ranges(coding.shard_of(contexts), lane_counts) % coding.shards
            yield partition_into_packets(
                _split_by_width(col.repeat(lane_counts) for col in columns),
                shards,
                coding.shards,
            )


def _derive_lower_order_counts(batches: Batches) -> Batches:
    """Yield a shard's delta-encoded bigrams, followed by each vocabulary word's unigram count."""
    for counts in coalesce_parts(
        map(_merge_width_parts, deserialize_packets(batches)), math.inf
    ):
        unigram_lookup = _NgramLookup(counts[1], counts.pop(), 0)
        is_observed = counts[-1] > 0
        encoded = _delta_encode_counts(
            [column[is_observed] for column in _drain_columns(counts)]
        )
        unigram_counts = unigram_lookup(
            np.where(encoded[0] == _START, _END, encoded[0])
        )
        yield serialize_packets(
            [(TaskContext.get().partitionId(), [*encoded, unigram_counts])]
        )


def _estimate_smoothing(trigrams: DataFrame, bigrams: DataFrame) -> _SmoothingParams:
    def build_histogram(order: int, uses: np.ndarray) -> pa.RecordBatch:
        counts_of_counts = np.bincount(np.minimum(uses, 5), minlength=6)
        return pa.record_batch(
            {"order": [order] * 6, "uses": np.arange(6), "kinds": counts_of_counts}
        )

    def count_frequencies(batches: Batches) -> Batches:
        for *ngrams, frequencies in map(
            _delta_decode_counts, deserialize_packets(batches)
        ):
            yield build_histogram(len(ngrams), frequencies)
            if len(ngrams) == 2:
                yield build_histogram(1, np.unique(ngrams[1], return_counts=True)[1])

    partial_counts = trigrams.union(bigrams).mapInArrow(
        count_frequencies, "order BIGINT, uses BIGINT, kinds BIGINT"
    )
    counts_of_counts = {order: np.zeros(6, np.int64) for order in (1, 2, 3)}
    for row in aggregate_by(
        partial_counts, "order", "uses", kinds="sum(kinds)"
    ).collect():
        counts_of_counts[row.order][row.uses] = row.kinds
    discounts = {
        order: estimate_kneser_ney_discounts(counts[1:5].tolist())
        for order, counts in counts_of_counts.items()
    }
    total = int(counts_of_counts[2].sum())
    total_discount = counts_of_counts[1] @ discounts[1][np.minimum(np.arange(6), 3)]
    backoff_weight = total_discount / total if total else 1
    return _SmoothingParams(
        discounts, total, backoff_weight / (counts_of_counts[1].sum() + UNSEEN_WORDS)
    )


def estimate_kneser_ney_discounts(kinds: list[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams seen 1 to 4 times.

    Falls back to 0, 0.5, 1 and 1.5 if the corpus is too small or too regular for the estimate.
    """
    counts = np.arange(4)
    if all(kinds):
        ratio = kinds[0] / (kinds[0] + 2 * kinds[1])
        estimate = counts[1:] - (counts[1:] + 1) * ratio * np.divide(
            kinds[1:], kinds[:-1]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return counts / 2


class _NgramLookup:
    """Maps n-grams to values by their :func:`_ngram_keys`, with a default for missing keys.

    Uses binary search over a sorted array, as adding a hash table would triple memory use.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self.values = values[keys.argsort()]
        self.keys = np.sort(keys)
        self.default = default

    def __call__(self, *ngrams: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(ngrams[0]), self.default, self.values.dtype)
        query_keys, inverse = np.unique(_ngram_keys(ngrams), return_inverse=True)
        indices = self.keys[:-1].searchsorted(query_keys)
        return np.where(
            self.keys[indices] == query_keys, self.values[indices], self.default
        )[inverse]


def _build_order_lookups(
    counts: NgramCounts, discounts: np.ndarray
) -> tuple[_NgramLookup, _NgramLookup]:
    """Build lookups for each n-gram's discounted probability and each context's backoff weight.

    N-grams with the same context must be contiguous.
    """
    frequencies, w = counts.pop(), counts.pop()
    contexts = _ngram_keys(list(_drain_columns(counts)))
    starts, lengths = find_runs(contexts)
    totals = np.add.reduceat(frequencies, starts)
    ngram_discounts = discounts[np.minimum(frequencies, 3)]
    backoff_weights = np.add.reduceat(ngram_discounts, starts) / totals
    discounted_probs = np.subtract(frequencies, ngram_discounts, out=ngram_discounts)
    del frequencies
    discounted_probs /= totals.repeat(lengths)
    del totals, lengths
    backoff_weights = _NgramLookup(contexts[starts], backoff_weights, 1)
    keys = _ngram_keys([contexts, w])
    del starts, contexts, w
    return _NgramLookup(keys, discounted_probs, 0), backoff_weights


class _ModelShard:
    """One shard of a model, loaded from one packet per n-gram order."""

    def __init__(
        self, packets: dict[int, list[pa.RecordBatch]], smoothing: _SmoothingParams
    ):
        def pop_encoded_counts(order: int) -> list[np.ndarray]:
            return next(
                deserialize_packets(packets.pop(order)), [np.empty(0, np.int64)] * 5
            )

        self.trigram, self.left_to_bigrams = _build_order_lookups(
            _delta_decode_counts(pop_encoded_counts(3)), smoothing.discounts[3]
        )
        lower_order = pop_encoded_counts(2)
        self.unigram = _NgramLookup(
            lower_order[0], smoothing.unigram(lower_order.pop()), smoothing.unseen
        )
        self.bigram, self.left_to_unigrams = _build_order_lookups(
            _delta_decode_counts(lower_order), smoothing.discounts[2]
        )

    def log_terms(self, v: np.ndarray, u: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return the terms log(P(w | u v) P(v) / P(w)), which sum to a text's log-probability."""
        backoff_weights = self.left_to_bigrams(v, u)
        higher_order_probs = self.trigram(v, u, w) + backoff_weights * self.bigram(v, w)
        ratios = higher_order_probs / self.unigram(
            w
        ) + backoff_weights * self.left_to_unigrams(v)
        return np.log(ratios * self.unigram(v))


def _estimate_replica_counts(
    coding: _VocabularyEncoding, texts: DataFrame, waves: int
) -> np.ndarray:
    """Estimate the number of tasks per shard, in proportion to its lookups in a sample.

    Each replica shuffles the shard's counts again, so use only as many as are needed to fill
    the cores in every wave or to handle the lookup volume.
    """

    def count_lookups(batches: Batches) -> Batches:
        for _, (v, u, _), _ in coding.trigrams(batches):
            shards, lookups = np.unique(coding.shard_of(v, u), return_counts=True)
            yield pa.record_batch({"shard": shards, "lookups": lookups})

    sample_df = texts.sample(SKEW_SAMPLE_FRACTION, seed=0)
    partial_counts = map_text_batches(
        sample_df, count_lookups, "shard BIGINT, lookups BIGINT"
    )
    shard_loads = aggregate_by(
        partial_counts, "shard", lookups="sum(lookups)"
    ).toArrow()
    lookups = np.bincount(
        shard_loads["shard"].to_numpy(),
        shard_loads["lookups"].to_numpy(),
        coding.shards,
    )
    tasks_for_load = lookups.sum() / SKEW_SAMPLE_FRACTION / LOOKUPS_PER_TASK
    num_tasks = max(
        coding.shards, waves * parallelism(texts.sparkSession), tasks_for_load
    )
    tasks_per_shard = lookups / max(lookups.sum(), 1) * num_tasks
    return np.maximum(tasks_per_shard.astype(np.int64), 1)


def _score_wave(
    model: TrigramModel, texts: DataFrame, replicas: np.ndarray
) -> DataFrame:
    """Sum each text's log-probabilities over the shards with nonzero ``replicas``."""
    coding, smoothing = model.coding, model.smoothing
    task_offsets = lengths_to_offsets(replicas)
    num_tasks = int(replicas.sum())

    def build_requests(batches: Batches) -> Batches:
        for block, (v, u, w), row_indices in coding.trigrams(batches):
            shards = coding.shard_of(v, u)
            active_indices = np.flatnonzero(replicas[shards])
            shards = shards[active_indices]
            text_keys = block["text_key"].to_numpy()[row_indices[active_indices]]
            codes = _split_by_width(words[active_indices] for words in (v, u, w))
            yield partition_into_packets(
                [text_keys, *codes],
                task_offsets[shards] + text_keys % replicas[shards],
                num_tasks,
            )

    def score_requests(batches: Batches) -> Iterator[list[np.ndarray]]:
        """Score the requests (order 0) against the shard's counts, which must precede them."""
        count_packets, shard = {2: [], 3: []}, None
        for batch in batches:
            orders = batch["order"].to_numpy()
            for row in np.flatnonzero(orders):
                count_packets[orders[row]].append(batch.slice(row, 1))
            for text_keys, *parts in deserialize_packets(
                [batch.slice(np.count_nonzero(orders))]
            ):
                shard = shard or _ModelShard(count_packets, smoothing)
                terms = shard.log_terms(*_merge_width_parts(parts))
                starts, lengths = find_runs(text_keys)
                yield [text_keys[starts], np.add.reduceat(terms, starts), lengths]

    def score_partition(batches: Batches) -> Batches:
        for columns in coalesce_parts(score_requests(batches)):
            sums = [column.to_numpy() for column in _sum_by_text(*columns).columns]
            yield partition_into_packets(sums, mix(sums[0]) % num_tasks, num_tasks)

    task_shards_df = local_table(
        texts.sparkSession,
        enumerate(lengths_to_parent_indices(replicas).tolist()),
        "task INT, shard INT",
    )
    replicated_df = model.counts.join(F.broadcast(task_shards_df), "shard").select(
        "task", "packet", "order"
    )
    requests_df = _with_order(
        route_packets(
            map_text_batches(texts, build_requests, PACKET_SCHEMA), num_tasks
        ),
        0,
    )
    shuffled_df = replicated_df.union(requests_df).repartitionById(num_tasks, "task")
    scores_df = shuffled_df.sortWithinPartitions(desc("order")).mapInArrow(
        score_partition, PACKET_SCHEMA
    )
    schema = "text_key BIGINT, log_sum DOUBLE, predicted BIGINT"
    return map_shards(scores_df, num_tasks, _sum_by_text, schema)


def _sum_by_text(
    owners: np.ndarray, log_sums: np.ndarray, words: np.ndarray
) -> pa.RecordBatch:
    text_keys, text_indices = np.unique(owners, return_inverse=True)
    return pa.record_batch(
        {
            "text_key": text_keys,
            "log_sum": np.bincount(text_indices, log_sums),
            "predicted": np.bincount(text_indices, words).astype(np.int64),
        }
    )
