"""An exact Jaccard self-join on word shingles, based on PPJoin+ (Xiao, Wang, Lin and Yu 2008).

Each text is a set of shingles, ordered by ascending corpus frequency. Two sets can meet the
threshold only if their short prefixes share a shingle, so prefix shingles are the join key. Length
and positional filters prune candidates in the join, and the suffix filter runs just before
verification. Each pair is verified at most once. Shingles unique to one text count towards its set
size but are otherwise dropped.

Shingles are compared by 57-bit hashes: for two texts of a million words each, the probability that
a collision miscounts one shingle is 1 in 100,000. Exact duplicates share a single set throughout.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.llm.blocks import Batches
from kerbflow.llm.shingles import DIGEST, shingle_sets
from kerbflow.llm.tables import attach, unused_column_prefix
from kerbflow.operators.frames import with_columns, aggregate_by
from kerbflow.operators.graph import connected_components
from kerbflow.operators.ordering import first_per_key
from kerbflow.workspace import materialize_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SUFFIX_FILTER_DEPTH = 3
_EDGES_PER_TASK = (250_000, 1_000_000)
_PAIR_COLUMNS = ["set_id", "other_id"]


def similarity_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Words are split on whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms
    a single shingle. Two documents are linked if the Jaccard similarity of their shingles is at
    least ``threshold``. ``component_id`` is the minimum id in the document's connected component,
    including its own.

    Null texts and texts without words have no shingles and are never linked. Each row is treated as
    a document, even if rows or ids are duplicated. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    members = _members(docs)
    groups = materialize_to_parquet(
        _assign_groups(_SelfJoin(docs, shingle_words, threshold), members), "groups"
    )
    return members.join(groups, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(size, 0) AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`similarity_groups`.

    The row with the minimum id is kept. Ties are broken by text digest, then by a hash of the other
    columns, and identical rows are deduplicated. Rows without words are always kept.
    """
    groups = _assign_groups(_SelfJoin(docs, shingle_words, threshold), _members(docs))
    leader_col = unused_column_prefix(docs, "leader")
    groups = materialize_to_parquet(
        groups.selectExpr("digest", f"leader AS {leader_col}"), "groups"
    )
    retained_docs = attach(docs, groups, digest=DIGEST).filter(
        f"{leader_col} IS NULL OR doc_id <=> {leader_col}.doc_id AND {DIGEST} = {leader_col}.digest"
    )
    if groups.filter(f"{leader_col}.rows > 1").isEmpty():
        return retained_docs.drop(leader_col)
    aliases = [f"c{i}" for i in range(len(docs.columns))]
    retained_docs = materialize_to_parquet(
        retained_docs.toDF(*aliases, "leader"), "group-leaders"
    )
    row_hash = f"xxhash64(to_json(struct({', '.join(aliases)})))"
    deduplicated = first_per_key(
        retained_docs.filter("leader.rows > 1"), ["leader.digest"], row_hash
    )
    untied_docs = retained_docs.filter("coalesce(leader.rows, 1) = 1")
    return untied_docs.union(deduplicated).drop("leader").toDF(*docs.columns)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct texts, using the rules of :func:`similarity_groups`.

    Returns two DataFrames: the members (``doc_id`` and text ``digest`` for each input row) and the
    links (``digest``, ``other_digest`` and ``similarity``, once per pair).
    """
    self_join = _SelfJoin(docs, shingle_words, threshold)
    digests = self_join.sets.select("set_id", "digest")
    links = self_join.verify(
        self_join.candidates(
            self_join.postings, self_join.postings, "set_id < other_id"
        )
    )
    digest_links = links.join(digests, "set_id").join(
        digests.toDF("other_id", "other_digest"), "other_id"
    )
    return (
        _members(docs),
        digest_links.select("digest", "other_digest", "similarity").dropna(),
    )


def _members(docs: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        docs.selectExpr("doc_id", f"{DIGEST} AS digest"), "members"
    )


def _assign_groups(self_join: _SelfJoin, members: DataFrame) -> DataFrame:
    """Return the shingle count (``size``) and group ``leader`` for each ``digest`` with shingles.

    The leader struct holds a ``doc_id``, a ``digest`` and the number of ``rows`` matching both.
    """
    row_counts = aggregate_by(members, "digest", "doc_id", rows="count(*)")
    first_doc_expr = "min(struct(doc_id IS NULL AS last, doc_id, digest, rows))"
    sets = self_join.sets.drop("tokens").join(
        aggregate_by(row_counts, "digest", first=first_doc_expr), "digest"
    )
    sets = materialize_to_parquet(
        sets.join(self_join.components(), "set_id", "left"), "labelled-sets"
    )
    linked_sets = sets.dropna(subset="component")
    leaders = materialize_to_parquet(
        aggregate_by(linked_sets, "component", leader="min(first)"), "component-leaders"
    )
    singletons = sets.filter("component IS NULL").selectExpr(
        "digest", "size", "first AS leader"
    )
    return singletons.union(
        linked_sets.join(leaders, "component").select(singletons.columns)
    )


class _SelfJoin:
    """A self-join over distinct texts, stored as ``sets`` of sorted ``tokens`` and prefix ``postings``.

    A posting's ``rest`` is the number of tokens from its position to the end of the set, inclusive.
    """

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self.threshold = Fraction(str(threshold))
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_length = f"int(size(tokens) - ({numerator} * size + {denominator - 1}) div {denominator} + 1)"
        sets = with_columns(
            shingle_sets(docs, shingle_words),
            set_id="monotonically_increasing_id()",
            tokens=f"IF({prefix_length} > 0, sort_array(tokens), NULL)",
        )
        self.sets = materialize_to_parquet(sets, "shingle-sets")
        postings = self.sets.selectExpr(
            "set_id",
            "size",
            "size(tokens) AS n_tokens",
            f"posexplode(slice(tokens, 1, {prefix_length})) AS (place, token)",
        ).selectExpr("token", "set_id", "size", "bigint(n_tokens - place) AS rest")
        self.postings = materialize_to_parquet(postings, "prefix-postings")

    def candidates(
        self, postings: DataFrame, other_postings: DataFrame, condition: str
    ) -> DataFrame:
        """Return the distinct pairs that share a token and pass the length and positional filters."""
        numerator, denominator = self.threshold.as_integer_ratio()
        aliases = {name: f"other_{name}" for name in ("size", "rest", "component")}
        joined = postings.join(
            other_postings.withColumnsRenamed({"set_id": "other_id", **aliases}),
            "token",
        )
        filtered = joined.filter(
            f"({condition})"
            f" AND {denominator} * least(size, other_size) >= {numerator} * greatest(size, other_size)"
            f" AND {numerator + denominator} * least(rest, other_rest) >= {numerator} * (size + other_size)"
        )
        ordered_pairs = filtered.selectExpr(
            "least(set_id, other_id)", "greatest(set_id, other_id)"
        )
        return ordered_pairs.toDF(*_PAIR_COLUMNS).distinct()

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's ``similarity``, or null if it is below the threshold."""
        sets = self.sets.dropna(subset="tokens").select("set_id", "size", "tokens")
        other_sets = sets.toDF("other_id", "other_size", "other_tokens")
        joined = pairs.join(sets, "set_id").join(other_sets, "other_id")
        schema = "set_id BIGINT, other_id BIGINT, similarity DOUBLE"
        return materialize_to_parquet(
            joined.mapInArrow(
                partial(_verify_candidates, threshold=self.threshold), schema
            ),
            "pairs",
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each linked ``set_id`` without verifying all pairs in a group.

        The first pass compares each set with the hub of each of its prefix tokens: the most
        representative set with that token. This connects most near-duplicates with a few pairs per
        set. The second pass verifies the remaining candidates that are still in different components.
        """
        hub_expr = "max(struct(rest / size, set_id, size, rest))"
        hubs = aggregate_by(self.postings, "token", hub=hub_expr, holders="count(*)")
        hubs = hubs.filter("holders > 1").select(
            "token", "hub.set_id", "hub.size", "hub.rest"
        )
        hubs = materialize_to_parquet(hubs, "token-hubs")
        hub_pairs = self.verify(
            self.candidates(self.postings, hubs, "set_id <> other_id")
        )
        initial_components = _find_components(hub_pairs)

        def with_component(postings: DataFrame) -> DataFrame:
            joined = postings.join(initial_components, "set_id", "left")
            return with_columns(joined, component="coalesce(component, set_id)")

        hub_components = with_component(hubs).selectExpr(
            "token", "set_id AS hub_id", "component AS centre"
        )
        postings = (
            with_component(self.postings)
            .join(hub_components, "token")
            .filter("set_id <> hub_id")
        )
        postings = materialize_to_parquet(postings.drop("hub_id"), "open-postings")
        unmerged_postings = postings.filter("component <> centre").drop("centre")
        is_cross_component = "component = centre OR component < other_component"
        unverified_pairs = self.candidates(
            postings, unmerged_postings, is_cross_component
        ).join(hub_pairs, _PAIR_COLUMNS, "anti")
        new_links = self.verify(unverified_pairs).dropna()
        return (
            initial_components
            if new_links.isEmpty()
            else _find_components(hub_pairs.union(new_links))
        )


def _find_components(verified_pairs: DataFrame) -> DataFrame:
    edges = verified_pairs.dropna().selectExpr("set_id AS tail", "other_id AS head")
    nodes = edges.selectExpr("explode(array(tail, head)) AS node_id").distinct()
    labels = connected_components(nodes, edges, _EDGES_PER_TASK)
    return materialize_to_parquet(labels.toDF("set_id", "component"), "components")


def hamming_lower_bound(left: Sequence[int], right: Sequence[int], depth: int) -> int:
    """Return the suffix filter's lower bound on the Hamming distance of two sorted token sets."""
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    mid = len(right) // 2
    split = bisect_left(left, right[mid])
    is_pivot_shared = split < len(left) and left[split] == right[mid]
    return (
        hamming_lower_bound(left[:split], right[:mid], depth - 1)
        + hamming_lower_bound(
            left[split + is_pivot_shared :], right[mid + 1 :], depth - 1
        )
        + (not is_pivot_shared)
    )


def _verify_candidates(batches: Batches, threshold: Fraction) -> Batches:
    numerator, denominator = threshold.as_integer_ratio()

    def compute_similarity(
        left: np.ndarray, right: np.ndarray, total_size: int
    ) -> float | None:
        min_overlap = -(-numerator * total_size // (numerator + denominator))
        left = left[left.searchsorted(right[0]) :]
        right = right[right.searchsorted(left[0]) :]
        max_distance = len(left) + len(right) - 2 * min_overlap
        if (
            hamming_lower_bound(
                memoryview(left), memoryview(right), _SUFFIX_FILTER_DEPTH
            )
            > max_distance
        ):
            return None
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap / (total_size - overlap) if overlap >= min_overlap else None

    def to_arrays(column: pa.ListArray) -> list[np.ndarray]:
        values = column.values.to_numpy()
        return [
            values[start:end] for start, end in pairwise(column.offsets.to_pylist())
        ]

    for batch in batches:
        total_sizes = (
            batch["size"].to_numpy() + batch["other_size"].to_numpy()
        ).tolist()
        similarities = map(
            compute_similarity,
            to_arrays(batch["tokens"]),
            to_arrays(batch["other_tokens"]),
            total_sizes,
        )
        yield batch.select(_PAIR_COLUMNS).append_column(
            "similarity", pa.array(list(similarities), pa.float64())
        )
