"""Corpus reports that run on a data directory with production settings."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.decontamination import find_contamination
from kerbflow.llm.jaccard_join import similarity_groups
from kerbflow.llm.licenses import scan_licenses
from kerbflow.llm.mixing import plan_mix
from kerbflow.llm.pseudonyms import pseudonymise, get_session_key
from kerbflow.llm.quality import score_quality
from kerbflow.llm.repeated_spans import remove_repeated_spans
from kerbflow.llm.tables import load
from kerbflow.llm.token_counts import count_tokens, resolve_tokenizer_path

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Weights assigned to sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, highest template coverage, and matches with their spans."""
    return scan_licenses(_load_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "licenses",
        "coalesce(array_max(license_matches.coverage), 0) AS coverage",
        "license_matches",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity, the limit for its language, and whether to keep it."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return score_quality(docs, labels).drop("text_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's four-word shingle count and group at a Jaccard threshold of 0.85."""
    return similarity_groups(
        _load_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return remove_repeated_spans(_load_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and its replacement counts by PII type."""
    return pseudonymise(_load_texts(spark, data_dir), get_session_key(spark))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark phrases, and from which items."""
    benchmark = load(spark, data_dir, "benchmark")
    return find_contamination(_load_texts(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        _load_texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and the words used in the mix."""
    docs = load(spark, data_dir, "documents")
    return plan_mix(docs, assign_weights_round_robin(docs)).usage()


def assign_weights_round_robin(docs: DataFrame) -> dict[str | None, int]:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = [row.source for row in docs.select("source").distinct().collect()]
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return dict(zip(sorted_sources, cycle(SOURCE_WEIGHTS), strict=False))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")
