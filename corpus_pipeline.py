"""Training corpus pipeline: quality filtering, deduplication, decontamination, PII masking, mixing.

Each stage takes the previous stage's output and a data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. All columns are
nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.decontamination import decontaminate
from kerbflow.llm.jaccard_join import drop_near_duplicates
from kerbflow.llm.mixing import mix_sources
from kerbflow.llm.pseudonyms import pseudonymise, get_session_key
from kerbflow.llm.quality import drop_low_quality
from kerbflow.llm.queries import assign_weights_round_robin
from kerbflow.llm.tables import load
from kerbflow.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or far higher perplexity than trusted text in their language.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, load(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Exact duplicates are reduced to one row. Rows with no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 10-grams found in the benchmark and drop documents left with no words.

    Null and empty texts pass through unchanged. Duplicate rows produce identical output.
    """
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII using the session key. No rows are dropped."""
    return pseudonymise(docs, get_session_key(spark), with_counts=False)


def blend_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight into shuffled shards, with one row per sampled occurrence.

    Documents with no words are excluded. Duplicate rows count as separate documents.
    """
    return mix_sources(docs, assign_weights_round_robin(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_passages),
    ("pii", hide_personal_data),
    ("mixing", blend_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from a data directory, materializing each stage to Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
