"""Command-line corpus jobs. Each reads Parquet and writes Parquet to a new directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbflow.cli import run_job
from kerbflow.llm import decontamination, jaccard_join, mixing, repeated_spans
from kerbflow.llm.licenses import scan_licenses
from kerbflow.llm.pseudonyms import pseudonymise, get_session_key
from kerbflow.llm.quality import drop_low_quality
from kerbflow.llm.spot_signatures import match_fingerprints
from kerbflow.llm.token_counts import count_tokens
from kerbflow.llm.url_filter import UrlRule, classify_urls


def licenses(
    spark: SparkSession, *, docs: str, output: str, min_coverage: float = 0.8
) -> None:
    """Add the licenses detected in each document, with their coverage and spans."""
    scan_licenses(spark.read.parquet(docs), min_coverage=min_coverage).write.parquet(
        output
    )


def quality(spark: SparkSession, *, docs: str, labels: str, output: str) -> None:
    """Filter out low-quality documents based on labelled examples."""
    drop_low_quality(
        spark.read.parquet(docs), spark.read.parquet(labels)
    ).write.parquet(output)


def fingerprints(
    spark: SparkSession, *, docs: str, output: str, threshold: float = 0.8
) -> None:
    """Group documents by fingerprint and write the members and the links between similar groups."""
    members, links = match_fingerprints(spark.read.parquet(docs), threshold)
    members.write.parquet(f"{output}/members")
    links.write.parquet(f"{output}/links")


def near_duplicates(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    shingle_words: int = jaccard_join.SHINGLE_WORDS,
    threshold: float = jaccard_join.THRESHOLD,
) -> None:
    """Deduplicate documents, keeping one per group of near-duplicates."""
    deduplicated = jaccard_join.drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, threshold
    )
    deduplicated.write.parquet(output)


def repeats(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    window: int = repeated_spans.WINDOW_BYTES,
) -> None:
    """Add a copy of each text without the spans that appear in earlier documents."""
    repeated_spans.remove_repeated_spans(
        spark.read.parquet(docs), window
    ).write.parquet(output)


def pseudonyms(spark: SparkSession, *, docs: str, output: str) -> None:
    """Pseudonymise personal data using the key in the Spark session config."""
    pseudonymise(spark.read.parquet(docs), get_session_key(spark)).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    *,
    docs: str,
    benchmark: str,
    output: str,
    window: int = decontamination.WINDOW_WORDS,
) -> None:
    """Remove benchmark passages from the documents."""
    tables = map(spark.read.parquet, (docs, benchmark))
    decontamination.decontaminate(*tables, window=window).write.parquet(output)


def urls(
    spark: SparkSession,
    *,
    pages: str,
    blocklist: str,
    output: str,
    allow: list[str] | None = None,
    block: list[str] | None = None,
) -> None:
    """Add a verdict to each page based on a blocklist and URL rules such as example.org/ads/."""
    patterns_by_verdict = {"allow": allow or [], "block": block or []}
    rules = [
        UrlRule.named(verdict, pattern)
        for verdict, patterns in patterns_by_verdict.items()
        for pattern in patterns
    ]
    classify_urls(*map(spark.read.parquet, (pages, blocklist)), rules).write.parquet(
        output
    )


def tokens(spark: SparkSession, *, docs: str, tokenizer: str, output: str) -> None:
    """Add a token count to each document."""
    count_tokens(spark.read.parquet(docs), tokenizer).write.parquet(output)


def mix(
    spark: SparkSession,
    *,
    docs: str,
    weights: list[str],
    output: str,
    share: float = 1.0,
    max_epochs: int = mixing.MAX_EPOCHS,
    seed: int = 0,
) -> None:
    """Mix sources using weights such as web=5 books=2 and write shuffled shards."""
    pairs = (weight.rsplit("=", 1) for weight in weights)
    source_weights = {source: float(weight) for source, weight in pairs}
    options = {"share": share, "max_epochs": max_epochs, "seed": seed}
    mixing.mix_sources(
        spark.read.parquet(docs), source_weights, **options
    ).write.parquet(output)


JOBS = (
    licenses,
    quality,
    fingerprints,
    near_duplicates,
    repeats,
    pseudonyms,
    decontaminate,
    urls,
    tokens,
    mix,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus job."""
    return run_job(
        JOBS, "python -m kerbflow.llm", "Training-corpus jobs on Spark.", argv
    )
