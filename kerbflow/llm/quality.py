"""Perplexity-based quality filtering with a language model trained on trusted text.

This catches markup, symbols and foreign or garbled text. It does not catch repetition of ordinary
words, which has low perplexity under any language model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.scalars import hash_uniform, literal
from kerbflow.llm import language_model
from kerbflow.llm.tables import attach
from kerbflow.operators.frames import broadcast_if_small, aggregate_by
from kerbflow.workspace import materialize_to_parquet

_TEXT_KEY = "xxhash64(string(text))"

# Quantiles use bucketed perplexities, rounded up by at most 0.1%. This bounds the number of
# distinct values per language, and their counts are pre-aggregated before the shuffle.
_BUCKETS_PER_NAT = 1000
_PERPLEXITY_BUCKET = f"ceil(ln(perplexity) * {_BUCKETS_PER_NAT})"


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    corpus_quantile: float = 0.8,
    trusted_quantile: float = 0.99,
    margin: float = 2.0,
    held_out_share: float = 0.2,
) -> DataFrame:
    """Score each document's perplexity against a per-language limit.

    Returns ``doc_id``, ``lang``, ``text_key``, ``perplexity``, ``limit`` and ``keep``.

    A document is trusted if its only ``quality`` value in ``labels`` is 1. The model is trained on
    all trusted texts except a ``held_out_share``. A language's ``limit`` is ``margin`` times the
    ``trusted_quantile`` of its held-out perplexities, regardless of how much low-quality text it
    has. If none of its trusted texts was held out, the limit falls back to the ``corpus_quantile``
    of all its texts. Both quantiles count duplicate texts once. Documents at the limit are kept.

    Null texts and texts without words have no perplexity and are not kept. A null language forms
    its own group. A language without trusted documents has no limit and keeps all texts with words.
    A null ID is never trusted. Duplicate rows get identical results. Other columns are ignored.
    """
    docs = docs.selectExpr("doc_id", "lang", "text", f"{_TEXT_KEY} AS text_key")
    doc_labels = aggregate_by(
        labels.dropna(subset="doc_id"), "doc_id", trusted="bool_and(quality = 1)"
    )
    trusted_ids = _prepare_join_side(doc_labels.filter("trusted"), "trusted-ids")
    is_held_out = f"{hash_uniform('held out', 'text_key')} < {literal(held_out_share)}"
    model = language_model.train(
        docs.filter(f"NOT {is_held_out}").join(trusted_ids, "doc_id")
    )

    scores = materialize_to_parquet(
        language_model.perplexities(model, docs), "perplexities"
    )
    scored_docs = (
        docs.drop("text")
        .join(trusted_ids, "doc_id", "left")
        .join(scores, "text_key", "left")
    )
    scored_docs = materialize_to_parquet(scored_docs, "rated-documents")

    def build_quantile_expr(fraction: float, condition: str) -> str:
        bucket = f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {_PERPLEXITY_BUCKET}) FILTER (WHERE {condition})"
        return f"exp({bucket} / {_BUCKETS_PER_NAT})"

    held_out_quantile = build_quantile_expr(
        trusted_quantile, f"trusted AND {is_held_out}"
    )
    limit_expr = f"coalesce({literal(margin)} * {held_out_quantile}, {build_quantile_expr(corpus_quantile, 'true')})"
    distinct_texts = aggregate_by(
        scored_docs,
        "lang",
        "text_key",
        perplexity="max(perplexity)",
        trusted="bool_or(trusted)",
    )
    limits = aggregate_by(
        distinct_texts, "lang", limit=f"IF(bool_or(trusted), {limit_expr}, NULL)"
    )
    return attach(
        scored_docs, _prepare_join_side(limits, "perplexity-limits"), lang="lang"
    ).selectExpr(
        "doc_id",
        "lang",
        "text_key",
        "perplexity",
        "limit",
        "coalesce(perplexity <= limit, perplexity IS NOT NULL) AS keep",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **settings: float
) -> DataFrame:
    """Filter out the rows that :func:`score_quality` rejects, preserving all input columns."""
    rejected = (
        score_quality(docs, labels, **settings)
        .filter("NOT keep")
        .select("lang", "text_key")
    )
    rejected = _prepare_join_side(rejected.distinct(), "rejected-texts")
    return attach(docs, rejected, "anti", lang="lang", text_key=_TEXT_KEY)


def _prepare_join_side(df: DataFrame, label: str) -> DataFrame:
    df = materialize_to_parquet(df, label)
    return broadcast_if_small(df, df.count())
