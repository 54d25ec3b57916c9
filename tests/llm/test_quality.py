"""Tests for the language model against a reference, and the quality filter on held-out labels."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbflow.llm import language_model
from kerbflow.llm.packets import serialize_packets
from kerbflow.llm.quality import score_quality
from kerbflow.llm.tables import load
from kerbflow.operators.frames import local_table
from kerbflow.session import parallelism, setting
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    generate_text,
    create_documents_df,
)


def trigrams(text):
    words = (text or "").encode().lower().split()
    padded = ["<s>", "<s>", *words, "</s>"]
    return list(zip(padded, padded[1:], padded[2:], strict=False)) if words else []


class ReferenceTrigramModel:
    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        self.levels = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            discounts = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimate = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                discounts = [0, *estimate] if min(estimate) > 0 else discounts
            counts_by_context = defaultdict(Counter)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.levels[order] = counts_by_context, discounts
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.levels[1][0][()]) + language_model.UNSEEN_WORDS)
        counts_by_context, discounts = self.levels[len(ngram)]
        word_counts = counts_by_context.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not word_counts:
            return lower_order_prob
        discounted_count = (
            word_counts[ngram[-1]] - discounts[min(word_counts[ngram[-1]], 3)]
        )
        backoff_mass = sum(discounts[min(count, 3)] for count in word_counts.values())
        return (
            discounted_count + backoff_mass * lower_order_prob
        ) / word_counts.total()

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in trigrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize("settings", [{}, {"short_codes": 20}])
def test_sharded_perplexities_match_reference_model(spark, settings):
    training_texts = [generate_text(seed, 20 + seed) for seed in range(80)] + [
        None,
        "",
        "THE the the the the",
    ]
    texts = [
        *training_texts[:5],
        *(generate_text(-n, 60) for n in range(1, 20)),
        "wholly unknown words of the",
    ]
    texts += [text for _, text in EDGE_CASE_ROWS if len(text or "") < 100_000]
    training_df = create_documents_df(spark, enumerate(training_texts))
    model = language_model.train(training_df, shard_words=700, **settings)
    keyed_df = create_documents_df(spark, enumerate(texts)).toDF("text_key", "text")
    reference = ReferenceTrigramModel(training_texts)
    expected = {
        key: reference.perplexity(text)
        for key, text in enumerate(texts)
        if trigrams(text)
    }
    assert model.coding.lanes.value.max() > 1
    assert dict(
        language_model.perplexities(model, keyed_df).collect()
    ) == pytest.approx(expected)


def test_known_and_unseen_words_do_not_collide_in_large_vocabulary(spark):
    # The vocabulary is synthetic test data.
    training_texts = [" ".join(f"w{n}x{k}" for k in range(1000)) for n in range(270)]
    texts = [*(f"junk{n} noise{n}" for n in range(50)), "w7x1 w7x2 w7x3 junk w9x999"]
    model = language_model.train(create_documents_df(spark, enumerate(training_texts)))
    keyed_df = create_documents_df(spark, enumerate(texts)).toDF("text_key", "text")
    *oov_scores, mixed_score = (
        row[1] for row in sorted(language_model.perplexities(model, keyed_df).collect())
    )
    assert oov_scores == pytest.approx([oov_scores[0]] * 50)
    reference = ReferenceTrigramModel(training_texts)
    assert [oov_scores[-1], mixed_score] == pytest.approx(
        [reference.perplexity(text) for text in texts[-2:]]
    )


def test_many_shuffle_partitions_do_not_inflate_shard_replication(spark, monkeypatch):
    docs = create_documents_df(spark, ((n, generate_text(n, 30)) for n in range(1000)))
    model = language_model.train(docs)
    replica_counts = []
    original_score_wave = language_model._score_wave

    def record_replicas(model, texts, replicas):
        replica_counts.append(replicas.sum())
        return original_score_wave(model, texts, replicas)

    monkeypatch.setattr(language_model, "_score_wave", record_replicas)
    with setting(spark, "spark.sql.shuffle.partitions", "60"):
        assert (
            language_model.perplexities(model, docs.toDF("text_key", "text")).count()
            == 1000
        )
    assert (
        model.coding.shards
        < sum(replica_counts)
        <= len(replica_counts) * parallelism(spark)
    )


def test_task_peak_memory_is_bounded_relative_to_shard_size():
    # The word IDs are synthetic test data.
    rng = np.random.default_rng(0)
    num_ngrams = 200_000
    partial_counts = (
        [rng.integers(2, 20_000, num_ngrams // 20) for _ in range(4)] for _ in range(20)
    )
    smoothing = language_model._SmoothingParams(
        dict.fromkeys((1, 2, 3), np.arange(4) / 2), num_ngrams, 1e-6
    )
    tracemalloc.start()
    try:
        packet = serialize_packets(
            [
                (
                    0,
                    language_model._delta_encode_counts(
                        language_model._aggregate_counts(partial_counts)
                    ),
                )
            ]
        )
        _, counting_peak = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        shard = language_model._ModelShard({3: [packet], 2: []}, smoothing)
        terms = shard.log_terms(*np.zeros((3, 1), np.int64))
        _, scoring_peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert terms == pytest.approx([math.log(1e-6)])
    assert max(counting_peak, scoring_peak) < 2.5 * num_ngrams * 4 * 8


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels = load(spark, sample_dir, "labels")
    scored_df = score_quality(
        load(spark, sample_dir, "documents"), labels.filter("doc_id % 2 = 0")
    )
    held_out_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").selectExpr(
        "quality", "int(keep)"
    )
    keep_rates = dict(held_out_df.groupBy("quality").avg("keep").collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_per_language_thresholds_and_edge_case_rows(spark):
    clean_rows = [(n, generate_text(n, 80), "xx", None, None) for n in range(100)]
    # Synthetic low-quality text, in one language with trusted documents and one without.
    low_quality_text = " ".join(f"q{n}###" for n in range(80))
    rows = [
        *clean_rows,
        (200, low_quality_text, "xx", None, None),
        (201, low_quality_text, "yy", None, None),
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    labels = [(n, 1) for n in range(70)] * 2 + [
        (200, 1),
        (200, 0),
        (None, 1),
        (201, None),
    ]
    docs = local_table(spark, rows, SCHEMAS["documents"])
    scored_rows = score_quality(
        docs, local_table(spark, labels, SCHEMAS["labels"])
    ).collect()
    assert len(scored_rows) == len(rows)
    rejected_ids = Counter(row.doc_id for row in scored_rows if not row.keep)
    assert rejected_ids == Counter([200, 900, 901, 902, None])
    assert {row.lang for row in scored_rows if row.limit is not None} == {"xx"}
    scores = sorted(row.perplexity for row in scored_rows if row.lang == "xx")
    assert all(row.limit >= scores[80] for row in scored_rows if row.lang == "xx")


@pytest.mark.parametrize(
    ("junk_texts", "settings"), [(1, {}), (50, {}), (1, {"held_out_share": 0.0})]
)
def test_rejects_low_quality_rows_making_up_a_third_of_input(
    spark, junk_texts, settings
):
    # Synthetic low-quality texts: either all duplicates or all distinct.
    low_quality_texts = [
        " ".join(f"q{n % junk_texts}#{k}" for k in range(80)) for n in range(50)
    ]
    texts = [*(generate_text(n, 80) for n in range(100)), *low_quality_texts]
    docs = create_documents_df(spark, enumerate(texts)).selectExpr("*", "'xx' AS lang")
    labels = local_table(spark, [(n, 1) for n in range(70)], SCHEMAS["labels"])
    retained_ids = {
        row.doc_id
        for row in score_quality(docs, labels, **settings).collect()
        if row.keep
    }
    assert retained_ids <= set(range(100)) and len(retained_ids) == (
        81 if settings else 100
    )
