"""Tests for the corpus pipeline on synthetic documents with one injected case per stage."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from kerbflow.llm.mixing import MAX_EPOCHS, compute_capped_targets
from kerbflow.llm.queries import SOURCE_WEIGHTS
from kerbflow.operators.frames import local_table
from kerbflow.workspace import materialize_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    generate_text,
    replace_random_words,
)
from tests.llm.test_mixing import assert_usage_near_target

# The card number and low-quality text are synthetic test data.
CARD_NUMBER = "4111111111111111"
LOW_QUALITY_TEXT = " ".join(f"q{n}###" for n in range(80))
PASSAGE = generate_text(700, 15)

CLEAN_DOCS = {n: generate_text(n, 120) for n in range(80)}
DIRTY_DOCS = {
    100: LOW_QUALITY_TEXT,
    101: CLEAN_DOCS[70],
    102: replace_random_words(CLEAN_DOCS[71], seed=1, changes=1),
    103: f"{generate_text(103, 60)} {PASSAGE} {generate_text(-3, 60)}",
    104: f"{generate_text(104, 120)} {CARD_NUMBER}",
}
ROWS = [
    (n, text, "xx", f"source{n % 2}", len(text))
    for n, text in (CLEAN_DOCS | DIRTY_DOCS).items()
]
ROWS += [(*row, None, None, None) for row in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return each stage's output for ROWS, plus the full pipeline's output for an empty corpus."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": [],
        "labels": [(n, 1) for n in range(60)],
        "benchmark": [(1, PASSAGE)],
    }
    for name, rows in tables.items():
        local_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    docs = local_table(spark, ROWS, SCHEMAS["documents"]).selectExpr(
        "*", "'extra' AS keep"
    )
    with ThreadPoolExecutor() as pool:
        empty_run = pool.submit(lambda: corpus_pipeline.run(spark, data_dir).collect())
        stage_outputs = {}
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
            stage_outputs[name] = docs.collect()
    return stage_outputs | {"empty": empty_run.result()}


def diff_documents(before, after):
    """Return counts of removed or changed rows and the new texts, both keyed by document ID."""
    removed = Counter(row[:5] for row in before) - Counter(row[:5] for row in after)
    added = set(row[:5] for row in after) - set(row[:5] for row in before)
    return Counter(row[0] for row in removed.elements()), {
        row[0]: row[1] for row in added
    }


def test_drops_low_quality_and_blank_documents(outcomes):
    assert diff_documents(ROWS, outcomes["quality"]) == (
        Counter([100, 900, 901, 902, None]),
        {},
    )


def test_keeps_one_document_per_near_duplicate_group(outcomes):
    removed_ids = Counter([101, 102, 904, None, 907, 2**62])
    assert diff_documents(outcomes["quality"], outcomes["near_duplicates"]) == (
        removed_ids,
        {},
    )


def test_removes_benchmark_passage(outcomes):
    expected_texts = {103: DIRTY_DOCS[103].replace(PASSAGE, "")}
    assert diff_documents(outcomes["near_duplicates"], outcomes["decontamination"]) == (
        {103: 1},
        expected_texts,
    )


def test_pseudonymises_card_number(outcomes):
    changed_ids, new_texts = diff_documents(
        outcomes["decontamination"], outcomes["pii"]
    )
    assert (
        changed_ids == {104: 1}
        and new_texts[104][-16:].isdigit()
        and CARD_NUMBER not in new_texts[104]
    )


def test_stages_before_mixing_preserve_columns(outcomes):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        for row in outcomes[name]:
            assert row.__fields__ == [
                "doc_id",
                "text",
                "lang",
                "source",
                "n_chars",
                "keep",
            ]
            assert row.keep == "extra" and row.n_chars in (None, len(row.text))


def test_mix_approximates_word_targets_with_whole_documents(outcomes):
    sizes = {row[:4]: len(row.text.encode().split()) for row in outcomes["pii"]}
    sampled_words = Counter()
    for row in outcomes["mixing"]:
        assert row.taken == sizes[row[:4]]
        sampled_words[row[:4]] += row.taken
    usages = [
        [(size, sampled_words[row]) for row, size in sizes.items() if row[3] == source]
        for source in ("source0", "source1", None)
    ]
    totals = [sum(size for size, _ in usage) for usage in usages]
    targets = compute_capped_targets(totals, SOURCE_WEIGHTS, 1, MAX_EPOCHS)
    assert sum(targets) == sum(sizes.values())
    for usage, target in zip(usages, targets, strict=True):
        assert_usage_near_target(usage, target)


def test_empty_corpus_returns_no_rows(outcomes):
    assert outcomes["empty"] == []
