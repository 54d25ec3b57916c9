"""Tests for every operator on empty input and on input with nulls and problematic column names."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from kerbflow.llm.decontamination import decontaminate, find_contamination
from kerbflow.llm.jaccard_join import drop_near_duplicates, similarity_groups
from kerbflow.llm.licenses import scan_licenses
from kerbflow.llm.mixing import mix_sources, plan_mix
from kerbflow.llm.pseudonyms import pseudonymise
from kerbflow.llm.quality import drop_low_quality
from kerbflow.llm.repeated_spans import remove_repeated_spans
from kerbflow.llm.spot_signatures import match_fingerprints, with_signatures
from kerbflow.llm.token_counts import count_tokens, resolve_tokenizer_path
from kerbflow.llm.url_filter import UrlRule, classify_urls
from kerbflow.operators.frames import local_table
from tests.llm.corpora import SCHEMAS, generate_text

ROWS = [
    (1, generate_text(1, 30), "en", "web", 0),
    (1, generate_text(1, 30), "en", "web", 0),
    (2, generate_text(2, 30), None, None, None),
    (None, generate_text(3, 30), "en", "web", 5),
    (3, "", "en", "web", 0),
    (None, None, None, None, None),
]

# Names that collide with operator output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "size rank text_hash text_key digest leader shard position taken row_key lot c0 c1 limit keep"
    " perplexity trusted fact_lang fact_digest found_n_hit bloom_ bloom_0 N_TOKENS n_hit item_ids"
    " hit_spans kept removed_spans licenses replaced host listed Verdict rule words place n content"
    " spots shared signatures item"
).split()
PASSTHROUGH_COLUMNS = ["a.b", "two words"]

WEIGHTS = {"web": 3, None: 1}


def _labels(docs):
    return docs.selectExpr("doc_id", "1 AS quality", "text", "trusted")


def _make_benchmark(docs):
    return docs.filter("doc_id = 2").selectExpr("doc_id AS item_id", "text", "n_hit")


# Name -> (operator, expected row count for ROWS, whether it preserves input columns).
OPERATORS = {
    "licenses": (scan_licenses, 6, True),
    "quality": (lambda docs: drop_low_quality(docs, _labels(docs)), 4, True),
    "signatures": (with_signatures, 6, True),
    "signature_classes": (lambda docs: match_fingerprints(docs)[0], 6, False),
    "groups": (similarity_groups, 6, False),
    "near_duplicates": (drop_near_duplicates, 5, True),
    "repeated_spans": (remove_repeated_spans, 6, True),
    "pseudonyms": (lambda docs: pseudonymise(docs, b"made-up key"), 6, True),
    "contamination": (
        lambda docs: find_contamination(docs, _make_benchmark(docs)),
        6,
        True,
    ),
    "decontamination": (
        lambda docs: decontaminate(docs, _make_benchmark(docs)),
        5,
        True,
    ),
    "urls": (
        lambda docs: classify_urls(docs, docs, [UrlRule("block", "org")]),
        6,
        True,
    ),
    "tokens": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path("piece_bpe_32k.model")),
        6,
        True,
    ),
    "mix_plan": (lambda docs: plan_mix(docs, WEIGHTS).usage(), 6, False),
    "mix": (lambda docs: mix_sources(docs, WEIGHTS), 4, True),
}
FILTERS = ("quality", "near_duplicates", "decontamination")


@pytest.fixture(scope="module")
def results(spark):
    """Run all operators on both inputs concurrently, since query planning dominates runtime."""
    extra_columns = {
        name: lit("extra")
        for name in (*CONFLICTING_COLUMNS, *PASSTHROUGH_COLUMNS, "url")
    }

    def run_operator(operator, rows):
        docs = local_table(spark, rows, SCHEMAS["documents"]).withColumns(extra_columns)
        result_df = operator(docs)
        return docs.columns, result_df.columns, result_df.collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (name, len(rows)): pool.submit(run_operator, operator, rows)
            for name, (operator, *_) in OPERATORS.items()
            for rows in (ROWS, [])
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, 0].result()[2] == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_conflicting_columns(results, name):
    input_columns, output_columns, rows = results[name, len(ROWS)].result()
    _, expected_count, preserves_columns = OPERATORS[name]
    assert len(rows) == expected_count
    assert len({column.lower() for column in output_columns}) == len(output_columns)
    if preserves_columns:
        assert {column.lower() for column in input_columns} <= {
            column.lower() for column in output_columns
        }
        assert {row[column] for row in rows for column in PASSTHROUGH_COLUMNS} == {
            "extra"
        }
    if name in FILTERS:
        assert output_columns == input_columns
        assert {tuple(row[:5]) for row in rows} <= set(ROWS)
        assert {value for row in rows for value in row[5:]} == {"extra"}
