"""Tests for license detection on synthetic documents with injected license notices."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kerbflow.llm.license_templates import TEMPLATES
from kerbflow.llm.licenses import align, scan_licenses, winnow
from kerbflow.llm.queries import license_report
from kerbflow.llm.tables import load
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    create_documents_df,
)

MIT = " ".join(TEMPLATES[0].text.split())


def collect_license_matches(spark, texts):
    rows = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    return [
        [
            (name, coverage, row.text[start:end])
            for name, coverage, start, end in row.license_matches
        ]
        for row in rows
    ]


def test_detects_every_template_with_full_coverage(spark):
    notices = [template.text.strip().rstrip("./") for template in TEMPLATES]
    texts = [
        f"😀 {generate_text(n, 50)}\n{notice}.\n{generate_text(-n, 50)}"
        for n, notice in enumerate(notices)
    ]
    expected = [
        [(t.license, 1.0, notice)] for t, notice in zip(TEMPLATES, notices, strict=True)
    ]
    assert collect_license_matches(spark, texts) == expected


def test_rewording_lowers_coverage(spark):
    edited = MIT.replace("free of charge, ", "").replace(
        "any person", "any real or legal person"
    )
    commented = "\n".join(f"# {word.upper()}" for word in edited.split())
    [[(license, coverage, span)], fragment_matches] = collect_license_matches(
        spark, [commented, MIT[:200]]
    )
    word_count = len(MIT.replace("/", " ").split())
    assert (license, coverage) == ("MIT", pytest.approx((word_count - 3) / word_count))
    assert span.startswith("PERMISSION") and span.endswith("SOFTWARE")
    assert fragment_matches == []


def test_notices_require_keywords_and_can_match_repeatedly(spark):
    reserved_match = ("All-Rights-Reserved", 1.0, "All rights reserved")
    texts = ["Released under the XYZ License", "All rights", "reserved"]
    texts += [
        "All rights reserved. " * 3,
        f"{generate_text(1, 30_000)} Licensed under the MIT license",
    ]
    expected = [
        [],
        [],
        [],
        [reserved_match] * 3,
        [("MIT", 0.8, "under the MIT license")],
    ]
    assert collect_license_matches(spark, texts) == expected


def test_edge_case_rows_have_no_licenses(spark):
    actual = collect_multiset(
        scan_licenses(create_documents_df(spark, EDGE_CASE_ROWS)),
        "licenses",
        "license_matches",
    )
    assert actual == {((), ()): len(EDGE_CASE_ROWS)}


def test_report_agrees_with_substring_search_on_sample_corpus(spark, sample_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }
    report_df = license_report(spark, sample_dir).join(
        load(spark, sample_dir, "documents"), "doc_id"
    )
    for row in report_df.collect():
        assert {name for name, notice in notices.items() if notice in row.text} <= set(
            row.licenses
        )
        assert not row.licenses or any(
            word in row.text.lower() for word in ("licen", "rights")
        )


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, 4).tolist() == [3, 6, 8, 11, 15]


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(1)
    for _ in range(200):
        first, second = (rng.choices("abc", k=rng.randint(1, 12)) for _ in range(2))
        score_matrix = np.zeros((len(first) + 1, len(second) + 1), int)
        for i, j in np.ndindex(len(first), len(second)):
            match_score = 2 if first[i] == second[j] else -1
            gap_score = max(score_matrix[i, j + 1], score_matrix[i + 1, j]) - 1
            score_matrix[i + 1, j + 1] = max(
                0, score_matrix[i, j] + match_score, gap_score
            )
        score, pairs = align(first, second, -12, 12)
        assert score == score_matrix.max() and all(
            first[i] == second[j] for i, j in pairs
        )
