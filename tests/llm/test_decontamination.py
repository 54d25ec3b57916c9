"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from kerbflow.definitions import build_query_sql
from kerbflow.llm.decontamination import decontaminate, find_contamination
from kerbflow.llm.queries import contamination_report
from kerbflow.operators.frames import local_table
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    collect_multiset,
    generate_text,
    run_sql,
)

BENCHMARK_ITEMS = [(n, generate_text(500 + n, 25)) for n in range(12)] + [
    (20, generate_text(500, 25)),
    (21, "ONE"),
    (22, "of the ka"),
    (22, "Lo, mi!"),
    (None, "tu and"),
    (23, None),
    (24, "..."),
    (25, "ka " * 12),
    (0, generate_text(500, 25)),
]


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination_brute_force(rows, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in BENCHMARK_ITEMS:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, item_ids - {None}))
        )


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_contamination_matches_brute_force(spark, part_bytes):
    def make_excerpt(item_index, start, num_words):
        return " -- ".join(
            BENCHMARK_ITEMS[item_index][1].split()[start : start + num_words]
        )

    texts = [
        f"{generate_text(n, 40)} {make_excerpt(n % 12, n % 5, 6 + n % 9)} {generate_text(-n, n)}"
        for n in range(60)
    ]
    texts += [
        make_excerpt(3, 0, 5),
        make_excerpt(3, 5, 5),
        f"{make_excerpt(2, 0, 10)} {make_excerpt(10, 3, 14)}",
    ]
    rows = [*enumerate([*texts, "KA " * 500]), *EDGE_CASE_ROWS]
    benchmark = local_table(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    docs = local_table(spark, rows, "doc_id BIGINT, text STRING")
    actual = find_contamination(docs, benchmark, part_bytes=part_bytes)
    assert collect_multiset(
        actual, "doc_id", "n_words", "n_hit", "item_ids"
    ) == Counter(find_contamination_brute_force(rows))


def test_merges_and_removes_contaminated_spans(spark):
    benchmark = local_table(spark, [(1, "a b c d"), (2, "é f")], SCHEMAS["benchmark"])
    rows = [
        (1, "Keep: A, b c d é f; and a b. é f", 0),
        (2, "b c d", 5),
        (3, None, 7),
        (4, "", 0),
    ]
    docs = local_table(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    spans = (
        find_contamination(docs, benchmark, window=3)
        .filter("doc_id = 1")
        .first()
        .hit_spans
    )
    assert spans == [(1, 7), (10, 12)]
    cleaned = decontaminate(docs, benchmark, window=3)
    assert collect_multiset(cleaned) == Counter(
        [(1, "Keep: ; and a b. ", 17), *rows[2:]]
    )


def test_sample_corpus_matches_sql_definition(spark, sample_dir):
    expected = run_sql(build_query_sql("contamination_report"), sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(contamination_report(spark, sample_dir), expected)
