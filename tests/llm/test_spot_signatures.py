"""Tests for SpotSigs against a Python reference implementation."""

from __future__ import annotations

from itertools import combinations

import pytest
import regex

from kerbflow.llm.spot_signatures import (
    ANCHORS,
    likeness,
    match_fingerprints,
    with_signatures,
)
from kerbflow.operators.frames import local_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    replace_random_words,
    create_documents_df,
)

TEXTS = [
    replace_random_words(generate_text(n % 4, 150), n, n // 2)[: 900 - 5 * n]
    for n in range(40)
]
TEXTS += [text for _, text in EDGE_CASE_ROWS] + [
    TEXTS[0].upper(),
    "The. Of!",
    "the end",
]

LETTER = r"[\p{L}\p{M}\p{N}]"
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
ANCHOR = regex.compile(f"(?<!{LETTER})(?:{'|'.join(ANCHORS)})(?!{LETTER})")
TOKEN = regex.compile(rf"(?V1)[{LETTER}--{UNSPACED_SCRIPTS}]+|[^ \t-\r]")


def spots(text, chain=2, spacing=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures, anchors = set(), set(ANCHORS)
    for position, word in enumerate(words):
        if word in anchors:
            content_words = [
                next_word
                for next_word in words[position : position + 40]
                if next_word not in anchors
            ]
            signatures.add((word, *content_words[spacing - 1 :: spacing][:chain]))
    lowered = (text or "").lower()
    for segment in ANCHOR.split(lowered):
        tokens = TOKEN.findall(segment)
        if segment == lowered or (
            len(tokens) >= 16 and 3 * len(segment) >= len(lowered)
        ):
            window_size = chain * spacing + 1
            signatures |= {
                tuple(tokens[n : n + window_size : spacing]) for n in range(len(tokens))
            }
    return signatures or ({text} if text else set())


def jaccard(first, second):
    return len(first & second) / len(first | second) if first or second else 1.0


@pytest.mark.parametrize("settings", [{}, {"chain": 3, "spacing": 2}])
def test_pairwise_similarity_matches_reference(spark, settings):
    pairs = [
        *zip(TEXTS, TEXTS[4:], strict=False),
        (None, ""),
        (TEXTS[0], TEXTS[0].upper()),
    ]
    pairs_df = local_table(spark, pairs, "text STRING, other STRING")
    signatures_df = with_signatures(
        with_signatures(pairs_df, **settings), "other", "others", **settings
    )
    similarity_df = signatures_df.selectExpr(
        "size(signatures)",
        likeness("signatures", "others"),
        likeness("signatures", "others", 0.5),
    )
    for (text, other), (size, exact, pruned) in zip(
        pairs, similarity_df.collect(), strict=True
    ):
        signatures = spots(text, **settings)
        expected = jaccard(signatures, spots(other, **settings))
        assert (size, exact, pruned) == (
            len(signatures),
            expected,
            expected if expected >= 0.5 else None,
        )


def test_texts_without_anchors_have_partial_similarity(spark):
    # Synthetic texts: Cyrillic words, Han characters without spaces, and symbols.
    texts = [
        " ".join(f"слово{n}" for n in range(100)),
        "".join(chr(0x4E00 + n) for n in range(200)),
        "".join(chr(0x2200 + n) for n in range(200)),
    ]
    rows = []
    for text in texts:
        half = len(text) // 2
        rows.append(
            (
                text,
                text.upper(),
                f"{text[:-1]}x",
                text[:half] + generate_text(1, 200)[:half],
            )
        )
    signatures_df = local_table(
        spark, rows, "text STRING, cased STRING, edited STRING, spliced STRING"
    )
    for name in signatures_df.columns:
        signatures_df = with_signatures(signatures_df, name, name)
    similarity_df = signatures_df.selectExpr(
        *(likeness("text", name) for name in signatures_df.columns[1:])
    )
    for cased, edited, spliced in similarity_df.collect():
        assert cased == 1 and 0.9 < edited < 1 and 0.3 < spliced < 0.5


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    members_df, edges_df = match_fingerprints(
        create_documents_df(spark, enumerate(TEXTS)), threshold
    )
    assert "Python" not in edges_df._jdf.queryExecution().executedPlan().toString()
    signatures_by_class = {
        row.class_id: frozenset(spots(TEXTS[row.doc_id]))
        for row in members_df.collect()
    }
    assert len(signatures_by_class) == len({frozenset(spots(text)) for text in TEXTS})
    expected = [
        (pair, similarity)
        for pair in combinations(sorted(signatures_by_class), 2)
        if (similarity := jaccard(*map(signatures_by_class.get, pair))) >= threshold
    ]
    assert len(expected) > 3
    assert (
        sorted((tuple(sorted(edge[:2])), edge.likeness) for edge in edges_df.collect())
        == expected
    )
