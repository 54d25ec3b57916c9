"""Test the Jaccard self-join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from kerbflow.definitions import build_query_sql
from kerbflow.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_groups,
)
from kerbflow.llm.queries import near_duplicate_groups
from kerbflow.llm.shingles import shingle_sets
from kerbflow.operators.frames import local_table
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    replace_random_words,
    run_sql,
    create_documents_df,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(rows, width, threshold_percent):
    sets = [shingles(text, width) for _, text in rows]
    return {
        (a, b): intersection_size / union_size
        for a, b in combinations(range(len(rows)), 2)
        if (intersection_size := len(sets[a] & sets[b]))
        and 100 * intersection_size
        >= threshold_percent
        * (union_size := len(sets[a]) + len(sets[b]) - intersection_size)
    }


def groups(rows, width, threshold_percent):
    components = {index: {index} for index in range(len(rows))}
    for a, b in links(rows, width, threshold_percent):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    min_ids = {
        n: min({rows[m][0] for m in components[n]} - {None}, default=None)
        for n in components
    }
    return Counter(
        (row[0], len(shingles(row[1], width)), min_ids[n]) for n, row in enumerate(rows)
    )


def families():
    """Generate near-duplicates around the thresholds, a transitive chain and a pair at exactly 0.85."""
    texts = [
        replace_random_words(generate_text(n % 3, 120), n, n % 5) for n in range(60)
    ]
    chain_words = generate_text(7, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    boundary_words = [f"w{n}" for n in range(23)]
    return [
        *enumerate(
            [
                *texts,
                " ".join(boundary_words),
                " ".join(boundary_words[:20]),
                texts[0].upper(),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]


def overlapping():
    """Generate short texts from a small vocabulary so most candidates reach the second phase."""
    rng = random.Random(3)
    return [(n, " ".join(rng.sample("abcdefghijklmnopqrst", 7))) for n in range(150)]


@pytest.mark.parametrize(
    ("rows", "width", "percent"), [(families, 4, 85), (overlapping, 1, 70)]
)
def test_similarity_groups_match_brute_force(spark, rows, width, percent):
    actual = similarity_groups(create_documents_df(spark, rows()), width, percent / 100)
    assert collect_multiset(actual) == groups(rows(), width, percent)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = list(enumerate(dict.fromkeys(text or "" for _, text in families())))
    members, edges = find_similar_pairs(create_documents_df(spark, rows))
    id_by_digest = {row.digest: row.doc_id for row in members.collect()}
    pairs = [
        (tuple(sorted(map(id_by_digest.get, edge[:2]))), edge.similarity)
        for edge in edges.collect()
    ]
    assert sorted(pairs) == sorted(links(rows, 5, 80).items())


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text, "a"),
        (5, text, "b"),
        (4, replace_random_words(text, 1, 1), "c"),
        (6, other_text, "d"),
        (6, other_text, "d"),
        (6, other_text, "e"),
        (7, "", "f"),
        (7, "", "f"),
        (8, None, "g"),
        (None, generate_text(3, 9), "h"),
    ]
    deduplicated = drop_near_duplicates(
        local_table(spark, rows, "doc_id BIGINT, text STRING, tag STRING")
    )
    assert "".join(sorted(row.tag for row in deduplicated.collect())) in (
        "cdffgh",
        "ceffgh",
    )


def test_shingle_common_to_all_documents_is_distributed_and_ranked_last(spark):
    rows = [(n, f"everywhere pair{n // 2} own{n}") for n in range(200)]
    sets = shingle_sets(
        create_documents_df(spark, rows), width=1, probed_share=1.0
    ).collect()
    assert Counter((row.size, len(row.tokens)) for row in sets) == {(3, 2): 200}
    assert len({max(row.tokens) for row in sets}) == 1
    assert len({min(row.tokens) for row in sets}) == 100


def test_sample_corpus_matches_sql_definition(spark, sample_dir):
    expected = run_sql(build_query_sql("near_duplicate_groups"), sample_dir)
    assert_tables_equal(near_duplicate_groups(spark, sample_dir), expected)
