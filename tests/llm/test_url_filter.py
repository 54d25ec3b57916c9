"""Tests for URL rules and blocklist filtering on synthetic URLs."""

from __future__ import annotations

from collections import Counter

import pytest

from kerbflow.llm.url_filter import MAX_BLOCKS, UrlRule, canonicalize_url, classify_urls
from kerbflow.operators.frames import local_table
from tests.llm.corpora import collect_multiset

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "net", "/tie"),
    UrlRule("block", "net", "/tie"),
]


def urls(spark, values):
    return local_table(spark, [(url,) for url in values], "url STRING")


def test_rules_take_precedence_over_blocklist(spark):
    long_path = "/" + "a" * 100_000
    expected = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://listed.org/", "listed.org", "/", "org/", "allow"),
        ("http://listed.org?utm_x=/es/", "listed.org", "", None, "block"),
        ("http://É.org:8080/x#a://b/c", "É.org:8080", "/x", None, "allow"),
        ("http://a.net/tie\n", "a.net", "/tie\n", "net/tie", "block"),
        (f"x://a.com{long_path}", "a.com", long_path, None, "allow"),
        ("listed.org/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    blocklist_df = urls(
        spark, ["https://www.listed.org", "http://listed.org/", None, "", "listed.org"]
    )
    classified_df = classify_urls(
        urls(spark, [row[0] for row in expected]), blocklist_df, RULES
    )
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@WWW.Example.com.:443/A/index.html?b=2&utm_source=x&a=1#top": "example.com/A?a=1&b=2",
        "http://m.example.com:8080/a/?ref=x": "example.com:8080/a",
        "http://m.com/": "m.com",
        "file:///etc": None,
    }
    assert (
        dict(urls(spark, expected).selectExpr("url", canonicalize_url("url")).collect())
        == expected
    )


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_join_removes_bloom_filter_false_positives(spark, max_blocks):
    pages_df = spark.range(6000).selectExpr(
        "id", "'https://site' || id % 70 || '.com/' || id AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0"), max_blocks=max_blocks
    )
    blocked_rows = classified_df.filter("verdict = 'block'").collect()
    assert sorted(row.id for row in blocked_rows) == list(range(0, 6000, 3))
    assert classified_df.count() == 6000
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
