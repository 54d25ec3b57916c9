"""URL filtering with site rules and an arbitrarily large blocklist, in pure Spark SQL.

A blocked Bloom filter (Putze, Sanders and Singler 2007) of the blocklist is broadcast. It rules out
most pages, which are never shuffled. Only possible matches are hash-joined to the blocklist to
remove false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from kerbflow.functions.scalars import literal
from kerbflow.llm.tables import unused_column_prefix
from kerbflow.operators.frames import aggregate_by
from kerbflow.workspace import materialize_to_parquet

# A block is eight 64-bit words, and a URL sets one bit in each. With 32 URLs per block, the false
# positive rate is about 0.1%.
_BLOCK_WORDS = 8
_URLS_PER_BLOCK = 32

# Cap the filter at 32 MB. A larger blocklist only sends more false positives to the join.
MAX_BLOCKS = 1 << 19

_HOST = literal(r"://([^/?#]*)")
_PATH = literal(r"://[^/?#]*([^?#]*)")
_QUERY = literal(r"://[^?#]*\?([^#]*)")

# Query parameters used only for referral tracking.
_TRACKING_PARAMS = literal(r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)|^\z")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the paths that start with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    @classmethod
    def named(cls, verdict: str, name: str) -> UrlRule:
        """Parse a rule from a host with an optional path, such as ``example.org/ads/``."""
        host, _, path = name.partition("/")
        return cls(verdict, host, f"/{path}")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def extract_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``."""
    host = f"coalesce(regexp_extract({url}, {_HOST}), '')"
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_path(url: str) -> str:
    """Return SQL for the URL path, from the end of the host to ``?`` or ``#``."""
    return f"coalesce(regexp_extract({url}, {_PATH}), '')"


def canonicalize_url(url: str) -> str:
    """Return SQL for the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.`` or ``m.``, index file, trailing slash,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    strip_pattern = literal(r"^(.*@)?((www|m)\.(?=.*\..))?|\.?(:(80|443)?)?\z")
    host = f"nullif(regexp_replace({extract_host(url)}, {strip_pattern}, ''), '')"
    path = f"regexp_replace({extract_path(url)}, {literal(r'/(index\.(html?|php))?\z')}, '')"
    params = f"split(regexp_extract({url}, {_QUERY}), '&')"
    query = f"array_join(sort_array(filter({params}, item -> item NOT RLIKE {_TRACKING_PARAMS})), '&')"
    return f"trim(TRAILING '?' FROM concat({host}, {path}, '?', {query}))"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to each page.

    Both inputs need a ``url`` column. The longest matching rule applies; ties go to the longer
    host, then to the blocking rule. If no rule matches, a page is blocked when its canonical URL
    is in the blocklist and allowed otherwise. A URL that is null or lacks ``://`` has an empty host
    and path, matches nothing and is allowed; such URLs are ignored in the blocklist. Duplicate
    pages are preserved, and the blocklist is deduplicated.
    """
    url = "string(url)"
    blocked_urls = (
        blocklist.selectExpr(f"{canonicalize_url(url)} AS canonical_url")
        .distinct()
        .dropna()
    )
    blocked_urls = materialize_to_parquet(blocked_urls, "blocklist")
    num_blocks = min(blocked_urls.count() // _URLS_PER_BLOCK + 1, max_blocks)

    prefix = unused_column_prefix(pages, "bloom_")
    block_id = f"pmod(xxhash64(canonical_url), {num_blocks})"
    url_hash = "xxhash64(1, canonical_url)"
    bit_masks = {
        f"{prefix}{word}": f"shiftleft(1L, int(shiftright({url_hash}, {6 * word}) & 63))"
        for word in range(_BLOCK_WORDS)
    }
    word_aggregates = {name: f"bit_or({mask})" for name, mask in bit_masks.items()}
    bloom_filter = aggregate_by(
        blocked_urls, f"{block_id} AS {prefix}", **word_aggregates
    )

    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonicalize_url(url),
    }
    parsed = pages.withColumns({name: expr(sql) for name, sql in url_columns.items()})
    probed = parsed.join(
        broadcast(bloom_filter), expr(f"{block_id} = {prefix}"), "left"
    )
    all_bits_set = " AND ".join(
        f"({name} & {mask}) <> 0" for name, mask in bit_masks.items()
    )
    might_contain = expr(
        f"coalesce(canonical_url IS NOT NULL AND {all_bits_set}, false)"
    )
    bloom_negatives = (
        probed.filter(~might_contain)
        .drop(prefix, *bit_masks)
        .withColumn("listed", lit(False))
    )
    bloom_positives = (
        probed.filter(might_contain)
        .drop(prefix, *bit_masks)
        .join(
            blocked_urls.toDF(prefix).hint("shuffle_hash"),
            expr(f"canonical_url = {prefix}"),
            "left",
        )
        .withColumn("listed", col(prefix).isNotNull())
        .drop(prefix)
    )
    return bloom_negatives.union(bloom_positives).withColumns(
        {
            "rule": expr(_matching_rule_field(rules, "name", "string(NULL)")),
            "verdict": expr(
                _matching_rule_field(rules, "verdict", "IF(listed, 'block', 'allow')")
            ),
        }
    )


def _matching_rule_field(rules: Sequence[UrlRule], field: str, default: str) -> str:
    """Return SQL for ``field`` of the highest-priority matching rule, or ``default`` if none."""
    ranked = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    when_clauses = " ".join(
        f"WHEN endswith('.' || host, {literal('.' + rule.host.lower())})"
        f" AND startswith(path, {literal(rule.path)}) THEN {literal(getattr(rule, field))}"
        for rule in ranked
    )
    return f"CASE {when_clauses} ELSE {default} END" if rules else default
