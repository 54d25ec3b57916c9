"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke 2008) in pure Spark SQL.

Stop words are frequent in prose and rare in menus and adverts. Each one therefore serves as an
*anchor*, and forms a *signature* with a chain of the content words that follow it. A document's
fingerprint is the set of its signatures.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import with_columns, aggregate_by
from kerbflow.workspace import materialize_to_parquet

# Articles, forms of "to be" and "to have", and the most common prepositions and conjunctions.
ANCHORS_BY_LANGUAGE = {
    "en": "the a an is are was were be has have had of to in and that for with",
    "de": "der die das den dem des ein eine ist sind war hat von zu und mit",
    "fr": "le la les un une est sont ont de du et que dans pour",
    "es": "el los las una es son del en y por con para",
}
ANCHORS = tuple(
    word for words in ANCHORS_BY_LANGUAGE.values() for word in words.split()
)

THRESHOLD = 0.8

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_SEPARATOR = f"[^{_WORD_CHARS}]+"

# A token is a word, a symbol, or one character of a script that is written without spaces.
_UNSPACED_SCRIPTS = "".join(
    rf"\p{{Is{script}}}"
    for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
)
_TOKEN = rf"[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPTS}]]+|\S"

# Minimum token count of an anchorless span. Shorter gaps between anchors are normal in prose.
_ANCHORLESS_TOKENS = 16


def signatures(
    text: str, anchors: Sequence[str] = ANCHORS, chain: int = 2, spacing: int = 1
) -> str:
    """Return SQL for the sorted, distinct, case-insensitive 64-bit signatures of a full text.

    A chain takes every ``spacing``-th content word after its anchor until it has ``chain`` words
    or the text ends. If a text has no anchors, every token starts a chain of tokens. The same
    fallback applies to long anchorless spans covering at least a third of the text, so they are
    still represented when mixed with prose. A whitespace-only text has one signature, the hash of
    the full text. A null or empty text has none.
    """
    is_anchor = f"word IN ({', '.join(map(literal, anchors))})"
    # The n-th anchor (zero-based) is preceded by (place - n) content words.
    chain_terms = ", ".join(
        f"get(content, place - n + {spacing * k - 1})" for k in range(1, chain + 1)
    )
    anchor_positions = f"array_compact(transform(words, (word, place) -> IF({is_anchor}, place, NULL)))"
    chain_hashes = _let(
        "content",
        f"filter(words, word -> NOT {is_anchor})",
        f"transform({anchor_positions}, (place, n) -> xxhash64(words[place], {chain_terms}))",
    )
    hashes = _let(
        "words",
        f"split(lower({text}) || ' ', {literal(_WORD_SEPARATOR)})",
        chain_hashes,
    )
    hashes = (
        f"concat({hashes}, {_anchorless_signatures(text, anchors, chain, spacing)})"
    )
    distinct_hashes = f"IF(size(spots) > 0, sort_array(array_distinct(spots)), array(xxhash64({text})))"
    return f"IF({text} <> '', {_let('spots', hashes, distinct_hashes)}, array())"


def _anchorless_signatures(
    text: str, anchors: Sequence[str], chain: int, spacing: int
) -> str:
    anchor_pattern = f"(?<![{_WORD_CHARS}])(?:{'|'.join(map(re.escape, anchors))})(?![{_WORD_CHARS}])"
    chain_terms = ", ".join(
        f"get(tokens, place + {spacing * k})" for k in range(1, chain + 1)
    )
    chain_hashes = _let(
        "tokens",
        f"regexp_extract_all(bare, {literal(_TOKEN)}, 0)",
        f"IF(bare = lowered OR size(tokens) >= {_ANCHORLESS_TOKENS},"
        f" transform(tokens, (token, place) -> xxhash64(token, {chain_terms})), array())",
    )
    long_spans = f"filter(split(lowered, {literal(anchor_pattern)}), bare -> length(bare) >= third)"
    long_spans = _let("third", "length(lowered) / 3", long_spans)
    return _let(
        "lowered",
        f"lower({text})",
        f"flatten(transform({long_spans}, bare -> {chain_hashes}))",
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once; an alias would be inlined in each loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_signatures(
    docs: DataFrame, text: str = "text", out: str = "signatures", **settings
) -> DataFrame:
    """Add the :func:`signatures` of a text column. Duplicate texts get identical signatures."""
    return docs.withColumn(out, expr(signatures(f"string(`{text}`)", **settings)))


def format_fingerprint(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as space-separated hexadecimal signatures."""
    return f"array_join(transform({fingerprint}, signature -> hex(signature)), ' ')"


def length_partition(length: str, threshold: float) -> str:
    """Return SQL for a set's length partition; sets matching at ``threshold`` are at most 1 apart."""
    return f"IF({length} > 0, int(log({literal(1.000001 / threshold)}, {length})), -2)"


def likeness(left: str, right: str, threshold: float = 0.0) -> str:
    """Return SQL for the Jaccard similarity of two fingerprints, or null if below ``threshold``.

    The intersection is skipped if the set sizes rule out a match. Two empty sets have similarity 1.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    lengths = f"bigint(size({left})), bigint(size({right}))"
    union_size = f"(bigint(size({left})) + size({right}) - shared)"
    jaccard = f"coalesce(try_divide(shared, {union_size}), 1D)"
    similarity = _let(
        "shared",
        f"bigint(size(array_intersect({left}, {right})))",
        f"IF({denominator} * shared >= {numerator} * {union_size}, {jaccard}, NULL)",
    )
    return f"IF({denominator} * least({lengths}) >= {numerator} * greatest({lengths}), {similarity}, NULL)"


def is_match(left: str, right: str, threshold: float = THRESHOLD) -> str:
    """Return SQL testing that fingerprints are within one partition and meet the threshold."""
    left_partition, right_partition = (
        length_partition(f"size({side})", threshold) for side in (left, right)
    )
    return f"abs({left_partition} - {right_partition}) <= 1 AND {likeness(left, right, threshold)} IS NOT NULL"


def match_fingerprints(
    docs: DataFrame, threshold: float = THRESHOLD, **settings
) -> tuple[DataFrame, DataFrame]:
    """Find all documents whose fingerprints have a Jaccard similarity of at least ``threshold``.

    Returns the class memberships (``doc_id`` and ``class_id`` for each input row) and the edges
    between classes (``class_id``, ``other_class_id`` and ``likeness``). A class groups documents
    with the same fingerprint and is keyed by its SHA-256 digest, so exact duplicates are never
    paired. Null and empty texts form one class with no edges. Document IDs are passed through
    and may be null or duplicated.

    Candidate pairs are pruned by length, prefix and positional filtering: two sets must be in the
    same or adjacent length partitions, and share a signature early enough in rarest-first order
    for the remaining signatures to reach the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    fingerprints = with_signatures(docs.select("doc_id", "text"), **settings).drop(
        "text"
    )
    fingerprints = materialize_to_parquet(
        with_columns(
            fingerprints, class_id=f"sha2({format_fingerprint('signatures')}, 256)"
        ),
        "fingerprints",
    )
    classes = materialize_to_parquet(
        fingerprints.drop("doc_id").dropDuplicates(["class_id"]), "fingerprint-classes"
    )

    class_signatures = classes.selectExpr(
        "class_id", "explode(signatures) AS signature"
    )
    frequencies = materialize_to_parquet(
        aggregate_by(class_signatures, "signature", uses="count(*)").filter("uses > 1"),
        "spots",
    )
    ranked = aggregate_by(
        class_signatures.join(frequencies, "signature", "left"),
        "class_id",
        length="count(*)",
        shared="sort_array(collect_list(IF(uses > 1, struct(uses, signature), NULL))).signature",
    )
    inverted_index = ranked.selectExpr(
        "class_id",
        "length",
        "size(shared) AS n_shared",
        "posexplode(shared) AS (place, signature)",
    ).selectExpr(
        "signature",
        f"{length_partition('length', threshold)} AS partition",
        "class_id",
        "length",
        "bigint(n_shared - place) AS rest",
    )
    inverted_index = materialize_to_parquet(
        inverted_index.filter(f"{denominator} * rest >= {numerator} * length"),
        "spot-index",
    )
    probes = inverted_index.selectExpr(
        "signature",
        "explode(array(partition - 1, partition)) AS partition",
        "class_id AS other_class_id",
        "length AS other_length",
        "rest AS other_rest",
    )
    candidates = inverted_index.join(probes, ["signature", "partition"]).filter(
        "(length < other_length OR length = other_length AND class_id < other_class_id)"
        f" AND {numerator + denominator} * least(rest, other_rest) >= {numerator} * (length + other_length)"
    )
    other_classes = classes.selectExpr(
        "class_id AS other_class_id", "signatures AS other_signatures"
    )
    pairs = candidates.select("class_id", "other_class_id").distinct()
    edges = (
        pairs.join(classes, "class_id")
        .join(other_classes, "other_class_id")
        .selectExpr(
            "class_id",
            "other_class_id",
            f"{likeness('signatures', 'other_signatures', threshold)} AS likeness",
        )
    )
    return fingerprints.select("doc_id", "class_id"), edges.dropna(subset="likeness")
