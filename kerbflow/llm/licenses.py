"""Detect license texts and notices in documents, including slightly reworded ones.

Winnowed fingerprints of the templates (Schleimer, Wilkerson and Aiken 2003) form an inverted index.
Each hit identifies a template and its implied start offset, and a banded local alignment around
that diagonal measures the template's coverage. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from kerbflow.llm.blocks import with_block_columns
from kerbflow.llm.license_templates import TEMPLATES, LicenseTemplate
from kerbflow.llm.words import ALPHANUMERIC, Words, hash_ngrams

NGRAM_WORDS = 3
WINNOWING_WINDOW = 4

# Maximum number of words by which an alignment may deviate from the diagonals of its hits.
BAND_WORDS = 12

# Limit the index size, as every task holds a copy in memory.
MAX_TEMPLATE_CHARS = 32 << 20

_MATCH_SCORE, _MISS_PENALTY = 2, 1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add the sorted ``licenses`` detected in each text and its ``license_matches`` in text order.

    A match has a ``license``, a ``coverage`` (the fraction of template words matched in order)
    and a half-open span of code points, ``start`` to ``end``. Case, punctuation and line breaks are
    ignored. Among overlapping matches the highest-scoring is kept; ties go to the earlier template.
    Null or empty texts get empty lists. Only ``text`` is read, so duplicate rows get equal lists.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARS} characters")
    return with_block_columns(
        docs,
        "licenses ARRAY<STRING>,"
        " license_matches ARRAY<STRUCT<license: STRING, coverage: DOUBLE, start: INT, end: INT>>",
        _TemplateIndex(templates, min_coverage).scan,
    )


def winnow(ngram_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, rightmost on ties."""
    reversed_windows = sliding_window_view(ngram_hashes, window)[:, ::-1]
    return np.unique(
        np.arange(window - 1, len(ngram_hashes)) - reversed_windows.argmin(axis=1)
    )


def align(
    template: Sequence, words: Sequence, low: int, high: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment (Smith-Waterman) within the band ``low <= j - i <= high``.

    Returns the score and the index pairs (i, j) of matching elements, in order.
    """
    empty_cell = best_cell = (0, None)
    prev_row, by_score = {}, itemgetter(0)
    for i, template_word in enumerate(template):
        row = {}
        for j in range(max(i + low, 0), min(i + high + 1, len(words))):
            score, path = diagonal = prev_row.get(j - 1, empty_cell)
            if words[j] == template_word:
                row[j] = (score + _MATCH_SCORE, (i, j, path))
                best_cell = max(best_cell, row[j], key=by_score)
                continue
            score, path = max(
                diagonal,
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
                key=by_score,
            )
            if score > _MISS_PENALTY:
                row[j] = (score - _MISS_PENALTY, path)
        prev_row = row
    pairs, (score, path) = [], best_cell
    while path:
        i, j, path = path
        pairs.append((i, j))
    return score, pairs[::-1]


@dataclass(frozen=True)
class _TemplateMatch:
    """An alignment of a template with the words ``first`` to ``last`` (inclusive) of a block."""

    template: int
    score: int
    coverage: float
    first: int
    last: int


class _TemplateIndex:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.min_coverage = min_coverage
        self.licenses = [template.license for template in templates]
        self.words = [_hash_words(template.text) for template in templates]
        self.key_words = [
            set(_hash_words(template.key_words)) for template in templates
        ]
        self.postings = defaultdict(list)
        for template_id, words in enumerate(self.words):
            if len(words) < NGRAM_WORDS:
                raise ValueError(
                    f"a template of {self.licenses[template_id]} has too few words"
                )
            ngram_hashes = hash_ngrams(np.array(words, np.uint64), NGRAM_WORDS)
            # Keep more n-grams for short notices, or a single changed word could prevent a match.
            window = min(WINNOWING_WINDOW, len(ngram_hashes) // 8 + 1)
            for position in winnow(ngram_hashes, window).tolist():
                self.postings[int(ngram_hashes[position])].append(
                    (template_id, position)
                )
        self.fingerprints = pa.array(list(self.postings), pa.uint64())

    def scan(self, block: pa.RecordBatch) -> tuple[list, list]:
        words = Words.of(block["text"], ALPHANUMERIC)
        matches_by_row = [[] for _ in range(len(block))]
        for row, matches in groupby(self._matches(words), itemgetter(0)):
            text_bytes = words.data[words.text_starts[row] : words.text_starts[row + 1]]
            continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)
            for match in _drop_overlapping_matches([match for _, match in matches]):
                byte_span = [
                    words.starts[match.first],
                    words.ends[match.last],
                ] - words.text_starts[row]
                start, end = (
                    byte_span - np.searchsorted(continuation_offsets, byte_span)
                ).tolist()
                matches_by_row[row].append(
                    (self.licenses[match.template], match.coverage, start, end)
                )
        return [
            sorted({match[0] for match in matches}) for matches in matches_by_row
        ], matches_by_row

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, template ID, lowest diagonal, highest diagonal) per group of nearby hits."""
        ngram_hashes = hash_ngrams(hashes, NGRAM_WORDS)
        hits = np.flatnonzero(
            pc.is_in(ngram_hashes, self.fingerprints).to_numpy(zero_copy_only=False)
        )
        rows = np.searchsorted(words.bounds, hits, side="right") - 1
        seeds = {
            (row, template_id, hit - position)
            for row, hit in zip(rows.tolist(), hits.tolist(), strict=True)
            for template_id, position in self.postings[int(ngram_hashes[hit])]
        }
        for (row, template_id), group in groupby(sorted(seeds), itemgetter(0, 1)):
            max_span = len(self.words[template_id]) // 2
            low = high = next(group)[2]
            for *_, diagonal in group:
                if diagonal - high > 2 * BAND_WORDS or diagonal - low > max_span:
                    yield row, template_id, low, high
                    low = diagonal
                high = diagonal
            yield row, template_id, low, high

    def _matches(self, words: Words) -> Iterator[tuple[int, _TemplateMatch]]:
        hashes = words.hashes()
        cached_align = cache(align)
        for row, template_id, low, high in self._candidates(words, hashes):
            template, key_words = self.words[template_id], self.key_words[template_id]
            band = min(BAND_WORDS, len(template) // 4)
            start = max(low - band, int(words.bounds[row]))
            end = min(high + band + len(template), words.bounds[row + 1])
            region = tuple(hashes[start:end].tolist())
            if not key_words.issubset(region):
                continue
            score, pairs = cached_align(
                template, region, low - band - start, high + band - start
            )
            coverage = len(pairs) / len(template)
            if coverage >= self.min_coverage and key_words.issubset(
                template[i] for i, _ in pairs
            ):
                first = start + pairs[0][1]
                last = start + pairs[-1][1]
                yield row, _TemplateMatch(template_id, score, coverage, first, last)


def _hash_words(text: str) -> tuple[int, ...]:
    return tuple(Words.of(pa.array([text]), ALPHANUMERIC).hashes().tolist())


def _drop_overlapping_matches(matches: list[_TemplateMatch]) -> list[_TemplateMatch]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first)
    ):
        span = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first)
