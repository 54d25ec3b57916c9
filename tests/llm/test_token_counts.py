"""Tests for token counts against the sentencepiece and tokenizers libraries."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from kerbflow.llm.queries import TOKENIZER, token_report
from kerbflow.llm.tables import load
from kerbflow.llm.token_counts import (
    SentencePieceCounter,
    count_tokens,
    resolve_tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, create_documents_df

TEXT_FRAGMENTS = (
    " ",
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r\n",
    "\t",
    "the",
    "The",
    "tion",
    "'s",
    "12",
    "é",
    "語",
    "😀",
    "\x00",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    ");",
    "\u00a0",
)


def make_reference_token_counter(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
        return lambda text: len(encode(text or ""))
    encode = tokenizers.Tokenizer.from_file(path).encode
    return lambda text: len(encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(3000)
    ]
    rows = [*enumerate([*texts, "a<|endoftext|> b"]), *EDGE_CASE_ROWS]
    reference_counter = make_reference_token_counter(name)
    result_df = count_tokens(
        create_documents_df(spark, rows), resolve_tokenizer_path(name)
    )
    assert collect_multiset(result_df) == Counter(
        (*row, reference_counter(row[1])) for row in rows
    )


def test_fast_path_only_includes_single_token_words():
    single_token_words = SentencePieceCounter(
        resolve_tokenizer_path(TOKENIZER).read_bytes()
    ).whole_tokens.to_pylist()
    reference_counter = make_reference_token_counter(TOKENIZER)
    assert (
        len(single_token_words) > 10_000
        and b"the" in single_token_words
        and {reference_counter(word) for word in single_token_words} == {1}
    )


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    reference_counter = make_reference_token_counter(TOKENIZER)
    expected = Counter(
        (
            row.doc_id,
            len(row.text.encode()),
            token_count := reference_counter(row.text),
            token_count > 4096,
        )
        for row in load(spark, sample_dir, "documents").collect()
    )
    assert collect_multiset(token_report(spark, sample_dir)) == expected
