"""Exact token counting that runs BPE merges only where needed.

Each text is split into *pre-tokens* at boundaries that no token can cross. Before the job starts,
each vocabulary entry is encoded on its own to check whether it yields a single token. Pre-tokens
matching those entries count as one token; the rest are encoded once per block. No shuffle is needed.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from kerbflow.llm.arrays import lengths_to_offsets, unflatten_strings, flatten_strings
from kerbflow.llm.blocks import with_block_columns

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizer would produce for each full text.

    ``tokenizer_path`` points to a BPE model, either a SentencePiece ``.model`` file or a Hugging
    Face ``.json`` file, and is read on the driver. No BOS or EOS tokens are added, and special
    tokens inside a text get the library's default handling. A null or empty text has zero tokens.
    Only ``text`` is read, so duplicate rows get identical counts.
    """
    path = Path(tokenizer_path)
    counter_classes = {".model": SentencePieceCounter, ".json": HuggingFaceCounter}
    if path.suffix not in counter_classes:
        raise ValueError(f"{path.name} is neither a .model nor a .json file")
    counter = counter_classes[path.suffix](path.read_bytes())
    return with_block_columns(
        docs, "n_tokens BIGINT", lambda block: [counter.count(block["text"])]
    )


class SentencePieceCounter:
    """Token counter for SentencePiece models with identity normalization and a dummy prefix space.

    No piece in such a model has a space after a non-space character, so a pre-token is a run of
    spaces plus the following word. Its first space is stripped, because SentencePiece adds it back
    as the dummy prefix when encoding the pre-token on its own.
    """

    def __init__(self, model: bytes):
        self._library = tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
        probe = "  a  \t\nﬁＡé "
        if tokenizer.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK) or any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        ):
            raise ValueError("this model rewrites text or has pieces that cross words")
        vocab_words = [
            piece[1:].replace(_SPACE_MARK, " ")
            for piece in pieces
            if piece[0] == _SPACE_MARK
        ]
        self.whole_tokens = pa.array(vocab_words, pa.large_binary()).filter(
            self._merge(vocab_words) == 1
        )

    def _merge(self, strings: list) -> np.ndarray:
        return np.fromiter(
            map(len, self._library.encode(strings, num_threads=1)), np.int64
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = flatten_strings(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_nonempty = offsets[1:] > offsets[:-1]
        is_space = data == ord(" ")
        is_split = is_space & ~np.roll(is_space, 1)
        # Splitting at a text's first or last byte would produce an empty pre-token.
        is_split[offsets[:-1][is_nonempty]] = is_split[offsets[1:][is_nonempty] - 1] = (
            False
        )
        is_start = is_split.copy()
        is_start[offsets[:-1][is_nonempty]] = True
        starts = np.flatnonzero(is_start)
        split_offsets = np.append(
            np.column_stack([starts, starts + is_split[starts]]), len(data)
        )
        pre_tokens = unflatten_strings(data, split_offsets).take(
            2 * np.arange(len(starts)) + 1
        )

        encoded = pre_tokens.dictionary_encode()
        is_single_token = pc.is_in(encoded.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        to_tokenize = encoded.dictionary.filter(~is_single_token).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_single_token), np.int64)
        token_counts[~is_single_token] = self._merge(to_tokenize.tolist())
        return np.diff(
            lengths_to_offsets(token_counts.take(encoded.indices))[
                np.searchsorted(starts, offsets)
            ]
        )


class HuggingFaceCounter:
    """Token counter for Hugging Face tokenizers, using their own normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: bytes):
        self._library = tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_patterns = (
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._added_tokens = re.compile("|".join(added_patterns) or "(?!)")
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        vocab_words = {
            token.removesuffix(word_suffix) for token in tokenizer.get_vocab(False)
        }
        self.whole_tokens = {
            word for word in vocab_words if len(tokenizer.model.tokenize(word)) == 1
        }

    def count(self, texts: pa.Array) -> list[int]:
        """Return the number of tokens in each text. Texts with added tokens are encoded in full."""
        tokenizer = self._library
        count_cache = {}
        counts = []
        for text in texts.fill_null("").to_pylist():
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            if (
                self._added_tokens.search(text + normalized)
                or tokenizer.pre_tokenizer is None
            ):
                counts.append(len(tokenizer.encode(text, add_special_tokens=False)))
                continue
            frequencies = Counter(
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )
            to_tokenize = {
                word for word in frequencies if word not in self.whole_tokens
            }
            for word in to_tokenize.difference(count_cache):
                count_cache[word] = len(tokenizer.model.tokenize(word))
            counts.append(
                frequencies.total()
                + sum(
                    frequencies[word] * (count_cache[word] - 1) for word in to_tokenize
                )
            )
        return counts
