"""Encode texts as subword token ids using a ``tokenizers`` definition file."""

import os
import re
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pollbook.llm.blocks import (
    Ragged,
    offsets_from_sizes,
    cache_per_worker,
    split_words,
)

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_WORDS_REMEMBERED = 2_000_000
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,]?)")


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer definition from a file on the driver, defaulting to the word BPE in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {_DEFAULT_TOKENIZER_FILE}."
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")


class SubwordEncoder:
    """Encode texts to the same ids as the underlying tokenizer, without special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word
    is then tokenized once and cached, which is many times faster. Otherwise, texts are tokenized whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sample_text = " It 's  of the\t1 2\n\v. ,\f\rend "
        self._by_word = self._ids(sample_text) == list(
            chain.from_iterable(map(self._ids, sample_text.split()))
        )
        self._word_encoder = self._plain_word_encoder() or self._ids
        self._words = pa.array([], pa.string())
        self._word_ids = Ragged(np.empty(0, np.uint32), offsets_from_sizes([]))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_word_encoder(self) -> Callable[[str], list[int]] | None:
        """Build a fast path that passes plain words directly to the tokenizer's model, or None if ids could differ.

        Normalisation and pre-tokenization dominate tokenizer run time. For a run of Latin letters, these steps
        usually reduce to a per-character translation.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens))
        ):
            return None
        letter_pieces = {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )
            for letter in _LETTERS
        }
        translation_table = {
            letter: "".join(piece for piece, _ in pieces)
            for letter, pieces in letter_pieces.items()
        }
        tokenize = self._tokenizer.model.tokenize
        suffix_ids = {suffix: self._ids(suffix) for suffix in ("", ".", ",")}

        def encode(word: str) -> list[int]:
            if match := _PLAIN_WORD_PATTERN.fullmatch(word):
                return [
                    token.id
                    for token in tokenize(match[1].translate(translation_table))
                ] + suffix_ids[match[2]]
            return self._ids(word)

        samples = (
            word + suffix
            for word in (_LETTERS[::2], _LETTERS[::-2], "theWord", *_LETTERS)
            for suffix in suffix_ids
        )
        return (
            encode
            if all(encode(sample) == self._ids(sample) for sample in samples)
            else None
        )

    def _remember(self, words: pa.Array) -> None:
        ids, end_offsets = array("I"), array("q")
        for word in words.to_numpy(zero_copy_only=False):
            ids.fromlist(self._word_encoder(word))
            end_offsets.append(len(ids))
        cached_ids, cached_offsets = self._word_ids
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = Ragged(
            np.append(cached_ids, ids),
            np.append(cached_offsets, np.add(end_offsets, len(cached_ids))),
        )

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache. Frequent words appear early, so the older half covers most text."""
        keep_count = _WORDS_REMEMBERED // 2
        ids, offsets = self._word_ids
        self._words, self._word_ids = self._words[:keep_count], Ragged(
            ids[: offsets[keep_count]], offsets[: keep_count + 1]
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any that are missing. ``words`` must be distinct."""
        if len(self._words) > _WORDS_REMEMBERED:
            self._forget_newer_half()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        return cache_indices

    def encode(
        self,
        texts: pa.Array,
        end_id: int,
        presplit: tuple[pa.Array, Ragged] | None = None,
    ) -> Ragged:
        """Return each text's token ids followed by ``end_id``. Pass ``presplit`` to reuse a ``split_words`` result."""
        if self._by_word:
            words, text_words = presplit or split_words(texts)
            cache_indices = Ragged(
                self._places(words.cast(pa.string())), np.arange(len(words) + 1)
            )
            ids, offsets = text_words.expand(cache_indices.expand(self._word_ids))
        else:
            rows = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
            ids = np.concatenate(rows)
            offsets = offsets_from_sizes([len(row) for row in rows])
        return Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


def broadcast_encoder(
    spark: SparkSession, definition: str
) -> Callable[[], SubwordEncoder]:
    """Return a getter for the worker's cached encoder. Executors do not need a copy of the tokenizer file."""
    return cache_per_worker(spark, SubwordEncoder, definition)
