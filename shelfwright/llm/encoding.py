"""Encode text as token IDs using a ``tokenizers`` definition file and a word-level cache."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwright.llm.arrays import RaggedArray, lengths_to_offsets, cells, gather
from shelfwright.llm.corpus import cache_per_worker
from shelfwright.llm.words import WordSpans, split_words

# The cache has 2^21 word slots and a pool of CACHED_IDS token IDs: 64 MB in total.
CACHE_BITS = 21
CACHED_IDS = 2**23

# The cache is enabled only if cached and direct encoding agree on these texts.
_PROBE_TEXTS = [
    "It's 42, Bob.  We'll\tSEE,\r\nÉcole\v(x.y)\f...",
    " lead and trail ",
    "\n",
    "",
]
# Number of alphabetic words batched into each line passed to the tokenizer.
WORDS_PER_LINE = 64


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: Path | str
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder. Only the driver needs access to the file."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: Encoder(definition))


class Encoder:
    """Produces the same IDs as ``tokenizers``, without added special tokens, padding or truncation.

    If the tokenizer folds case, drops whitespace and splits before commas and periods, a text's
    IDs are the concatenation of its words' IDs, so only cache misses need to be tokenized. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str, cached_ids: int = CACHED_IDS) -> None:
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._ends_word = _word_end_flags(self._tokenizer)
        added = self._tokenizer.get_added_tokens_decoder().values()
        # Case folding is unsafe for added tokens and for letters followed by a combining mark.
        self._unfoldable = "|".join(
            [r"[A-Z]\pM", *(f"(?i:{re.escape(t.content)})" for t in added)]
        )
        self._cache = np.zeros(
            2**CACHE_BITS, [("word", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = np.empty(cached_ids, np.uint32)
        self._used = 0
        probe_ids = self._encode_words(split_words(pa.array(_PROBE_TEXTS)))
        self._words_suffice = all(
            map(np.array_equal, probe_ids, self._ask_library(_PROBE_TEXTS))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of unsigned 32-bit token IDs for each non-null text."""
        if not self._words_suffice:
            return self._ask_library(texts.to_pylist())
        is_special = np.array(pc.match_substring_regex(texts, self._unfoldable))
        if not is_special.any():
            return self._encode_words(split_words(texts))
        plain_ids = self._encode_words(split_words(texts.filter(~is_special)))
        special_ids = self._ask_library(texts.filter(is_special).to_pylist())
        return _interleave_rows(plain_ids, special_ids, is_special)

    def _encode_words(self, words: WordSpans) -> RaggedArray:
        words = _split_trailing_punctuation(words)
        hashes = words.hashes()
        codes, unique_hashes = pd.factorize(hashes.values)
        if self._used > 3 * len(self._pool) // 4:
            self._cache[:], self._used = 0, 0
        slots = cells(unique_hashes, CACHE_BITS)
        entries = self._cache.take(slots)
        misses = np.flatnonzero(entries["word"] != unique_hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        new_ids = self._ask_for_words(words.spelled(word_indices[misses]))
        entries["word"][misses] = unique_hashes[misses]
        entries["start"][misses] = self._store(new_ids.values) + new_ids.bounds[:-1]
        entries["length"][misses] = new_ids.lengths
        self._cache[slots[misses]] = entries[misses]
        ids = gather(self._pool, entries["start"][codes], entries["length"][codes])
        return RaggedArray(ids.values, ids.bounds[hashes.bounds])

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start

    def _ask_for_words(self, words: list[str]) -> RaggedArray:
        """Return the token IDs of each word.

        The tokenizer's per-text overhead is as large as the cost of encoding a word, so alphabetic
        words are batched into lines and the output is split on end-of-word tokens. If a line has
        more such tokens than words, its words are encoded individually, like non-alphabetic words.
        """
        alpha_idx = np.flatnonzero([word.isalpha() for word in words])
        lines = RaggedArray(
            alpha_idx,
            np.append(np.arange(0, len(alpha_idx), WORDS_PER_LINE), len(alpha_idx)),
        )
        word_array = np.array(words, object)
        ids = self._ask_library(
            [" ".join(word_array[alpha_idx[a:b]]) for a, b in pairwise(lines.bounds)]
        )
        valid_lines = np.flatnonzero(
            ids.sums(self._ends_word[ids.values]) == lines.lengths
        )
        valid_ids = ids.take(valid_lines).values
        ids_by_word = RaggedArray(
            valid_ids, np.append(0, 1 + np.flatnonzero(self._ends_word[valid_ids]))
        )
        needs_fallback = np.ones(len(words), bool)
        needs_fallback[lines.take(valid_lines).values] = False
        return _interleave_rows(
            ids_by_word,
            self._ask_library(word_array[needs_fallback].tolist()),
            needs_fallback,
        )

    def _ask_library(self, texts: list[str]) -> RaggedArray:
        rows = []
        for start in range(0, len(texts), 1024):
            batch = texts[start : start + 1024]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            rows += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return RaggedArray(
            np.fromiter(chain.from_iterable(rows), np.uint32),
            lengths_to_offsets(lengths),
        )


def _word_end_flags(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token ID, of tokens with the model's end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    flags = np.zeros(max(vocabulary.values()) + 1, bool)
    flags[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return flags


def _interleave_rows(
    first: RaggedArray, second: RaggedArray, is_second: np.ndarray
) -> RaggedArray:
    """Interleave two arrays, taking rows from ``second`` where ``is_second`` is true."""
    lengths = np.concatenate([first.lengths, second.lengths])
    combined = RaggedArray(
        np.concatenate([first.values, second.values]), lengths_to_offsets(lengths)
    )
    return combined.take(np.argsort(np.argsort(is_second, kind="stable")))


def _split_trailing_punctuation(words: WordSpans) -> WordSpans:
    """Split off a trailing comma or period after a letter to reduce the distinct word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    is_punct = (last_byte == ord(",")) | (last_byte == ord("."))
    split_idx = np.flatnonzero(
        is_punct & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    )
    offsets = words.ends[split_idx] - 1
    return words._replace(
        starts=np.insert(words.starts, split_idx + 1, offsets),
        ends=np.insert(words.ends, split_idx, offsets),
    )
