"""Vectorized word splitting and hashing for batches of text, without a Python object per word.

Words are identified by 64-bit hashes. Two different words collide with probability 1 in 2^64.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwright.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    gather,
    mix64,
    ragged_ranges,
)

WHITESPACE = " \t\n\v\f\r"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


# A word is a run of any characters except ASCII whitespace.
WHITESPACE_SPLIT_TABLE = _build_translation_table(WHITESPACE)
# A word is a run of ASCII letters, digits and non-ASCII characters.
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    "".join(map(chr, [*range(33), 127])) + string.punctuation
)


class WordSpans(NamedTuple):
    """Word offsets into ``data``, the normalised UTF-8 bytes of a batch."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return one row of word hashes per text."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_windows[starts] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = ragged_ranges(1, (lengths[long_idx] - 1) >> 3)
        word_idx = np.repeat(long_idx, extra_chunks.lengths)
        offsets = extra_chunks.values << 3
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return RaggedArray(hashes, np.searchsorted(self.starts, self.text_starts))

    def stems(self, max_bytes: int) -> WordSpans:
        """Truncate each word to at most ``max_bytes`` bytes."""
        return self._replace(ends=np.minimum(self.ends, self.starts + max_bytes))

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        starts = self.starts[indices]
        word_bytes = gather(self.data, starts, self.ends[indices] - starts).to_binary()
        return [
            word.decode(errors="replace")
            for word in word_bytes.to_numpy(zero_copy_only=False)
        ]


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts."""
    blobs = texts.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
) -> WordSpans:
    """Lowercase A-Z in non-null texts and split them into words."""
    spaced = utf8_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
    # The padding lets the last word be read eight bytes at a time.
    data = np.frombuffer(
        spaced.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    return WordSpans(
        data, boundaries[::2].copy(), boundaries[1::2].copy(), spaced.bounds
    )
