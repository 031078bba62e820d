"""Word shingle sets, and signatures such that any two similar sets share at least one.

Similar sets differ in at most ``d`` shingles. If the shingles are hashed into more than ``d``
buckets, at least one bucket is identical in both sets (pigeonhole principle). When buckets are
sorted by their contents alone, the first such bucket is among the first ``d + 1`` of either set
(prefix filtering). The signatures are the hashes of those buckets. Buckets with many rare shingles
sort first, so unrelated texts rarely share a signature, even if they share boilerplate.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    cells,
    mix64,
    ragged_ranges,
)
from shelfwright.llm.corpus import aggregate_corpus_counts
from shelfwright.llm.words import split_words

# Shingle frequencies are counted in a sketch with 2^22 cells.
SKETCH_BITS = 22
# Weight of a shingle whose sketch cell is not frequent. Others get their information content in bits.
RARE_WEIGHT_CUTOFF = 255

_WEIGHT_BITS = 13


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each text's distinct ``width``-word shingles. A shorter text forms a single shingle."""
    words = split_words(texts).hashes()
    starts = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ragged_ranges(starts[:-1], words.lengths).values] = words.values
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift - width]
    positions = ragged_ranges(
        starts[:-1], np.maximum(words.lengths - width + 1, words.lengths > 0)
    )
    return RaggedArray(mix64(hashes[positions.values]), positions.bounds).distinct()[0]


def shingle_rarity(docs: DataFrame, width: int) -> np.ndarray:
    """Compute a one-byte rarity weight per sketch cell from corpus-wide shingle counts.

    The weights only affect bucket order, so a poor estimate costs time but never misses a match.
    """

    def update_counts(sketch: np.ndarray, texts: pa.Array) -> None:
        np.add.at(sketch, cells(shingle_sets(texts, width).values, SKETCH_BITS), 1)

    counts = aggregate_corpus_counts(docs, 2**SKETCH_BITS, update_counts)
    mean_count = counts.mean()
    frequent = np.flatnonzero(counts > mean_count + 4 * np.sqrt(mean_count) + 4)
    rarity = np.full(len(counts), RARE_WEIGHT_CUTOFF, np.uint8)
    rarity[frequent] = 1 + np.log2(counts.sum() / (counts[frequent] - mean_count))
    return rarity


def signatures(
    sets: RaggedArray, rarity: np.ndarray, threshold: Fraction
) -> RaggedArray:
    """Compute each set's signatures. The lowest bit flags those that may contain no rare shingle.

    Two sets must use the same buckets to match, so sizes are grouped into power-of-two classes. A
    pair matches in the class of its smaller set, so each set emits signatures for every class that
    a similar set of equal or smaller size can fall into.
    """
    sizes = sets.lengths
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    min_class = np.frexp(min_match_sizes)[1]
    max_class = np.frexp(sizes)[1]
    size_classes = ragged_ranges(min_class, (max_class - min_class + 1) * (sizes > 0))
    per_class = _class_signatures(
        sets.take(size_classes.owners()), size_classes.values, rarity, threshold
    )
    return RaggedArray(per_class.values, per_class.bounds[size_classes.bounds])


def _class_signatures(
    sets: RaggedArray, size_classes: np.ndarray, rarity: np.ndarray, threshold: Fraction
) -> RaggedArray:
    def max_differences(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    max_sizes = (1 << size_classes) - 1
    buckets = ragged_ranges(size_classes << 40, 2 * max_differences(max_sizes) + 1)
    set_ids = sets.owners()
    low_bits = (sets.values & 0x7FFFFFFF).view(np.int64)
    bucket_ids = buckets.bounds[set_ids] + (low_bits * buckets.lengths[set_ids] >> 31)
    hashes = buckets.values.view(np.uint64) * GOLDEN_RATIO_64
    np.add.at(hashes, bucket_ids, sets.values)
    rarities = rarity[cells(sets.values, SKETCH_BITS)]
    weights = np.bincount(bucket_ids, rarities, len(hashes)).astype(np.int64)
    # A packed sort key orders the buckets by set, descending weight and bucket index in one sort.
    index_bits = len(hashes).bit_length()
    inverted_weights = np.maximum(2**_WEIGHT_BITS - 1 - weights, 0)
    keys = (
        buckets.owners() << _WEIGHT_BITS | inverted_weights
    ) << index_bits | np.arange(len(hashes))
    keys.sort()
    prefixes = ragged_ranges(
        buckets.bounds[:-1], max_differences(np.minimum(sets.lengths, max_sizes)) + 1
    )
    selected = keys[prefixes.values] & (2**index_bits - 1)
    return RaggedArray(
        hashes[selected].view(np.int64) & -2 | (weights[selected] < RARE_WEIGHT_CUTOFF),
        prefixes.bounds,
    )
