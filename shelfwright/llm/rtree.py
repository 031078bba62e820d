"""An R-tree of count vectors for candidate generation in set similarity search.

A set's tokens are hashed into buckets, and the bucket counts form its point in the tree. Two sets
share at most the smaller count in each bucket, so the sum of the minima is an upper bound on their
overlap. Applied to the upper corner of a bounding box, the same sum bounds the overlap with every
set inside. See Zhang et al., "An efficient framework for exact set similarity search using tree
structure indexes" (2017).
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfwright.llm.arrays import RaggedArray, cells

# Count vectors have 2^8 dimensions.
COUNT_VECTOR_BITS = 8
FANOUT = 16


class _BoundingBoxes(NamedTuple):
    """One level of the tree: the upper corner and minimum set size of each bounding box."""

    corners: np.ndarray
    smallest: np.ndarray


class CountVectorTree:
    """A static R-tree, bulk-loaded top down by splitting on the dimension with the widest range."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _packing_order(points, np.arange(len(points)))
        leaves = points[self._order]
        self._levels = [_BoundingBoxes(leaves, leaves.sum(axis=1))]
        while len((top := self._levels[0]).smallest) > FANOUT:
            starts = np.arange(0, len(top.smallest), FANOUT)
            corners = np.maximum.reduceat(top.corners, starts)
            self._levels.insert(
                0, _BoundingBoxes(corners, np.minimum.reduceat(top.smallest, starts))
            )

    def search(
        self, point: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices of points in ``mask`` whose Jaccard upper bound meets ``threshold``."""
        size, nodes = point.sum(), np.zeros(1, np.int64)
        for level in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(level.smallest)]
            if level is self._levels[-1]:
                nodes = nodes[mask[self._order[nodes]]]
            overlaps = np.minimum(level.corners[nodes], point).sum(axis=1)
            sizes = np.maximum(level.smallest[nodes], overlaps)
            nodes = nodes[is_similar(overlaps, size, sizes, threshold)]
        return self._order[nodes]


def count_vectors(sets: RaggedArray) -> np.ndarray:
    """Return the vector of bucket counts for each set of hashes."""
    size = (len(sets.bounds) - 1) << COUNT_VECTOR_BITS
    counts = np.bincount(
        sets.owners() << COUNT_VECTOR_BITS | cells(sets.values, COUNT_VECTOR_BITS),
        None,
        size,
    )
    return counts.reshape(-1, 2**COUNT_VECTOR_BITS).astype(np.int32)


def is_similar(
    overlaps: np.ndarray, size: int, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity meets ``threshold``, using integer arithmetic."""
    return (
        overlaps * threshold.denominator
        >= (size + sizes - overlaps) * threshold.numerator
    )


def merge_similar(
    sets: RaggedArray,
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the components of each similar probe-target pair, keeping the lowest label.

    Sets must be non-empty rows of distinct hashes. Sets with the same label are already connected
    and are not compared, so a group of near-duplicates costs about one comparison per member.
    """
    points, sizes = count_vectors(sets), sets.lengths
    tree = CountVectorTree(points)
    codes, tokens = pd.factorize(sets.values)
    encoded = RaggedArray(codes, sets.bounds)
    in_probe = np.zeros(len(tokens), bool)
    labels = labels.copy()
    is_eligible = is_target.copy()
    for probe in np.flatnonzero(is_probe):
        is_eligible[probe] = False
        if not (mask := is_eligible & (labels != labels[probe])).any():
            continue
        candidates = tree.search(points[probe], threshold, mask)
        batch_size = FANOUT
        in_probe[encoded.row(probe)] = True
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            batch_sets = encoded.take(batch)
            overlaps = batch_sets.sums(in_probe[batch_sets.values])
            similar = batch[is_similar(overlaps, sizes[probe], sizes[batch], threshold)]
            if len(similar):
                labels_to_merge = labels[np.append(similar, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[labels[candidates] != labels[probe]]
        in_probe[encoded.row(probe)] = False
    return labels


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` so that each block of ``FANOUT ** k`` points has a tight bounding box."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    halves = np.split(
        indices, [subtree_size * max(1, len(indices) // subtree_size // 2)]
    )
    return np.concatenate([_packing_order(points, half) for half in halves])
