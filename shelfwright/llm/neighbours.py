"""Find each document's nearest neighbour in the corpus and assign shards that co-locate the two.

The search is exact: every block of an inverted index is scored against every other. Memory per task
is bounded, but the total work is quadratic in the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    floor,
    lit,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ragged_ranges,
    chunk_by_size,
)
from shelfwright.llm.corpus import map_text_batches
from shelfwright.operators.tasks import ArrowBatches

# Maximum documents per block, so that document indices and counts fit in 16 bits.
BLOCK_DOCUMENTS = 8192
# Approximate number of blocks per task on each side of the self-join.
TASK_BLOCKS = 12
# A term shared by more than this fraction of document pairs is cheaper to score in a dense matmul.
DENSE_SHARE = 1 / 300
# Maximum cells in the dense term matrices. Remaining terms are scored from their posting lists.
DENSE_CELLS = 2**22
# Chunk sizes: document pairs scored at once, and posting pairs accumulated at once.
STRIP_CELLS, SPARSE_PAIRS = 2**20, 2**16
# Postings are gathered in runs of this length, which is several times faster than one at a time.
LANES = 8

BLOCKS_SCHEMA = "block long, nodes binary, terms binary, sizes binary, documents binary, weights binary"
_TYPES = (np.int64, np.int32, np.int16, np.int16, np.float32)


class IndexBlock(NamedTuple):
    """An inverted index block, with posting lists concatenated in the order of ``terms``.

    ``sizes`` holds the length of each list, and ``documents`` and ``weights`` hold the postings.
    Each document is an index into ``nodes``, the corpus-wide node ids in ascending order.
    """

    nodes: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> IndexBlock:
        return cls(
            *map(np.frombuffer, (row[name].as_buffer() for name in cls._fields), _TYPES)
        )

    def to_row(self, block_id: int) -> pa.RecordBatch:
        blobs = (
            [values.astype(dtype).tobytes()] for values, dtype in zip(self, _TYPES)
        )
        return pa.record_batch([[block_id], *blobs], ["block", *self._fields])

    def postings(self, term_idx: np.ndarray) -> RaggedArray:
        """Return the indices into ``documents`` and ``weights`` for each given term index."""
        return ragged_ranges(
            lengths_to_offsets(self.sizes)[term_idx], self.sizes[term_idx]
        )


def iter_score_chunks(
    left: IndexBlock, right: IndexBlock
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, forward scores and reverse scores for each chunk of ``left``.

    Forward scores use ``left`` as the queries, and reverse scores use ``right``. Both matrices have
    one row per document in the chunk and one column per document in ``right``. Their buffers are
    reused, so the next chunk overwrites them.
    """
    height = len(left.nodes)
    width = len(right.nodes) + LANES
    _, left_idx, right_idx = np.intersect1d(
        left.terms, right.terms, assume_unique=True, return_indices=True
    )
    pair_counts = left.sizes[left_idx].astype(np.int64) * right.sizes[right_idx]
    dense = np.flatnonzero(pair_counts > DENSE_SHARE * height * width)
    dense = dense[np.argsort(-pair_counts[dense])[: DENSE_CELLS // (height + width)]]
    left_presence, left_weights = _dense_term_matrices(left, left_idx[dense], height)
    right_presence, right_weights = _dense_term_matrices(right, right_idx[dense], width)
    run_bounds, run_documents, run_weights = _padded_postings(
        right, np.delete(right_idx, dense)
    )

    # Process postings in document order to keep the output rows in the CPU cache.
    postings = left.postings(np.delete(left_idx, dense))
    rows = left.documents[postings.values]
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    terms = postings.owners()[order]
    weights = left.weights[postings.values][order]
    run_counts = np.diff(run_bounds)

    chunk_size = max(1, STRIP_CELLS // width)
    buffers = np.empty((2, min(chunk_size, height), width), np.float32)
    for start in range(0, height, chunk_size):
        chunk = slice(start, min(start + chunk_size, height))
        forward, reverse = buffers[:, : chunk.stop - start]
        np.matmul(left_presence[:, chunk].T, right_weights, out=forward)
        np.matmul(left_weights[:, chunk].T, right_presence, out=reverse)
        in_chunk = slice(
            *np.searchsorted(rows, np.array([start, chunk.stop], rows.dtype))
        )
        run_starts = run_bounds[terms[in_chunk]]
        counts = run_counts[terms[in_chunk]]
        offsets = (rows[in_chunk].astype(np.int64) - start) * width
        for batch in chunk_by_size(counts, SPARSE_PAIRS // LANES):
            run_idx = ragged_ranges(run_starts[batch], counts[batch]).values
            repeats = counts[batch] * LANES
            flat_idx = np.repeat(offsets[batch], repeats)
            flat_idx += run_documents.take(run_idx, axis=0).ravel()
            np.add.at(
                forward.ravel(), flat_idx, run_weights.take(run_idx, axis=0).ravel()
            )
            np.add.at(
                reverse.ravel(), flat_idx, np.repeat(weights[in_chunk][batch], repeats)
            )
        yield chunk, forward[:, :-LANES], reverse[:, :-LANES]


def cross_scores(left: IndexBlock, right: IndexBlock) -> tuple[np.ndarray, np.ndarray]:
    """Score ``left`` queries against ``right`` and vice versa, with one matrix row per query."""
    forward, reverse = np.empty((2, len(left.nodes), len(right.nodes)), np.float32)
    for chunk, *scores in iter_score_chunks(left, right):
        forward[chunk], reverse[chunk] = scores
    return forward, reverse.T


def find_nearest_neighbours(blocks: DataFrame) -> DataFrame:
    """Return the top-scoring other node as ``neighbour`` for each ``node`` in the stored blocks.

    Ties are broken by lowest node id. Nodes that share no term with another node are omitted.
    """

    def search_block_pairs(batches: ArrowBatches) -> ArrowBatches:
        best_by_block = {}

        def get_best_matches(
            block_id: int, block: IndexBlock
        ) -> tuple[np.ndarray, ...]:
            if block_id not in best_by_block:
                best_by_block[block_id] = (
                    block.nodes.copy(),
                    block.nodes.copy(),
                    np.zeros(len(block.nodes)),
                )
            return best_by_block[block_id][1:]

        for batch in batches:
            for left_row, right_row in zip(batch["one"], batch["other"]):
                left = IndexBlock.from_row(left_row)
                right = IndexBlock.from_row(right_row)
                neighbours, best_scores = get_best_matches(
                    left_row["block"].as_py(), left
                )
                right_best = get_best_matches(right_row["block"].as_py(), right)
                self_starts = np.searchsorted(right.nodes, left.nodes)
                self_counts = (
                    np.searchsorted(right.nodes, left.nodes, "right") - self_starts
                )
                for chunk, forward, reverse in iter_score_chunks(left, right):
                    self_matches = ragged_ranges(self_starts[chunk], self_counts[chunk])
                    forward[self_matches.owners(), self_matches.values] = reverse[
                        self_matches.owners(), self_matches.values
                    ] = 0
                    _update_best_neighbours(
                        neighbours[chunk], best_scores[chunk], right.nodes, forward
                    )
                    _update_best_neighbours(*right_best, left.nodes[chunk], reverse.T)
        for columns in best_by_block.values():
            yield pa.record_batch(list(columns), ["node", "neighbour", "score"])

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    coalesced = blocks.coalesce(max(cores, math.ceil(blocks.count() / TASK_BLOCKS)))
    left_df, right_df = (
        coalesced.select(struct(*blocks.columns).alias(name))
        for name in ("one", "other")
    )
    # Join each unordered pair once. A hash picks which block goes on the left, to balance tasks.
    id_diff = col("one.block") - col("other.block")
    join_condition = (id_diff == 0) | (
        (id_diff > 0) == (xxhash64(expr("one.block + other.block")) > 0)
    )
    pairs = left_df.hint("shuffle_replicate_nl").join(right_df, join_condition)
    candidates = map_text_batches(
        pairs,
        search_block_pairs,
        StructType.fromDDL("node long, neighbour long, score double"),
    )
    nearest = F.min(struct(-col("score"), "neighbour"))["neighbour"]
    return (
        candidates.where(col("score") > 0)
        .groupBy("node")
        .agg(nearest.alias("neighbour"))
    )


def shard_by_neighbours(
    nodes: DataFrame, n_shards: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each ``node`` a ``shard``, keeping the total ``size`` per shard roughly equal.

    Edges to each node's ``neighbour`` (nullable) form trees rooted in cycles. Nodes are ordered
    depth first and split into contiguous ranges, so only edges that span a boundary cross shards.
    """
    partitioned = store(
        _compute_root_paths(nodes, store)
        .repartitionByRange("path")
        .select("*", spark_partition_id().alias("part"))
    )
    sizes = dict(partitioned.groupBy("part").sum("size").collect())
    offsets = list(
        accumulate((sizes.get(part, 0) for part in range(max(sizes) + 1)), initial=0)
    )
    local_offset = F.sum("size").over(Window.partitionBy("part").orderBy("path")) - col(
        "size"
    )
    global_offset = lit(offsets)[col("part")] + local_offset
    return partitioned.select(
        "node", floor(global_offset / offsets[-1] * n_shards).cast("int").alias("shard")
    )


def _dense_term_matrices(
    block: IndexBlock, term_idx: np.ndarray, width: int
) -> np.ndarray:
    """Build term-document presence and weight matrices, with one row per given term."""
    postings = block.postings(term_idx)
    matrices = np.zeros((2, len(term_idx), width), np.float32)
    flat_idx = postings.owners() * width + block.documents[postings.values]
    matrices[0].ravel()[flat_idx], matrices[1].ravel()[flat_idx] = (
        1,
        block.weights[postings.values],
    )
    return matrices


def _padded_postings(
    block: IndexBlock, term_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack postings into rows of ``LANES`` and return per-term row bounds, documents and weights.

    Each term's last row is padded with indices past the block's last document.
    """
    postings = block.postings(term_idx)
    bounds = lengths_to_offsets(-(-postings.lengths // LANES))
    padding = np.arange(
        len(block.nodes), len(block.nodes) + LANES, dtype=block.documents.dtype
    )
    documents = np.tile(padding, (bounds[-1], 1))
    weights = np.zeros((bounds[-1], LANES), np.float32)
    flat_idx = ragged_ranges(bounds[:-1] * LANES, postings.lengths).values
    documents.ravel()[flat_idx] = block.documents[postings.values]
    weights.ravel()[flat_idx] = block.weights[postings.values]
    return bounds, documents, weights


def _update_best_neighbours(
    neighbours: np.ndarray,
    best_scores: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Update each query's neighbour and best score in place from its scores for ``candidates``."""
    row_max = scores.max(axis=1)
    rows = np.flatnonzero((row_max >= best_scores) & (row_max > 0))
    top_nodes = candidates[scores[rows].argmax(axis=1)]
    is_better = (row_max[rows] > best_scores[rows]) | (top_nodes < neighbours[rows])
    neighbours[rows[is_better]], best_scores[rows] = top_nodes[is_better], row_max[rows]


def _compute_root_paths(
    nodes: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute each node's ``path`` from its root, the lowest node of the cycle it leads to."""
    # Pointer jumping: each open walk doubles in length until it revisits a node.
    walk = col("walk")
    last_node = element_at("walk", -1)
    is_open = size(array_distinct(walk)) == size(walk)
    first_edge = array("node", coalesce("neighbour", "node"))
    walks = store(nodes.select("node", "size", first_edge.alias("walk")))
    while not walks.where(is_open).isEmpty():
        suffixes = walks.selectExpr(
            "node AS reached", "slice(walk, 2, size(walk)) AS onward"
        )
        extended = walks.where(is_open).join(suffixes, last_node == col("reached"))
        extended = extended.select("node", "size", concat(walk, "onward").alias("walk"))
        walks = store(extended.union(walks.where(~is_open)).repartition("node"))
    n_visited = size(array_distinct(walk))
    root = array_min(
        F.slice(walk, array_position(walk, walk[n_visited]).cast("int"), n_visited)
    )
    path = F.reverse(F.slice(walk, 1, array_position(walk, root).cast("int")))
    return walks.select("node", "size", path.alias("path"))
