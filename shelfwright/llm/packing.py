"""Pack documents into training sequences, placing lexically similar documents together.

Each document's nearest neighbour is retrieved from a corpus-wide BM25 index, and the resulting
graph is partitioned into shards of a few megabytes. Within a shard, each window starts with a seed
document and is filled with the seed's top-scoring unused neighbours. A document that overflows the
window is split and seeds the next one, so only a shard's last window can be partially filled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import RaggedArray, lengths_to_offsets, cells, ragged_ranges
from shelfwright.llm.corpus import (
    aggregate_corpus_counts,
    select_id_and_text,
    map_text_batches,
    cache_per_worker,
    iter_sorted_groups,
    make_text_udf,
    text_chunk_slices,
)
from shelfwright.llm.encoding import broadcast_encoder
from shelfwright.llm.neighbours import (
    BLOCK_DOCUMENTS,
    BLOCKS_SCHEMA,
    IndexBlock,
    find_nearest_neighbours,
    shard_by_neighbours,
)
from shelfwright.llm.words import PUNCTUATION_SPLIT_TABLE, split_words, utf8_bytes
from shelfwright.operators.skew import get_partition_count
from shelfwright.operators.tasks import ArrowBatches
from shelfwright.workspace import materialize, temporary_tables

# Terms are words, hashed to this many bits.
TERM_BITS = 22
# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalisation).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SHARD_BYTES = 4 * 1024 * 1024
# Each index block in the corpus-wide search covers about this many shards of text.
SHARDS_PER_BLOCK = 2
# For that search, texts are sorted by their most frequent term among this many top corpus terms.
LEADING_TERMS = 256
# Per-document overhead added to the text size when sizing shards.
ROW_BYTES = 512
# Broadcast shard assignments for up to this many documents, which avoids one shuffle of the texts.
BROADCAST_ROWS = 1_000_000

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class TermStatistics(NamedTuple):
    """Corpus-wide BM25 statistics. ``rarity`` is each term's inverse document frequency (IDF)."""

    rarity: np.ndarray
    mean_length: float
    size: int


class Bm25Index:
    """An inverted index over one shard that can be queried with any of its documents."""

    def __init__(self, texts: pa.Array, stats: TermStatistics) -> None:
        words = _apply_in_chunks(_terms, texts)
        terms, tf = words.distinct()
        doc_idx = terms.owners()
        length_norm = (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * words.lengths / stats.mean_length
        )
        saturated_tf = tf * (SATURATION + 1) / (tf + SATURATION * length_norm[doc_idx])
        by_term = np.sort(terms.values << 32 | np.arange(len(doc_idx)))
        postings = by_term & 0xFFFFFFFF
        self._documents = doc_idx[postings]
        self._weights = (stats.rarity[terms.values] * saturated_tf)[postings]
        starts = np.flatnonzero(np.diff(by_term >> 32, prepend=-1))
        sizes = np.diff(starts, append=len(postings))
        term_idx = np.empty(len(postings), np.int64)
        term_idx[postings] = np.repeat(np.arange(len(starts)), sizes)
        self._terms = by_term[starts] >> 32
        self._firsts = starts
        self._sizes = sizes
        self._queries = RaggedArray(term_idx, terms.bounds).where(sizes[term_idx] > 1)

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every other document, using the distinct terms of ``query_doc`` as the query."""
        term_idx = self._queries.row(query_doc)
        postings = ragged_ranges(self._firsts[term_idx], self._sizes[term_idx]).values
        n_docs = len(self._queries.bounds) - 1
        return np.bincount(self._documents[postings], self._weights[postings], n_docs)

    def block(self, nodes: np.ndarray) -> IndexBlock:
        """Return the index as a block for cross-shard search, with ``nodes`` as document ids."""
        return IndexBlock(
            nodes, self._terms, self._sizes, self._documents, self._weights
        )


def pack_with_neighbours(
    docs: DataFrame,
    tokenizer_file: Path | str,
    window: int,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` token ids, returning one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``, and every token belongs to
    exactly one piece. A piece has its ``doc_id``, its ``start`` within the document's
    ``doc_tokens`` tokens, its ``length``, its ``sequence_id`` and ``offset`` in that sequence, and
    its ``ids`` as binary, 32 bits each. Pieces within a sequence are contiguous. Sequence ids are
    unique but not consecutive.

    Null or empty text is encoded as just ``eos_id``, and long text spans as many sequences as
    needed. Ties between neighbours are broken by lowest ``doc_id``. Duplicate rows and rows with a
    null id are packed like any other. Empty input produces no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    stats = compute_term_statistics(docs)
    get_stats = cache_per_worker(spark, lambda: stats)
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def pack_shards(batches: ArrowBatches) -> ArrowBatches:
        sequence_id = 0
        # Only a heavily duplicated row can make a shard too large for a single index.
        for shard in iter_sorted_groups(batches, ["shard"], limit=4 * shard_bytes):
            texts = shard["text"]
            ids = _apply_in_chunks(get_encoder().encode, texts).appended(eos_id)
            order = retrieval_order(
                Bm25Index(texts, get_stats()), ids.lengths.tolist(), window
            )
            sequence_id = max(sequence_id, shard["shard"][0].as_py() << 32)
            # Copy whole rows to avoid the 64-bit index per token that take would need.
            ids = RaggedArray(
                np.concatenate(list(map(ids.row, order))),
                lengths_to_offsets(ids.lengths[order]),
            )
            yield _split_into_pieces(
                shard["doc_id"].take(order), ids, window, sequence_id
            )
            sequence_id += math.ceil(len(ids.values) / window)

    n_shards = max(1, math.ceil(stats.size / shard_bytes))
    sharded = (
        _with_shards(
            select_id_and_text(docs), get_stats, stats.rarity, n_shards, shard_bytes
        )
        .repartitionById(min(n_shards, get_partition_count(spark)), "shard")
        .sortWithinPartitions("shard", "doc_id", "text")
    )
    return map_text_batches(sharded, pack_shards, StructType.fromDDL(PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id``: its ``length``, and its ``ids`` padded to ``window``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), padded.alias("ids")
    )


def compute_term_statistics(docs: DataFrame) -> TermStatistics:
    """Compute per-term IDF, mean document length and estimated byte size for the corpus."""

    def update_counts(counts: np.ndarray, texts: pa.Array) -> None:
        terms = _terms(texts)
        np.add.at(counts, terms.distinct()[0].values, 1)
        counts[-3:] += len(texts), len(terms.values), len(utf8_bytes(texts).values)

    counts = aggregate_corpus_counts(docs, 2**TERM_BITS + 3, update_counts)
    doc_freq, (n_docs, n_words, text_bytes) = counts[:-3], counts[-3:].tolist()
    # This form of IDF stays positive in float32, even for a term that occurs in every document.
    docs_without_term = (n_docs - doc_freq).astype(np.float32)
    idf = np.log1p((docs_without_term + 0.5) / (doc_freq.astype(np.float32) + 0.5))
    mean_length = n_words / n_docs if n_words else 1.0
    return TermStatistics(idf, mean_length, text_bytes + ROW_BYTES * n_docs)


def retrieval_order(index: Bm25Index, lengths: list[int], window: int) -> np.ndarray:
    """Return the packing order, greedily filling each window with its seed's best matches."""
    used = np.zeros(len(lengths), bool)
    order, packed_tokens, window_end = [], 0, 0
    while len(order) < len(lengths):
        if packed_tokens % window == 0:
            next_doc = used.argmin()
        else:
            if packed_tokens > window_end:
                window_end = packed_tokens - packed_tokens % window + window
                scores = np.where(used, -1, index.scores(order[-1]))
            next_doc = scores.argmax()
            scores[next_doc] = -1
        used[next_doc] = True
        order.append(next_doc)
        packed_tokens += lengths[next_doc]
    return np.array(order)


def group_similar_texts(
    docs: DataFrame, idf: np.ndarray, n_groups: int, max_bytes: int
) -> DataFrame:
    """Assign each ``node`` and ``text`` to a ``group`` with similar vocabulary and length.

    Texts are bucketed by their most frequent common term, which tends to separate languages, and
    then by size. For any two groups, a term is either frequent enough for a dense matmul or rarely
    shared. This makes the search cheaper without affecting its results.

    Groups are roughly equal in size, with each text's contribution capped at ``max_bytes``.
    """
    common_terms = np.argsort(idf, kind="stable")[:LEADING_TERMS].copy()

    def get_top_term_rank(texts: pa.Array) -> pa.Array:
        terms = _terms(texts)
        ranks = pd.Index(common_terms).get_indexer(terms.values)
        flat_idx = (terms.owners() * LEADING_TERMS + ranks)[ranks >= 0]
        counts = np.bincount(flat_idx, minlength=len(texts) * LEADING_TERMS)
        return pa.array(counts.reshape(-1, LEADING_TERMS).argmax(axis=1))

    size = least(octet_length("text") + ROW_BYTES, lit(max_bytes))
    size_bucket = floor(8 * log2(size))
    bucketed = docs.withColumn(
        "kind", make_text_udf(get_top_term_rank, "long")("text") * 256 + size_bucket
    )
    totals = (
        bucketed.groupBy("kind")
        .agg(F.sum(size).alias("total"))
        .toArrow()
        .sort_by("kind")
    )
    bounds = lengths_to_offsets(totals["total"].to_numpy())
    ranges = docs.sparkSession.createDataFrame(
        totals.append_column("start", pa.array(bounds[:-1]))
    )
    group_idx = floor(
        (col("start") + pmod("node", "total")) / int(bounds[-1]) * n_groups
    )
    # Give similar groups distant ids so that each task gets a mix of cheap and expensive ones.
    stride = next(
        step
        for step in range(n_groups * 3 // 5, n_groups)
        if math.gcd(step, n_groups) == 1
    )
    group = pmod(group_idx * stride, n_groups).cast("int").alias("group")
    return bucketed.join(broadcast(ranges), "kind", "left").select(
        "node", "text", group
    )


def _with_shards(
    docs: DataFrame,
    get_stats: Callable[[], TermStatistics],
    idf: np.ndarray,
    n_shards: int,
    shard_bytes: int,
) -> DataFrame:
    """Add a ``shard`` column based on each row's nearest neighbour in the whole corpus."""
    if n_shards == 1:
        return docs.withColumn("shard", lit(0))

    def build_blocks(batches: ArrowBatches) -> ArrowBatches:
        block_id = 0
        for group in iter_sorted_groups(batches, ["group"], limit=4 * shard_bytes):
            block_id = max(block_id, group["group"][0].as_py() << 32)
            block_size = math.ceil(len(group) / math.ceil(len(group) / BLOCK_DOCUMENTS))
            for start in range(0, len(group), block_size):
                rows = group[start : start + block_size]
                block = Bm25Index(rows["text"], get_stats()).block(
                    rows["node"].to_numpy()
                )
                yield block.to_row(block_id)
                block_id += 1

    spark = docs.sparkSession
    keyed_docs = docs.withColumn("node", xxhash64("doc_id", "text"))
    n_groups = math.ceil(n_shards / SHARDS_PER_BLOCK)
    grouped = (
        group_similar_texts(
            keyed_docs.select("node", "text"), idf, n_groups, shard_bytes
        )
        .repartitionById(min(n_groups, get_partition_count(spark)), "group")
        .sortWithinPartitions("group", "node")
    )
    # Cap the size, since a huge document would otherwise leave the following shards empty.
    size = least(octet_length("text") + ROW_BYTES, lit(math.ceil(shard_bytes / 4)))
    with temporary_tables(spark) as store:
        blocks = store(
            map_text_batches(grouped, build_blocks, StructType.fromDDL(BLOCKS_SCHEMA))
        )
        sizes = keyed_docs.groupBy("node").agg(F.sum(size).alias("size"))
        nodes = sizes.join(find_nearest_neighbours(blocks), "node", "left")
        assignments = materialize(shard_by_neighbours(nodes, n_shards, store))
    join_strategy = "broadcast" if assignments.count() <= BROADCAST_ROWS else "merge"
    return keyed_docs.join(assignments.hint(join_strategy), "node").drop("node")


def _apply_in_chunks(
    func: Callable[[pa.Array], RaggedArray], texts: pa.Array
) -> RaggedArray:
    """Apply ``func`` to ``texts`` one chunk at a time to limit working memory."""
    results = [func(texts[chunk]).to_lists() for chunk in text_chunk_slices(texts)]
    return RaggedArray.from_lists(pa.concat_arrays(results))


def _terms(texts: pa.Array) -> RaggedArray:
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE).hashes()
    return RaggedArray(cells(words.values, TERM_BITS), words.bounds)


def _split_into_pieces(
    doc_ids: pa.Array, ids: RaggedArray, window: int, first_sequence_id: int
) -> pa.RecordBatch:
    """Split concatenated documents at every document and window boundary."""
    bounds = np.union1d(ids.bounds, np.arange(0, ids.bounds[-1], window))
    starts = bounds[:-1]
    doc_idx = np.searchsorted(ids.bounds, starts, "right") - 1
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts - ids.bounds[doc_idx],
        "length": np.diff(bounds),
        "doc_tokens": ids.lengths[doc_idx],
        "sequence_id": first_sequence_id + starts // window,
        "offset": starts % window,
        "ids": RaggedArray(ids.values.astype("<u4", copy=False), bounds).to_binary(),
    }
    return pa.record_batch(columns)
