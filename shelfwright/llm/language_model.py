"""Train a word-level probabilistic suffix tree on a corpus and score documents with it.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. The
root of the tree holds the unigram counts, and the other nodes come from all n-grams seen at least
``min_count`` times. Both grow with the corpus, so they are stored as distributed tables. Frequent
entries are broadcast, and the rest are looked up with joins.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import RaggedArray, cells, mix64
from shelfwright.llm.corpus import (
    FREQUENCY_FILTER_BITS,
    build_frequency_filter,
    map_portions,
    map_text_batches,
    cache_per_worker,
    text_or_empty,
)
from shelfwright.llm.suffix_tree import (
    END,
    TreeLevel,
    collect_levels,
    iter_contexts_and_ngrams,
    ngram_hashes,
    build_suffix_tree,
    log_ratios,
)
from shelfwright.llm.words import split_words
from shelfwright.operators.tasks import ArrowBatches
from shelfwright.workspace import materialize, temporary_tables

# Additive smoothing at the root, applied to every known token and to one unknown token.
PSEUDO_COUNT = 0.1
# Counts are pre-aggregated in Python over chunks of this size.
COUNTING_BYTES = 4 * 1024 * 1024
# Number of counting passes per n-gram length. Only one pass is on disk at a time.
COUNTING_PASSES = 2
# Bytes of text per hash-range partition. Each partition is aggregated by one task.
STRIPE_BYTES = 16 * 1024 * 1024
# Rare n-grams are joined to the tree in this many passes, so only one shuffle is on disk at a time.
JOIN_PASSES = 3
# Maximum number of scoring passes for a large tree. Only one pass is on disk at a time.
MOST_SCORING_PASSES = 12

HashFilter = Callable[[np.ndarray], np.ndarray]


class LanguageModel(NamedTuple):
    """A trained suffix tree model, split into in-memory and distributed parts.

    ``vocabulary`` holds the ``count`` of every ``token``; ``common`` holds the frequent tokens.
    ``tree`` is the frequent part of the tree; ``branches`` has the ``gain`` of every other ``key``.
    """

    tree: list[TreeLevel]
    branches: DataFrame
    depth: int
    vocabulary: DataFrame
    common: pd.Series
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, depth: int = 3, min_share: float = 2e-6, min_count: int = 5
) -> LanguageModel:
    """Fit a model on the full text of every document, with contexts of up to ``depth`` tokens.

    Counts are exact for all tokens and for all n-grams that reach ``min_count``. Counting runs in
    passes, which limits the shuffle data on disk to about one entry per token. Entries with a
    relative frequency of at least ``min_share`` are held in memory; this does not affect scores.

    Null text is treated as empty, and duplicate rows are counted each time. Empty input produces a
    model with an empty vocabulary.
    """
    if depth < 1 or not 0 < min_share < 1:
        raise ValueError(
            "the depth must be at least 1, and the share must lie between 0 and 1"
        )
    count = col("count")
    end_count = when(col("token") == int(np.uint64(END).view(np.int64)), count)
    with temporary_tables(docs.sparkSession) as store:
        counts = _count_frequent_ngrams(docs, depth, min_count, store)
        vocabulary = materialize(
            counts.where("length = 0").selectExpr("gram AS token", "count")
        )
        totals = vocabulary.agg(F.sum(count), F.count(count), F.sum(end_count)).first()
        n_tokens, vocab_size, n_docs = (total or 0 for total in totals)
        root_prob = _root_probability(count, n_tokens, vocab_size)
        tree = store(
            build_suffix_tree(
                counts.where(count >= min_count), root_prob, n_docs, depth, store
            )
        )
        is_frequent = count >= max(min_count, min_share * n_tokens)
        # Start-of-text contexts are not n-grams, so a join would never match their nodes.
        in_memory = is_frequent | (col("is_node") & (col("key") == col("length")))
        levels = collect_levels(tree.where(in_memory))
        branches = materialize(
            tree.where(~in_memory).groupBy("key").agg(F.sum("gain").alias("gain"))
        )
    common = vocabulary.where(is_frequent).toArrow().to_pandas()
    common = common.astype({"token": np.uint64}).set_index("token")["count"]
    return LanguageModel(
        levels, branches, depth, vocabulary, common, n_tokens, vocab_size
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability under the tree, and ``base_score`` is the same under
    the root (unigram) model alone. Only tokens and n-grams that were rare in training are shuffled
    to join with the model, once per document. Spark splits these joins if a key is skewed.

    Null or empty text is scored as just the end token, and long text is not truncated. Each input
    row produces one output row, including duplicates and rows with a null ``doc_id``. Empty input
    produces no rows. Other columns are ignored.
    """
    tree, branches, depth, _, common, *token_totals = model
    in_branches = build_frequency_filter(branches.select("key"), _iter_probe_hashes)
    get_lookups = cache_per_worker(docs.sparkSession, lambda: (tree, common))

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tree, common = get_lookups()
        tokens = _hash_tokens(batch["text"])
        common_idx = common.index.get_indexer(tokens.values)
        known = RaggedArray(common_idx, tokens.bounds).where(common_idx >= 0)
        rare, rare_counts = tokens.where(common_idx < 0).distinct()
        ngrams = _hash_ngrams(tokens, depth)
        ngrams = ngrams.where(in_branches(ngrams.values))
        keys, key_counts = ngrams.where(in_branches(mix64(ngrams.values))).distinct()
        root_prob = _root_probability(common.to_numpy()[known.values], *token_totals)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths,
            "n_known": known.lengths,
            "base_score": known.sums(np.log10(root_prob)),
            "gain": tokens.sums(log_ratios(tree, tokens)),
            "token": RaggedArray(rare.values.view(np.int64), rare.bounds).to_lists(),
            "times": RaggedArray(rare_counts.astype(np.int32), rare.bounds).to_lists(),
            "key": RaggedArray(keys.values.view(np.int64), keys.bounds).to_lists(),
            "repeats": RaggedArray(key_counts.astype(np.int32), keys.bounds).to_lists(),
        }
        return pa.record_batch(columns)

    schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, gain double, "
        "token array<long>, times array<int>, key array<long>, repeats array<int>"
    )
    n_passes = _scoring_passes(branches.count())
    results = []
    for pass_id in range(n_passes):
        subset = docs.where(pmod(xxhash64("doc_id", "text"), n_passes) == pass_id)
        scored = map_portions(subset, score_batch, schema).withColumn(
            "row", monotonically_increasing_id()
        )
        with temporary_tables(docs.sparkSession) as store:
            results.append(
                materialize(_add_rare_ngram_scores(store(scored), model, store))
            )
    return reduce(DataFrame.union, results)


def _add_rare_ngram_scores(
    scored: DataFrame, model: LanguageModel, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add rare token and n-gram scores to each row, using sequential joins to the model tables."""
    root_prob = _root_probability(
        zeroifnull("count"), model.tokens, model.distinct_tokens
    )
    # Placing ``row`` directly after the hash makes these joins' shuffle files compress better.
    rare_token_scores = store(
        scored.select("row", inline(arrays_zip("token", "times")))
        .select("token", "row", "times")
        .join(model.vocabulary.hint("merge"), "token", "left")
        .groupBy("row")
        .agg(
            F.sum(when(col("count") > 0, col("times"))).alias("rare_known"),
            F.sum(col("times") * log10(root_prob)).alias("rare_score"),
        )
    )
    partial_gains = (
        store(
            scored.select("row", inline(arrays_zip("key", "repeats")))
            .select("key", "row", "repeats")
            .join(model.branches.hint("merge"), "key")
            .where(pmod("key", JOIN_PASSES) == pass_id)
            .groupBy("row")
            .agg(F.sum(col("repeats") * col("gain")).alias("part"))
        )
        for pass_id in range(JOIN_PASSES)
    )
    by_row = reduce(DataFrame.union, partial_gains).groupBy("row")
    branch_gains = by_row.agg(F.sum("part").alias("rare_gain"))
    base_score = col("base_score") + zeroifnull("rare_score")
    joined = scored.join(rare_token_scores.hint("merge"), "row", "left")
    return joined.join(branch_gains.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain") + zeroifnull("rare_gain")).alias("score"),
    )


def _root_probability(count: Column | np.ndarray, tokens: int, vocab_size: int):
    return (count + PSEUDO_COUNT) / (tokens + PSEUDO_COUNT * (vocab_size + 1))


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    return split_words(texts).hashes().appended(END)


def _as_uint64(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _iter_keys(batches: ArrowBatches) -> Iterator[np.ndarray]:
    while chunk := list(islice(batches, 32)):
        yield _as_uint64(pa.concat_batches(chunk)["key"])


def _iter_probe_hashes(batches: ArrowBatches) -> Iterator[np.ndarray]:
    """Yield two hashes per ``key``, since probing twice gives far fewer false positives."""
    for keys in _iter_keys(batches):
        yield np.concatenate([keys, mix64(keys)])


def _hash_ngrams(tokens: RaggedArray, depth: int) -> RaggedArray:
    """Return each text's token and n-gram hashes. Those not ending the text are also contexts."""
    ngrams = (hashes for _, hashes in iter_contexts_and_ngrams(tokens, depth))
    return RaggedArray(
        np.column_stack([tokens.values, *ngrams]).ravel(), tokens.bounds * (depth + 1)
    )


def _scoring_passes(n_keys: int) -> int:
    """Scale the pass count with the filter's fill ratio, as false positives add shuffle data."""
    fill_ratio = 1 - math.exp(-2 * n_keys / 2**FREQUENCY_FILTER_BITS)
    return max(1, round(MOST_SCORING_PASSES * fill_ratio))


def _count_frequent_ngrams(
    docs: DataFrame, depth: int, min_count: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count all tokens, and all n-grams that occur at least ``min_count`` times.

    An n-gram cannot be more frequent than its prefix (context) or suffix. Longer n-grams are
    therefore counted after shorter ones, and shuffled only if both may have reached ``min_count``.
    """
    text_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(cores, math.ceil(text_bytes / STRIPE_BYTES))
    schema = StructType.fromDDL(
        "length long, context long, shorter long, count long, gram long"
    )

    def merge_counts(batches: ArrowBatches) -> ArrowBatches:
        blobs_by_length = defaultdict(list)
        for batch in batches:
            for length, *blobs in zip(
                *(batch[name].to_pylist() for name in schema.names[:4])
            ):
                blobs_by_length[length].append(blobs)
        for length in list(blobs_by_length):
            columns = [b"".join(column) for column in zip(*blobs_by_length.pop(length))]
            contexts, suffixes, counts = map(np.frombuffer, columns, ("u8", "u8", "u4"))
            ngrams = ngram_hashes(contexts, suffixes) if length else suffixes
            groups = _group_indices_by_hash(ngrams)
            totals = groups.sums(counts[groups.values])
            keep_mask = totals >= (min_count if length else 1)
            first_idx = groups.values[groups.bounds[:-1][keep_mask]]
            merged = (
                contexts[first_idx],
                suffixes[first_idx],
                totals[keep_mask],
                ngrams[first_idx],
            )
            signed = (column.view(np.int64) for column in merged)
            yield pa.record_batch(
                [np.full(len(first_idx), length), *signed], schema.names
            )

    def run_pass(
        lengths: list[int], subgram_filter: HashFilter | None, pass_id: int
    ) -> DataFrame:
        partial_counts = map_portions(
            docs,
            lambda batch: _count_ngrams_in_pass(
                _hash_tokens(batch["text"]),
                lengths,
                subgram_filter,
                n_partitions,
                pass_id,
            ),
            "stripe int, length long, context binary, shorter binary, count binary",
            COUNTING_BYTES,
        )
        return store(
            map_text_batches(
                partial_counts.repartitionById(n_partitions, "stripe"),
                merge_counts,
                schema,
            )
        )

    def count_ngrams(
        lengths: list[int], subgram_filter: HashFilter | None = None
    ) -> DataFrame:
        results = (
            run_pass(lengths, subgram_filter, pass_id)
            for pass_id in range(COUNTING_PASSES)
        )
        return reduce(DataFrame.union, results)

    # Frequent tokens make up most of a corpus, so filtering on them would prune few bigrams.
    tables = [count_ngrams([0, 1])]
    for length in range(2, depth + 1):
        frequent = (
            tables[-1].where(col("length") == length - 1).selectExpr("gram AS key")
        )
        tables.append(
            count_ngrams(
                [length],
                build_frequency_filter(frequent.coalesce(n_partitions), _iter_keys),
            )
        )
    return reduce(DataFrame.union, tables).coalesce(n_partitions)


def _count_ngrams_in_pass(
    tokens: RaggedArray,
    lengths: list[int],
    subgram_filter: HashFilter | None,
    n_partitions: int,
    pass_id: int,
) -> pa.RecordBatch:
    """Count one pass's tokens and n-grams, returning one row of arrays per partition and length.

    If ``subgram_filter`` is given, skip an n-gram unless both its context and its suffix match it.
    """
    batches = []
    suffixes = tokens.values
    pass_width = math.ceil(2**16 / COUNTING_PASSES)
    levels = chain(
        [(np.zeros_like(suffixes), suffixes)],
        iter_contexts_and_ngrams(tokens, max(lengths)),
    )
    for length, (contexts, ngrams) in enumerate(levels):
        if length in lengths:
            # The low bits of a hash select its pass, and the high bits select its partition.
            indices = np.flatnonzero(ngrams.astype(np.uint16) // pass_width == pass_id)
            if subgram_filter:
                indices = indices[subgram_filter(suffixes[indices])]
                # Start-of-text contexts are not n-grams, so they are never added to the filter.
                indices = indices[
                    subgram_filter(contexts[indices]) | (contexts[indices] == length)
                ]
            batches.append(
                _count_by_stripe(
                    length, contexts, suffixes, ngrams, indices, n_partitions
                )
            )
        suffixes = ngrams
    return pa.concat_batches(batches)


def _count_by_stripe(
    length: int,
    contexts: np.ndarray,
    suffixes: np.ndarray,
    ngrams: np.ndarray,
    indices: np.ndarray,
    n_partitions: int,
) -> pa.RecordBatch:
    """Return the context, suffix and count of each distinct n-gram at ``indices``.

    Results are packed into one row per non-empty hash-range partition (``stripe``).
    """
    groups = _group_indices_by_hash(ngrams[indices])
    first_idx = indices[groups.values[groups.bounds[:-1]]]
    bounds = np.searchsorted(
        cells(ngrams[first_idx], 32) * n_partitions >> 32, np.arange(n_partitions + 1)
    )
    arrays = contexts[first_idx], suffixes[first_idx], groups.lengths.astype(np.uint32)
    partition_ids = np.flatnonzero(np.diff(bounds)).astype(np.int32)
    blobs = (RaggedArray(values, np.unique(bounds)).to_binary() for values in arrays)
    columns = [partition_ids, np.full(len(partition_ids), length), *blobs]
    return pa.record_batch(columns, ["stripe", "length", "context", "shorter", "count"])


def _group_indices_by_hash(hashes: np.ndarray) -> RaggedArray:
    """Return the indices of each distinct hash, with the groups in ascending hash order."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_boundary = np.ones(len(hashes) + 1, bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_boundary[1:-1])
    return RaggedArray(order, np.flatnonzero(is_boundary))
