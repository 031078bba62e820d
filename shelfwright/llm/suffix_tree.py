"""A probabilistic suffix tree, based on Ron, Singer and Tishby, "The power of amnesia" (1996).

Each node is a context of preceding tokens, and its parent is that context without the first token.
A node stores smoothed probabilities for sufficiently frequent next tokens and backs off to its
parent for the rest. It is pruned unless its distribution diverges significantly from the parent's
or it is a suffix of a longer context that is retained.

Token sequences are identified by 64-bit hashes. A probability is stored as log10 of its ratio to
the root probability, split into a backoff term for each node on the path and a lift term for each
n-gram stored at such a node. The terms can be summed in any order, so the tree can be partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, log10, sqrt

from shelfwright.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

# End-of-text token.
END = 2**63
# Smoothing subtracts DISCOUNT from each count and adds PRIOR_WEIGHT pseudo-counts from the parent.
DISCOUNT, PRIOR_WEIGHT = 1.0, 20.0
# Threshold of the one-sided divergence test, in standard deviations.
SIGNIFICANCE = 3.0


class TreeLevel(NamedTuple):
    """The nodes at one depth and their n-grams (context plus next token)."""

    contexts: pd.Index
    log_backoffs: np.ndarray
    grams: pd.Index
    log_lifts: np.ndarray


def ngram_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash n-grams from the hashes of their contexts (no last token) and suffixes (no first token)."""
    return mix64(contexts * GOLDEN_RATIO_64 + suffixes)


def iter_contexts_and_ngrams(
    tokens: RaggedArray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every token's context hash and n-gram hash for each context length up to ``depth``.

    The first token of a text uses ``length`` as its context, as a start-of-text sentinel.
    """
    ngrams = tokens.values
    for length in range(1, depth + 1):
        contexts = np.roll(ngrams, 1)
        contexts[tokens.bounds[:-1]] = length
        ngrams = ngram_hashes(contexts, ngrams)
        yield contexts, ngrams


def build_suffix_tree(
    counts: DataFrame,
    unigram_prob: Column,
    num_texts: int,
    depth: int,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the tree from n-gram counts, which must include every sub-n-gram of each n-gram.

    ``counts`` has the columns ``gram``, ``count``, ``context``, ``length`` (of the context) and
    ``shorter`` (the n-gram without its first token). ``unigram_prob`` gives single-token
    probabilities, and ``num_texts`` is the number of texts counted. ``persist`` materializes a
    DataFrame that is read more than once.

    Returns one row per context (``is_node``) and per n-gram stored at it, with the context
    ``length``, the hash as ``key``, its ``count``, and its log backoff or log lift as ``gain``.
    """
    length = col("length")
    count = col("count")
    probability = col("probability")
    level_dfs = []
    level_df = counts.where(length == 0).withColumn("probability", unigram_prob)
    for level in range(1, depth + 1):
        suffixes = level_df.selectExpr(
            "gram AS shorter", "probability AS inherited", "context AS parent"
        )
        totals = level_df.selectExpr("gram AS context", "count AS total")
        smoothed = count - DISCOUNT + PRIOR_WEIGHT * col("inherited")
        level_df = persist(
            counts.where(length == level)
            .join(suffixes.hint("merge"), "shorter")
            .join(totals.hint("merge"), "context", "left")
            .withColumn("total", coalesce("total", lit(num_texts)))
            .withColumn("probability", smoothed / (col("total") + PRIOR_WEIGHT))
        )
        level_dfs.append(level_df)
    ngrams = reduce(DataFrame.unionByName, level_dfs)
    node_stats = persist(_compute_node_statistics(ngrams))
    parents = node_stats.select("context", "parent")
    retained_dfs = [node_stats.where("diverges").select("context")]
    for _ in range(depth - 1):
        children = parents.join(retained_dfs[-1].hint("merge"), "context", "semi")
        retained_dfs.append(children.selectExpr("parent AS context").distinct())
    retained_contexts = reduce(DataFrame.union, retained_dfs)
    nodes = persist(node_stats.join(retained_contexts.hint("merge"), "context", "semi"))
    node_ngrams = ngrams.join(
        nodes.select("context", "log_backoff").hint("merge"), "context"
    )
    lift = log10(probability / col("inherited")) - col("log_backoff")
    terms = nodes.select(lit(True), length, "context", "total", "log_backoff").union(
        node_ngrams.select(lit(False), length, "gram", count, lift)
    )
    return terms.toDF("is_node", "length", "key", "count", "gain")


def collect_levels(tree: DataFrame) -> list[TreeLevel]:
    """Collect ``build_suffix_tree`` rows to the driver. Each row's ancestor nodes must be included."""
    levels = []
    for _, rows in (
        tree.toArrow().to_pandas().astype({"key": np.uint64}).groupby("length")
    ):
        gains = rows.set_index("key")["gain"]
        nodes = gains[rows["is_node"].to_numpy()]
        ngrams = gains[~rows["is_node"].to_numpy()]
        levels.append(
            TreeLevel(nodes.index, nodes.to_numpy(), ngrams.index, ngrams.to_numpy())
        )
    return levels


def log_ratios(tree: list[TreeLevel], tokens: RaggedArray) -> np.ndarray:
    """Return each token's log10 probability ratio between its longest matching context and the root."""
    ratios = np.zeros(len(tokens.values))
    positions = np.arange(len(tokens.values))
    for level, (contexts, ngrams) in zip(
        tree, iter_contexts_and_ngrams(tokens, len(tree))
    ):
        node_idx = level.contexts.get_indexer(contexts[positions])
        positions = positions[node_idx >= 0]
        node_idx = node_idx[node_idx >= 0]
        ngram_idx = level.grams.get_indexer(ngrams[positions])
        ratios[positions] += level.log_backoffs[node_idx]
        ratios[positions[ngram_idx >= 0]] += level.log_lifts[ngram_idx[ngram_idx >= 0]]
    return ratios


def _compute_node_statistics(ngrams: DataFrame) -> DataFrame:
    """Compute each context's backoff weight and test its KL divergence from its parent."""
    probability = col("probability")
    remaining_mass = col("left")
    dof = col("freedom")
    keys = ("length", "context", "parent", "total")
    nodes = ngrams.groupBy(*keys).agg(
        (1 - F.sum(probability)).alias("left"),
        (1 - F.sum("inherited")).alias("left_above"),
        F.sum(probability * log(probability / col("inherited"))).alias("term"),
        F.count("*").alias("freedom"),
    )
    backoff = remaining_mass / col("left_above")
    divergence = col("term") + remaining_mass * log(backoff)
    # Under the null hypothesis, 2 * total * divergence is chi-squared with dof degrees of freedom.
    variance = 2 / (9 * dof)
    critical_value = dof * (1 - variance + SIGNIFICANCE * sqrt(variance)) ** 3
    diverges = 2 * col("total") * divergence > critical_value
    return nodes.select(
        *keys, log10(backoff).alias("log_backoff"), diverges.alias("diverges")
    )
