"""Cluster near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts into a single node.
2. Assign nodes that share a signature to a candidate group keyed by the signature's smallest node
   ID, the hub. Every pair of similar nodes shares at least one candidate group.
3. Partition each candidate group into tiles of bounded size. Within each tile, find candidate
   pairs with a count-vector R-tree and verify them against their shingle sets.
4. If a candidate group spans several tiles, replicate a few pivot nodes to all of them to merge
   clusters across tiles. Then probe all other tiles with the nodes outside the largest cluster.
5. Merge the clusters from all tiles into connected components.

Pairs already known to be connected are skipped, so a very large cluster of near duplicates takes
time linear in its size.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfwright.llm.corpus import (
    select_id_and_text,
    map_text_batches,
    cache_per_worker,
    iter_sorted_groups,
    text_digest,
    make_text_udf,
    row_as_struct,
    text_or_empty,
)
from shelfwright.llm.rtree import merge_similar
from shelfwright.llm.shingles import shingle_rarity, shingle_sets, signatures
from shelfwright.operators.components import connected_components, build_star_edges
from shelfwright.operators.skew import (
    join_on,
    lookup_join,
    materialize_lookup,
    salted_join,
    spread,
)
from shelfwright.operators.tasks import ArrowBatches
from shelfwright.workspace import materialize, materialize_with_count

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
# Target tile size and fixed per-node overhead, both measured in shingles.
TILE_SHINGLES, NODE_SHINGLES = 400_000, 256
# Approximate number of nodes replicated to every tile of a candidate group.
NUM_PIVOT_NODES = 16
# Most tiles have only two or three nodes, so their results are batched for transfer to the JVM.
TILES_PER_BATCH = 256


class _SearchConfig(NamedTuple):
    shingle_words: int
    threshold: Fraction
    tile_shingles: int


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingles are its
    distinct runs of ``shingle_words`` words; a shorter document forms a single shingle. Two
    documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the document's connected component.

    Null texts and texts without words have no shingles or links. Long texts are not truncated.
    Each input row produces one output row, and rows are linked only by text, even if they share an
    ID. ``component_id`` is null only if every ID in the component is null. Empty input produces no
    rows. Other columns are ignored.
    """
    nodes = _cluster_nodes(docs, _SearchConfig(shingle_words, threshold, tile_shingles))
    digest_labels = nodes.select(
        "digest", "n_shingles", col("first.doc_id").alias("lowest")
    )
    rows = materialize(_with_digest(docs).drop("text"))
    component_id = when(col("n_shingles") > 0, col("lowest")).otherwise(col("doc_id"))
    labelled = salted_join(rows, digest_labels, ["digest"], ["doc_id"])
    return labelled.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ``doc_id``.

    Groups are defined as in ``find_near_duplicate_groups``. Rows without words are always kept.
    All columns pass through, regardless of their names.
    """
    nodes = _cluster_nodes(docs, _SearchConfig(shingle_words, threshold, TILE_SHINGLES))
    grouped = nodes.where((col("n_shingles") > 0) & ~col("is_alone")).select(
        "digest", "first"
    )
    doc_id = col("doc_id").cast("long")
    digest = text_digest(text_or_empty())
    rows = docs.select(
        row_as_struct(docs), doc_id.alias("doc_id"), digest.alias("digest")
    )
    labelled = lookup_join(rows, grouped, ["digest"], ["doc_id"])
    representatives = labelled.where(_precedence() == col("first")).dropDuplicates(
        ["digest"]
    )
    return labelled.where(col("first").isNull()).union(representatives).select("row.*")


def _cluster_nodes(docs: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return ``n_shingles``, the cluster representative (``first``) and ``is_alone`` per digest."""
    if config.shingle_words < 1 or not 0 < config.threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    nodes = _build_nodes(docs, config)
    members = _find_candidate_groups(nodes)
    edges = _find_verified_edges(
        members, _fetch_candidate_texts(members, nodes, docs), config
    )
    components = connected_components(edges).hint("merge")
    labelled = materialize(nodes.drop("signatures").join(components, "node", "left"))
    representatives = (
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("top"))
    )
    return lookup_join(labelled, representatives, ["component"], ["node"]).select(
        "digest",
        "n_shingles",
        coalesce("top", "first").alias("first"),
        (col("top").isNull() & (col("copies") == 1)).alias("is_alone"),
    )


def _with_digest(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("digest", text_digest(col("text")))


def _precedence() -> Column:
    """Return the sort key whose minimum identifies a cluster's representative row."""
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")


def _build_nodes(docs: DataFrame, config: _SearchConfig) -> DataFrame:
    """Build a ``node`` per distinct text, with its representative, counts and signatures."""
    estimates = shingle_rarity(docs, config.shingle_words)
    get_rarity = cache_per_worker(docs.sparkSession, lambda: estimates)

    def compute_signatures(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, config.shingle_words)
        signature_lists = signatures(sets, get_rarity(), config.threshold).to_lists()
        return pa.record_batch(
            {"n_shingles": sets.lengths, "signatures": signature_lists}
        ).to_struct_array()

    signature_column = make_text_udf(
        compute_signatures, "n_shingles long, signatures array<long>"
    )("text")
    texts = (
        _with_digest(docs)
        .withColumn("signed", signature_column)
        .groupBy("digest")
        .agg(
            F.min(_precedence()).alias("first"),
            count("*").alias("copies"),
            first("signed").alias("signed"),
        )
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize(texts.select(node_id, "digest", "first", "copies", "signed.*"))


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``(hub, node)`` pairs, where ``hub`` is the smallest node ID of a shared signature."""
    exploded = nodes.select("node", explode("signatures").alias("signature"))
    # Only signatures without a rare shingle can be hot keys; aggregate those before any shuffle.
    may_be_hot = col("signature").bitwiseAND(1) == 1
    hub = F.min("node").over(Window.partitionBy("signature"))
    rare_edges = exploded.where(~may_be_hot).select(
        hub.alias("a"), col("node").alias("b")
    )
    common_edges = build_star_edges(exploded.where(may_be_hot), "node", "signature")
    edges = rare_edges.where(col("a") != col("b")).union(common_edges)
    members = edges.select(
        col("a").alias("hub"), explode(array("a", "b")).alias("node")
    )
    return materialize(members.distinct())


def _fetch_candidate_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``node`` that belongs to a candidate group.

    If the materialized lookup table is small, it is broadcast so no other text is shuffled.
    Otherwise, ``doc_id`` in the join key spreads duplicate texts across partitions to avoid skew.
    """
    candidates = nodes.join(members.hint("merge"), "node", "left_semi")
    lookup, can_broadcast = materialize_lookup(
        candidates.select("node", "n_shingles", "first.doc_id", "digest")
    )
    lookup = lookup.hint("broadcast" if can_broadcast else "merge")
    matched = join_on(
        _with_digest(docs), lookup, ["doc_id", "digest"], "inner", nulls_match=True
    )
    return materialize(
        matched.select("node", "n_shingles", "text").dropDuplicates(["node"])
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph."""
    merged = materialize(
        _merge_in_tiles(_assign_first_pass_tiles(members, texts, config), texts, config)
    )
    assignments, num_assignments = materialize_with_count(
        _assign_second_pass_tiles(merged)
    )
    if num_assignments:
        merged = merged.union(_merge_in_tiles(assignments, texts, config))
    root_node = greatest("group", bitwise_not("group"))
    edges = merged.select(root_node.alias("a"), col("node").alias("b"))
    return edges.where(col("a") != col("b")).distinct()


def _assign_first_pass_tiles(
    members: DataFrame, texts: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Assign each node to one tile of its candidate group, replicating pivots to every tile.

    A node's ``group`` label starts as its ID. Pivot labels are negative so they take precedence
    when clusters merge.
    """
    load = F.sum(col("n_shingles") + NODE_SHINGLES) / config.tile_shingles
    num_tiles = ceil(least(load, count("*") / NUM_PIVOT_NODES))
    by_hub = members.join(texts.hint("merge"), "node").groupBy("hub")
    large_hubs = by_hub.agg(count("*").alias("size"), num_tiles.alias("tiles")).where(
        col("tiles") > 1
    )
    joined = lookup_join(members, large_hubs, ["hub"], ["node"]).fillna(
        1, ["size", "tiles"]
    )
    is_pivot = pmod(xxhash64("hub", "node"), col("size")) < NUM_PIVOT_NODES
    tile_ids = when(is_pivot, _inclusive_range(col("tiles") - 1)).otherwise(
        array(_hash_to_tile("tiles"))
    )
    return joined.withColumns(
        {
            "group": when(is_pivot, bitwise_not("node")).otherwise(col("node")),
            "is_probe": lit(True),
            "is_target": lit(True),
            "tile": explode(tile_ids),
        }
    )


def _assign_second_pass_tiles(merged: DataFrame) -> DataFrame:
    """Pair each tile of outliers (nodes outside the largest cluster) with every tile of its hub."""
    members = merged.where(col("tiles") > 1).groupBy("hub", "node", "tiles")
    members = members.agg(F.min("group").alias("group"))
    outlier_tiles = ceil(col("tiles") * (1 - F.max("count") / F.sum("count")))
    unresolved_hubs = (
        members.groupBy("hub", "tiles", "group")
        .count()
        .groupBy("hub", "tiles")
        .agg(
            max_by("group", "count").alias("largest"),
            outlier_tiles.alias("stray_tiles"),
        )
        .where(col("stray_tiles") > 0)
    )
    joined = lookup_join(
        members, unresolved_hubs.drop("tiles"), ["hub"], ["node"], "inner"
    )
    is_outlier = col("group") != col("largest")
    # Each pair of outliers only needs to be compared once.
    last_row = when(is_outlier, _hash_to_tile("stray_tiles")).otherwise(
        col("stray_tiles") - 1
    )

    def assign_to_grid(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        roles = {"is_probe": lit(is_probe), "is_target": lit(not is_probe)}
        grid = df.withColumns({"row": row, "column": column, **roles})
        return grid.withColumn("tile", col("row") * col("tiles") + col("column"))

    all_columns = explode(_inclusive_range(col("tiles") - 1))
    probes = assign_to_grid(
        joined.where(is_outlier), _hash_to_tile("stray_tiles"), all_columns, True
    )
    return probes.union(
        assign_to_grid(
            joined, explode(_inclusive_range(last_row)), _hash_to_tile("tiles"), False
        )
    )


def _hash_to_tile(tile_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(tile_count_column))


def _inclusive_range(last: Column) -> Column:
    return sequence(lit(0), last)


def _merge_in_tiles(
    assignments: DataFrame, texts: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Merge similar nodes within each tile and return each node's resulting ``group`` label."""

    def merge_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(tile["text"], config.shingle_words)
        columns = (np.array(tile[name]) for name in ("group", "is_probe", "is_target"))
        groups = merge_similar(sets, *columns, config.threshold)
        return tile.select(["hub", "node", "tiles"]).append_column(
            "group", pa.array(groups)
        )

    def merge_partition(batches: ArrowBatches) -> ArrowBatches:
        merged = map(merge_tile, iter_sorted_groups(batches, ["hub", "tile"]))
        while chunk := list(islice(merged, TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    partitioned = spread(assignments.join(texts.hint("merge"), "node"), "hub", "tile")
    schema = StructType.fromDDL("hub long, node long, tiles long, group long")
    return map_text_batches(
        partitioned.sortWithinPartitions("hub", "tile"), merge_partition, schema
    )
