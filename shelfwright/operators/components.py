"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative: the node with the lowest hash among itself and
its neighbours. This shrinks a path by a constant factor, so the number of iterations is
logarithmic in the path length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfwright.operators.skew import Lookup, lookup_join, materialize_lookup
from shelfwright.workspace import materialize, materialize_with_count


def build_star_edges(members: DataFrame, node_column: str, group_key: str) -> DataFrame:
    """Connect nodes with the same ``group_key`` value as a star, avoiding all-pairs edges."""
    hubs = (
        members.groupBy(group_key)
        .agg(F.min(node_column).alias("a"), F.max(node_column).alias("last"))
        .where(col("a") != col("last"))
        .drop("last")
    )
    spokes = lookup_join(members, hubs, [group_key], [node_column], "inner")
    return spokes.select("a", col(node_column).alias("b")).where(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, the id of a member node.

    Nodes must be non-null. The first iteration prefers endpoint ``a``, so stars centred on ``a``
    converge immediately. Each iteration is materialized, so losing an executor only requires
    recomputing its share of one iteration.
    """
    edges, mappings, edges_remaining = materialize(edges), [], True
    while edges_remaining:
        mappings.append(
            materialize_lookup(_choose_representatives(edges, seed=len(mappings)))
        )
        edges, edges_remaining = materialize_with_count(
            _contract_edges(edges, mappings[-1])
        )
    # Compose adjacent mappings as a tree reduction, which takes fewer steps than a sequential fold.
    while len(mappings) > 1:
        pairs = (mappings[i : i + 2] for i in range(0, len(mappings), 2))
        mappings = [_compose_mappings(*pair) for pair in pairs]
    return mappings[0].table.withColumnRenamed("leader", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("name"))

    candidate = least(sort_key("a"), sort_key("b")) if seed else sort_key("a")
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), candidate.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["name"].alias("leader"))


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        representatives = Lookup(
            mapping.table.toDF(endpoint, f"leader_{endpoint}"), mapping.is_small
        )
        relabelled = lookup_join(
            relabelled,
            representatives,
            [endpoint],
            [other_endpoint],
            "inner",
            census=edges,
        )
    endpoints = ("leader_a", "leader_b")
    ordered = relabelled.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return ordered.where(col("a") != col("b")).distinct()


def _compose_mappings(first: Lookup, second: Lookup | None = None) -> Lookup:
    """Map each node of ``first`` to its representative after applying both mappings in order."""
    if second is None:
        return first
    next_mapping = Lookup(second.table.toDF("leader", "next"), second.is_small)
    joined = lookup_join(first.table, next_mapping, ["leader"], ["node"])
    return materialize_lookup(
        joined.select("node", coalesce("next", "leader").alias("leader"))
    )
