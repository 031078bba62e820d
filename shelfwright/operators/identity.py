"""Entity resolution for skus and vendor names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    overlay,
    regexp_replace,
    sequence,
    sha2,
    struct,
    trim,
    when,
)

from shelfwright.operators.components import connected_components, build_star_edges
from shelfwright.operators.skew import lookup_join, spread
from shelfwright.workspace import materialize

PLACEHOLDER_SKUS = ("N/A", "TBD", "0")

# In shorter names, a one-character difference is more likely a different vendor than a typo.
MIN_FUZZY_MATCH_LENGTH = 8
SHA256_LENGTH = 64


def group_skus_by_barcode(
    feed: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_SKUS
) -> DataFrame:
    """Group skus transitively by shared barcode, adding each group's lowest sku and size.

    Placeholder skus and empty or all-zero barcodes are excluded from matching.
    """
    sku = col("sku")
    with_sku = feed.where(sku != "")
    matchable = with_sku.where(~sku.isin(*placeholders) & col("barcode").rlike("[^0]"))
    edges = build_star_edges(
        matchable.select("sku", "barcode").distinct(), "sku", "barcode"
    )
    members = connected_components(edges).withColumnRenamed("node", "sku")
    groups = members.groupBy("component").agg(
        F.min(sku).alias("group_sku"), count("*").alias("group_size")
    )
    sku_groups = lookup_join(members, groups, ["component"], ["sku"])
    return (
        with_sku.select(sku)
        .distinct()
        .join(sku_groups, "sku", "left")
        .select(
            sku,
            coalesce("group_sku", sku).alias("group_sku"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def group_vendor_names(feed: DataFrame) -> DataFrame:
    """Map each vendor spelling to the most frequent spelling in its group, with the group size.

    Names are normalized to lowercase ASCII letters and digits in ``core``. Spellings are grouped
    if their normalized names are equal or transitively connected by single-character edits.
    """
    vendor = col("vendor")
    spellings = materialize(
        feed.select(trim("vendor").alias("vendor"))
        .where(vendor != "")
        .groupBy(vendor)
        .agg(count("*").alias("row_count"))
        .withColumn("core", lower(regexp_replace(vendor, "[^A-Za-z0-9]+", "")))
    )
    fuzzy_candidates = spellings.select("core").where(
        length("core") >= MIN_FUZZY_MATCH_LENGTH
    )
    normalized_names = spread(fuzzy_candidates.distinct(), "core")
    components = connected_components(_build_single_edit_edges(normalized_names))
    # A spelling that normalizes to an empty string forms its own group. Its raw text is a safe
    # group key because it cannot collide with a normalized name.
    group_key = when(col("core") == "", vendor).otherwise(coalesce("component", "node"))
    nodes = spellings.withColumn("node", _hash_if_long(col("core")))
    members = lookup_join(nodes, components, ["node"], ["vendor"]).withColumn(
        "group", group_key
    )
    groups = members.groupBy("group").agg(
        min_by(vendor, struct(-col("row_count"), vendor)).alias("standard_vendor"),
        count("*").alias("spellings"),
    )
    return lookup_join(members, groups, ["group"], ["vendor"]).select(
        vendor, "row_count", "standard_vendor", "spellings"
    )


def _build_single_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Connect normalized names within edit distance 1, without pairwise comparison.

    Node ids come from ``_hash_if_long``. Each name generates wildcard patterns by inserting or
    substituting a ``*`` at each position. Two names share a pattern if and only if they are within
    one edit. The ``*`` stands for a letter, a digit or nothing, so at most 37 names can share a
    pattern and window partitions stay small.
    """
    name = col("core")
    wildcard_forms = (
        overlay(name, lit("*"), "place", lit(replace_length))
        for replace_length in (0, 1)
    )
    positions = explode(sequence(lit(1), length(name) + 1))
    patterns = (
        normalized_names.withColumn("b", _hash_if_long(name))
        .withColumn("place", positions)
        .select("b", explode(array(*wildcard_forms)).alias("form"))
        .select("b", _hash_if_long(col("form")).alias("pattern"))
    )
    star_edges = patterns.select(
        F.min("b").over(Window.partitionBy("pattern")).alias("a"), "b"
    )
    return star_edges.where(col("a") != col("b"))


def _hash_if_long(text: Column) -> Column:
    """Hash ASCII text with SHA-256 to limit shuffle size, unless it is shorter than the digest."""
    return when(octet_length(text) < SHA256_LENGTH, text).otherwise(sha2(text, 256))
