"""Merge, diff and aggregate product tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwright.functions.columns import concat_matching_names
from shelfwright.functions.products import is_valid_price
from shelfwright.functions.text import tag_list
from shelfwright.record import PRODUCT_KEY
from shelfwright.workspace import materialize

COMPARED_COLUMNS = ("vendor", "product_type", "tags", "price", "description")


def union_product_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming rows, keeping the stored table's columns plus ``row_id``.

    Only incoming rows have a ``row_id``, and only stored rows can have a ``product_id``.
    """
    common_columns = [column for column in stored.columns if column in incoming.columns]
    return stored.unionByName(
        incoming.select(*common_columns, "row_id"), allowMissingColumns=True
    )


def get_latest_per_sku(versions: DataFrame, id_offset: int) -> DataFrame:
    """Return the latest version of each sku, with its upsert ``action`` for the stored table.

    The latest ``updated_at`` wins, with nulls treated as oldest. Ties prefer incoming rows over
    stored rows, then the higher id. An updated product keeps its ``product_id``, and a new one
    gets its ``row_id`` plus ``id_offset``.
    """
    is_stored = col("row_id").isNull()
    version_order = struct("updated_at", "row_id", "product_id")
    value_columns = [
        column for column in versions.columns if column not in ("sku", "product_id")
    ]
    merged = versions.groupBy("sku").agg(
        max_by("product_id", when(is_stored, version_order)).alias("product_id"),
        max_by(struct(*value_columns), version_order).alias("winner"),
        bool_or(is_stored).alias("was_stored"),
    )
    action = (
        when(~col("was_stored"), "inserted")
        .when(col("winner.row_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    product_id = coalesce("product_id", col("winner.row_id") + id_offset).alias(
        "product_id"
    )
    return merged.select(product_id, "sku", "winner.*", action.alias("action")).drop(
        "row_id"
    )


def catalog_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in ``incoming`` relative to ``stored``.

    Each side is deduplicated by title and sku, keeping the row with the lowest id. Aggregating
    both sides together takes one shuffle, whereas deduplicating and then joining would take four.
    """

    def pack_side(df: DataFrame, id_column: str, alias: str) -> DataFrame:
        return df.select(
            *PRODUCT_KEY, struct(id_column, *COMPARED_COLUMNS).alias(alias)
        )

    old, new = col("old"), col("new")
    pairs = (
        pack_side(stored, "product_id", "old")
        .unionByName(pack_side(incoming, "row_id", "new"), allowMissingColumns=True)
        .groupBy(*PRODUCT_KEY)
        .agg(
            min_by(old, old.product_id).alias("old"),
            min_by(new, new.row_id).alias("new"),
        )
    )
    changed_fields = concat_matching_names(
        {c: ~old[c].eqNullSafe(new[c]) for c in COMPARED_COLUMNS}
    )
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return pairs.where((change != "changed") | (changed_fields != "")).select(
        *PRODUCT_KEY,
        change.alias("change"),
        when(change == "changed", changed_fields).alias("changed_fields"),
        "old.product_id",
        "new.row_id",
    )


def build_catalog_rollup(products: DataFrame) -> DataFrame:
    """Aggregate product counts, prices and stock by type and vendor, by type, and overall."""
    price = when(is_valid_price(col("price")), col("price"))
    stock = when(col("inventory_quantity") > 0, col("inventory_quantity"))
    base_metrics = {
        "products": count("*"),
        "priced_products": count(price),
        "price_sum": F.sum(price),
        "stock_units": F.sum(stock),
        "stock_value": F.sum(price * stock),
    }
    # Pre-aggregate at the finest grain, because a rollup replicates its input once per level.
    pre_aggregated = products.groupBy("product_type", "vendor").agg(
        *(metric.alias(name) for name, metric in base_metrics.items())
    )
    level = (
        when(grouping("vendor") == 0, "vendor")
        .when(grouping("product_type") == 0, "type")
        .otherwise("all")
    )
    metrics = {
        "products": F.sum("products"),
        "priced_products": F.sum("priced_products"),
        "mean_price": try_divide(F.sum("price_sum"), F.sum("priced_products")),
        "stock_units": zeroifnull(F.sum("stock_units")),
        "stock_value": zeroifnull(F.sum("stock_value")),
    }
    return (
        pre_aggregated.rollup("product_type", "vendor")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", "product_type", "vendor", *metrics)
    )


def top_tags_by_type(products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` tags per product type, with the count and share of products tagged."""
    # Add a null sentinel tag to every product. It counts the type's products and always ranks first.
    tags = array_append(tag_list(col("tags")), lit(None).cast("string"))
    tag_counts = (
        products.select("product_type", explode(tags).alias("tag"))
        .groupBy("product_type", "tag")
        .agg(count("*").alias("products"))
    )
    top_tags = _top_n_per_type(
        tag_counts, n + 1, desc("products"), asc_nulls_first("tag")
    )
    share = col("products") / F.max("products").over(Window.partitionBy("product_type"))
    return (
        top_tags.withColumns({"tag_rank": col("place") - 1, "share": share})
        .where(col("tag_rank") > 0)
        .select("product_type", "tag_rank", "tag", "products", "share")
    )


def sample_per_type(products: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``n`` products per type, adding ``slot`` and ``type_products``.

    Sampling uses a seeded hash of ``row_id``, so it is deterministic across task retries.
    """
    products = materialize(products)
    sampled = _top_n_per_type(products, n, xxhash64(lit(seed), "row_id"), col("row_id"))
    type_counts = products.groupBy("product_type").agg(
        count("*").alias("type_products")
    )
    return sampled.withColumnRenamed("place", "slot").join(type_counts, "product_type")


def _top_n_per_type(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the first ``n`` rows per product type, with their rank in ``place``.

    Spark applies the limit before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("product_type").orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(col("place") <= n)
