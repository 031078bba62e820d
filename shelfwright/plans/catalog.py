"""Queries that write, merge, compare and aggregate the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwright.functions.products import clean_type, clean_vendor
from shelfwright.jobs.cleaning import clean_feed
from shelfwright.jobs.merging import merge_channels, merge_feed
from shelfwright.operators import catalog
from shelfwright.operators.cleaning import clean_products, clean_values
from shelfwright.operators.dedup import deduplicate_feed
from shelfwright.plans import sql
from shelfwright.plans.uploads import SCAN_CSV_FILES_SQL
from shelfwright.record import CORE
from shelfwright.sources import parquet
from shelfwright.sources.tables import read_table
from shelfwright.workspace import new_scratch_path


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the stored product table."""
    return read_table(spark, data_dir, "stored_products")


SCAN_PARQUET_SQL = "SELECT * FROM stored_products"


def mirror_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product table, verify the write, then mirror it and return the mirror."""
    root = new_scratch_path(spark, "mirrored")
    table = parquet.replace_table_verified(
        read_table(spark, data_dir, "stored_products"), f"{root}/table"
    )
    return parquet.mirror_table(table, f"{root}/mirror")


MIRROR_CATALOG_SQL = SCAN_PARQUET_SQL


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing product table with the cleaned core fields and return its contents."""
    path = new_scratch_path(spark, "replaced")
    parquet.replace_table(read_table(spark, data_dir, "stored_products"), path)
    return parquet.replace_table(
        clean_products(_read_core_feed(spark, data_dir), ["row_id"]), path
    )


SINK_PARQUET_SQL = f"SELECT * FROM {sql.CLEAN}"


def sink_parquet_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job with a mirror location, and return the mirror."""
    root = new_scratch_path(spark, "mirrored")
    clean_feed(
        _read_core_feed(spark, data_dir), f"{root}/clean", mirror=f"{root}/mirror"
    )
    return spark.read.parquet(f"{root}/mirror")


SINK_PARQUET_MIRROR_SQL = SINK_PARQUET_SQL


def output_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and compare the row count read back with the count written."""
    path = new_scratch_path(spark, "clean")
    clean_result = clean_feed(_read_core_feed(spark, data_dir), path)
    return parquet.check_row_count(spark, path, clean_result.total_products)


OUTPUT_GATE_SQL = f"""
SELECT count(*) AS row_count, count(*) AS expected_rows, true AS ok FROM {sql.DEDUPLICATED_FEED}
"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored table by SKU, applying updates and ignoring stale rows."""
    merge_result = merge_feed(
        read_table(spark, data_dir, "stored_products"),
        read_table(spark, data_dir, "product_feed"),
        new_scratch_path(spark, "merged"),
    )
    columns = (
        "sku",
        "action",
        "updated_at",
        "title",
        "vendor",
        "product_type",
        "price",
    )
    return merge_result.products.select(*columns)


CATALOG_UPSERT_SQL = f"""
WITH versions AS (
    SELECT sku, false AS is_new, product_id AS id, updated_at, title, vendor, product_type, price
    FROM stored_products
    UNION ALL
    SELECT sku, true, row_id, updated_at, trim(title, ' '), {sql.VENDOR}, {sql.PRODUCT_TYPE},
           {sql.PRICE}
    FROM product_feed)
SELECT sku,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY sku) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS action,
       updated_at, title, vendor, product_type, price
FROM versions
WHERE sku <> ''
QUALIFY row_number() OVER (
    PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, is_new DESC, id DESC) = 1
"""


def consolidate_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, CSV uploads and JSON records into one catalog, field by field."""
    table_names = ("product_feed", "csv_files", "product_json")
    channel_dfs = (read_table(spark, data_dir, name) for name in table_names)
    return merge_channels(
        *channel_dfs, new_scratch_path(spark, "consolidated")
    ).products


_TEXT_COLUMNS = ("title", "vendor", "product_type", "tags", "description")
_JSON_TEXT_EXPRS = ", ".join(
    f"if(json_type(doc, '{name}') = 'VARCHAR', doc ->> '{name}', NULL)"
    for name in ("sku", *_TEXT_COLUMNS)
)
_LATEST_TEXT_EXPRS = ", ".join(
    f"arg_max({name}, arrival) FILTER (trim({name}, ' ') <> '') AS {name}"
    for name in _TEXT_COLUMNS
)

CONSOLIDATE_CHANNELS_SQL = f"""
WITH delivered AS (
    SELECT 'feed' AS channel, [epoch_us(received_at), 2, row_id] AS arrival, price,
           sku, {", ".join(_TEXT_COLUMNS)}
    FROM product_feed
    UNION ALL
    SELECT 'csv', [epoch_us(landed_at), 0, file_id, record_no], {sql.as_decimal("price")},
           sku, {", ".join(_TEXT_COLUMNS)}
    FROM ({SCAN_CSV_FILES_SQL}) JOIN csv_files USING (file_id)
    UNION ALL
    SELECT 'json', [epoch_us(received_at), 1, record_id],
           if(json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'price' AS DOUBLE), NULL), {_JSON_TEXT_EXPRS}
    FROM (SELECT DISTINCT *, {sql.strict_json("payload")} AS doc FROM product_json)),
combined AS (
    SELECT sku, {_LATEST_TEXT_EXPRS}, count(*) AS deliveries,
           arg_max(channel, arrival) FILTER {sql.VALID_PRICE} AS price_channel,
           arg_max(price, arrival) FILTER {sql.VALID_PRICE} AS price
    FROM delivered WHERE sku <> '' GROUP BY sku)
SELECT sku, * EXCLUDE (sku)
FROM (SELECT {sql.CLEAN_VALUES}, price_channel, deliveries FROM combined)
"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the cleaned feed against the stored table to find added, removed and changed products."""
    # No need to deduplicate first: the first row for a cleaned key is also first for its raw key.
    cleaned_df = clean_values(read_table(spark, data_dir, "product_feed"))
    return catalog.catalog_changes(
        read_table(spark, data_dir, "stored_products"), cleaned_df
    )


CATALOG_CHANGES_SQL = f"""
WITH n AS (FROM {sql.CLEAN} QUALIFY row_id = min(row_id) OVER (PARTITION BY title, sku)),
o AS (FROM stored_products QUALIFY product_id = min(product_id) OVER (PARTITION BY title, sku)),
pairs AS (
    SELECT coalesce(n.title, o.title) AS title, coalesce(n.sku, o.sku) AS sku, product_id, row_id,
           CASE WHEN product_id IS NULL THEN 'added' WHEN row_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',', if(n.vendor IS DISTINCT FROM o.vendor, 'vendor', NULL),
                     if(n.product_type IS DISTINCT FROM o.product_type, 'product_type', NULL),
                     if(n.tags IS DISTINCT FROM o.tags, 'tags', NULL),
                     if(n.price IS DISTINCT FROM o.price, 'price', NULL),
                     if(n.description IS DISTINCT FROM o.description, 'description', NULL))
               AS fields
    FROM n FULL JOIN o ON n.title IS NOT DISTINCT FROM o.title AND n.sku IS NOT DISTINCT FROM o.sku)
SELECT title, sku, change, if(change = 'changed', fields, NULL) AS changed_fields,
       product_id, row_id
FROM pairs
WHERE change <> 'changed' OR fields <> ''
"""


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cleaned product counts, stock and stock value by type and vendor, type and overall."""
    vendor = clean_vendor("vendor").alias("vendor")
    products_df = _read_products_with_type(
        spark, data_dir, vendor, "price", "inventory_quantity"
    )
    return catalog.build_catalog_rollup(products_df)


CATALOG_ROLLUP_SQL = f"""
SELECT ['vendor', 'type', '', 'all'][grouping(product_type, vendor) + 1] AS level, product_type,
       vendor, count(*) AS products, count(price) AS priced_products, avg(price) AS mean_price,
       coalesce(sum(stock), 0)::BIGINT AS stock_units,
       coalesce(sum(price * stock), 0) AS stock_value
FROM (SELECT {sql.PRODUCT_TYPE} AS product_type, {sql.VENDOR} AS vendor,
             if({sql.VALID_PRICE}, price, NULL) AS price,
             if(inventory_quantity > 0, inventory_quantity, NULL) AS stock
      FROM {sql.DEDUPLICATED_FEED})
GROUP BY ROLLUP (product_type, vendor)
HAVING count(*) > 0
"""


def top_tags_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags per product type, for keywords and storefront filters."""
    return catalog.top_tags_by_type(_read_products_with_type(spark, data_dir, "tags"))


TOP_TAGS_BY_TYPE_SQL = f"""
WITH products AS (
    SELECT row_id, {sql.PRODUCT_TYPE} AS product_type, tags,
           count(*) OVER (PARTITION BY {sql.PRODUCT_TYPE}) AS total
    FROM {sql.DEDUPLICATED_FEED}),
used AS (
    SELECT product_type, lower(trim(piece, ' ')) AS tag, total, count(DISTINCT row_id) AS products
    FROM (SELECT *, unnest(string_split(tags, ',')) AS piece FROM products)
    WHERE trim(piece, ' ') <> '' GROUP BY ALL)
SELECT product_type,
       row_number() OVER (PARTITION BY product_type ORDER BY products DESC, tag)::INT AS tag_rank,
       tag, products, products / total AS share
FROM used
QUALIFY tag_rank <= 10
"""


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five random products per type for manual review before publishing."""
    sample_df = catalog.sample_per_type(
        _read_products_with_type(spark, data_dir), seed=seed
    )
    return sample_df.select("product_type", "slot", "type_products", "row_id", "sku")


def _read_core_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed").select("row_id", *CORE.names)


def _read_products_with_type(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    feed_df = read_table(spark, data_dir, "product_feed")
    return deduplicate_feed(
        feed_df, clean_type("product_type").alias("product_type"), *columns
    )
