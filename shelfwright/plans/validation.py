"""Queries that validate products against the record contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwright.jobs.quarantine import load_json, validate_catalog
from shelfwright.operators import validation
from shelfwright.operators.cleaning import clean_products
from shelfwright.plans import sql
from shelfwright.record import PRODUCT
from shelfwright.sources.tables import read_table
from shelfwright.workspace import new_scratch_path

_LENGTH_BOUNDS = """(
    VALUES ('title', 1, 255), ('sku', 1, 100), ('vendor', 0, 100), ('product_type', 0, 100),
           ('tags', 0, 500), ('description', 0, 2000), ('features', 0, 1000), ('barcode', 0, 50)
) AS lengths(field, shortest, longest)"""
_URI_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:[^\t-\r ]+"
_DECLARED_FIELDS = """(
    'title', 'sku', 'vendor', 'product_type', 'tags', 'price', 'description', 'features',
    'inventory_quantity', 'weight', 'requires_shipping', 'taxable', 'barcode', 'images')"""

# Selects contract violations from a relation named "checked".
_ROW_VIOLATIONS = f"""
SELECT row_id, 'title' AS field, 'required' AS rule FROM checked WHERE title IS NULL
UNION ALL SELECT row_id, 'sku', 'required' FROM checked WHERE sku IS NULL
UNION ALL SELECT row_id, field, 'length'
FROM (UNPIVOT checked ON title, sku, vendor, product_type, tags, description, features, barcode
      INTO NAME field VALUE content)
JOIN {_LENGTH_BOUNDS} USING (field)
WHERE length(content) NOT BETWEEN shortest AND longest
UNION ALL SELECT row_id, field, if(isfinite(amount), 'minimum', 'type')
FROM (UNPIVOT checked ON price, inventory_quantity, weight INTO NAME field VALUE amount)
WHERE amount < 0 OR NOT isfinite(amount)
UNION ALL SELECT row_id, 'images', if(list_count(images) < len(images), 'type', 'uri')
FROM checked
WHERE len([i FOR i IN images IF i IS NULL OR NOT regexp_full_match(i, '{_URI_PATTERN}')]) > 0
"""

_MEMBERS = f"""
WITH records AS (
    SELECT DISTINCT record_id, received_at, {sql.strict_json("payload")} AS doc FROM product_json),
objects AS (SELECT * FROM records WHERE json_type(doc) = 'OBJECT'),
members AS (
    SELECT record_id, received_at, field,
           json_extract(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS member,
           CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(member) = 'VARCHAR' THEN 'string'
                ELSE coalesce(lower(json_type(member)), 'null') END AS kind
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM objects))
"""


def feed_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the product feed."""
    return validation.find_row_violations(_read_feed_fields(spark, data_dir), "row_id")


FEED_CONTRACT_VIOLATIONS_SQL = f"WITH checked AS (FROM product_feed) {_ROW_VIOLATIONS}"


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that are missing a required field."""
    feed_df = _read_feed_fields(spark, data_dir)
    return validation.find_row_violations(feed_df, "row_id", rules=["required"])


CHECK_REQUIRED_SQL = f"FROM ({FEED_CONTRACT_VIOLATIONS_SQL}) WHERE rule = 'required'"


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string values in the feed that are outside their length bounds."""
    feed_df = _read_feed_fields(spark, data_dir)
    return validation.find_row_violations(feed_df, "row_id", rules=["length"])


CHECK_LENGTHS_SQL = f"FROM ({FEED_CONTRACT_VIOLATIONS_SQL}) WHERE rule = 'length'"


def check_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative prices, inventory quantities and weights in the feed."""
    feed_df = _read_feed_fields(spark, data_dir)
    return validation.find_row_violations(feed_df, "row_id", rules=["minimum"])


CHECK_MINIMUMS_SQL = f"FROM ({FEED_CONTRACT_VIOLATIONS_SQL}) WHERE rule = 'minimum'"


def check_image_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with an invalid image URI."""
    feed_df = _read_feed_fields(spark, data_dir)
    return validation.find_row_violations(feed_df, "row_id", rules=["uri"])


CHECK_IMAGE_URIS_SQL = f"FROM ({FEED_CONTRACT_VIOLATIONS_SQL}) WHERE rule = 'uri'"


def check_sku_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products with a duplicate SKU."""
    return validation.find_sku_violations(
        read_table(spark, data_dir, "stored_products"), "product_id"
    )


CHECK_SKU_UNIQUE_SQL = """
SELECT product_id, 'sku' AS field, 'unique' AS rule FROM stored_products
QUALIFY count(sku) OVER (PARTITION BY sku) > 1
"""


def sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned products that still share a SKU after deduplication by title and SKU."""
    return validation.sku_conflicts(read_table(spark, data_dir, "product_feed"))


SKU_CONFLICTS_SQL = f"""
SELECT row_id, sku, title, count(sku) OVER (PARTITION BY sku) AS products_with_sku,
       count(DISTINCT [title]) OVER (PARTITION BY sku) AS distinct_titles
FROM {sql.CLEAN}
QUALIFY products_with_sku > 1
"""


def validate_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, then accept or quarantine each product, listing any invalid fields."""
    clean_df = clean_products(read_table(spark, data_dir, "product_feed"), ["row_id"])
    routed = validate_catalog(clean_df, "row_id", new_scratch_path(spark, "validated"))
    return routed.rows.select(
        "row_id",
        "sku",
        (col("route") == validation.ACCEPTED).alias("accepted"),
        validation.format_violations("field").alias("broken_fields"),
    )


VALIDATE_CLEAN_CATALOG_SQL = f"""
WITH checked AS (
    SELECT row_id, {sql.CLEAN_VALUES}, inventory_quantity, weight, barcode, images
    FROM {sql.DEDUPLICATED_FEED}),
broken AS (
    SELECT row_id, field FROM ({_ROW_VIOLATIONS})
    UNION SELECT row_id, 'sku' FROM checked QUALIFY count(sku) OVER (PARTITION BY sku) > 1)
SELECT row_id, sku, count(field) = 0 AS accepted,
       coalesce(string_agg(field, ',' ORDER BY field), '') AS broken_fields
FROM checked LEFT JOIN broken USING (row_id)
GROUP BY row_id, sku
"""


def json_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the JSON records."""
    return validation.find_json_violations(read_table(spark, data_dir, "product_json"))


JSON_CONTRACT_VIOLATIONS_SQL = f"""{_MEMBERS},
sent AS (
    SELECT *, CASE WHEN kind = 'number' THEN try_cast(member AS DOUBLE) END AS amount,
           CASE WHEN longest IS NOT NULL THEN kind = 'string'
                WHEN field IN ('price', 'weight') THEN kind = 'number'
                WHEN field = 'inventory_quantity' THEN kind = 'number' AND amount = floor(amount)
                WHEN field = 'images' THEN kind = 'array'
                     AND len([t FOR t IN json_type(member, '$[*]') IF t <> 'VARCHAR']) = 0
                ELSE kind = 'boolean' END AS fits
    FROM members LEFT JOIN {_LENGTH_BOUNDS} USING (field)
    WHERE field IN {_DECLARED_FIELDS} AND kind <> 'null')
SELECT record_id, '$' AS field, 'json' AS rule FROM records ANTI JOIN objects USING (record_id)
UNION SELECT record_id, field, 'unknown' FROM members WHERE field NOT IN {_DECLARED_FIELDS}
UNION SELECT record_id, field, 'required'
FROM (SELECT record_id, unnest(['title', 'sku']) AS field FROM objects)
ANTI JOIN sent USING (record_id, field)
UNION SELECT record_id, field, 'type' FROM sent WHERE NOT fits
UNION SELECT record_id, field, 'length' FROM sent
WHERE fits AND length(json_extract_string(member, '$')) NOT BETWEEN shortest AND longest
UNION SELECT record_id, field, 'minimum' FROM sent WHERE fits AND amount < 0
UNION SELECT record_id, field, 'uri' FROM sent
WHERE fits AND field = 'images'
  AND len([i FOR i IN json_extract_string(member, '$[*]')
           IF NOT regexp_full_match(i, '{_URI_PATTERN}')]) > 0
"""


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON fields that do not match their declared type."""
    return json_contract_violations(spark, data_dir).where(col("rule") == "type")


CHECK_TYPES_SQL = f"FROM ({JSON_CONTRACT_VIOLATIONS_SQL}) WHERE rule = 'type'"


def check_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON fields that the contract does not declare."""
    return json_contract_violations(spark, data_dir).where(col("rule") == "unknown")


CHECK_UNKNOWN_FIELDS_SQL = (
    f"FROM ({JSON_CONTRACT_VIOLATIONS_SQL}) WHERE rule = 'unknown'"
)


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that suppliers send, to detect schema drift."""
    return validation.json_field_census(read_table(spark, data_dir, "product_json"))


JSON_FIELD_CENSUS_SQL = f"""{_MEMBERS}
SELECT field, kind AS json_type, field IN {_DECLARED_FIELDS} AS declared, count(*) AS record_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members
GROUP BY field, kind
"""


def ingest_json_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid JSON records into a typed table and quarantine the rest."""
    records_df = read_table(spark, data_dir, "product_json")
    routed = load_json(records_df, new_scratch_path(spark, "json-products"))
    return routed.accepted.select("record_id", *PRODUCT.names)


INGEST_JSON_PRODUCTS_SQL = f"""{_MEMBERS}
SELECT record_id, doc ->> 'title' AS title, doc ->> 'sku' AS sku, doc ->> 'vendor' AS vendor,
       doc ->> 'product_type' AS product_type, doc ->> 'tags' AS tags,
       (doc ->> 'price')::DOUBLE AS price, doc ->> 'description' AS description,
       doc ->> 'features' AS features, (doc ->> 'inventory_quantity')::BIGINT AS inventory_quantity,
       (doc ->> 'weight')::DOUBLE AS weight,
       (doc ->> 'requires_shipping')::BOOLEAN AS requires_shipping,
       (doc ->> 'taxable')::BOOLEAN AS taxable, doc ->> 'barcode' AS barcode,
       json_extract(doc, 'images')::VARCHAR[] AS images
FROM objects ANTI JOIN ({JSON_CONTRACT_VIOLATIONS_SQL}) USING (record_id)
"""


def _read_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed").select("row_id", *PRODUCT.names)
