"""Fuzzy matching and entity resolution queries for duplicates that exact keys miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import identity, similarity
from shelfwright.sources.tables import read_table


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into products using connected components over shared barcodes."""
    return identity.group_skus_by_barcode(read_table(spark, data_dir, "product_feed"))


PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE labelled AS (
    SELECT DISTINCT sku, barcode FROM product_feed
    WHERE sku NOT IN ('', 'N/A', 'TBD', '0') AND trim(barcode, '0') <> ''),
links AS (
    SELECT DISTINCT x.sku AS a, y.sku AS b FROM labelled x JOIN labelled y USING (barcode)
    WHERE x.sku <> y.sku),
reach(sku, origin) AS (
    SELECT DISTINCT sku, sku FROM product_feed WHERE sku <> ''
    UNION SELECT b, origin FROM reach JOIN links ON a = sku WHERE origin < b)
SELECT sku, min(origin) AS group_sku, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY sku
"""


def vendor_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor spelling to a canonical name, ignoring case, punctuation and minor typos."""
    return identity.group_vendor_names(read_table(spark, data_dir, "product_feed"))


VENDOR_NAME_GROUPS_SQL = """
WITH RECURSIVE spelt AS (
    SELECT vendor, count(*) AS row_count,
           lower(regexp_replace(vendor, '[^A-Za-z0-9]', '', 'g')) AS core
    FROM (SELECT trim(vendor, ' ') AS vendor FROM product_feed) WHERE vendor <> '' GROUP BY vendor),
cores AS (SELECT DISTINCT core FROM spelt WHERE core <> ''),
links AS MATERIALIZED (
    SELECT x.core AS a, y.core AS b
    FROM cores x JOIN cores y ON length(y.core) BETWEEN length(x.core) - 1 AND length(x.core) + 1
    WHERE length(x.core) >= 8 AND length(y.core) >= 8 AND levenshtein(x.core, y.core) = 1),
reach(core, origin) AS (
    SELECT core, core FROM cores UNION SELECT b, origin FROM reach JOIN links ON a = core),
grouped AS (
    SELECT vendor, row_count, coalesce(min(origin), vendor) AS family
    FROM spelt LEFT JOIN reach USING (core) GROUP BY vendor, row_count)
SELECT vendor, row_count,
       first(vendor) OVER (PARTITION BY family ORDER BY row_count DESC, vendor) AS standard_vendor,
       count(*) OVER (PARTITION BY family) AS spellings
FROM grouped
"""


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles within each vendor that likely refer to the same product."""
    return similarity.find_similar_titles(read_table(spark, data_dir, "product_feed"))


SIMILAR_TITLES_SQL = """
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY vendor, title) AS size
    FROM (SELECT DISTINCT trim(vendor, ' ') AS vendor, trim(title, ' ') AS title,
                 lower(unnest(regexp_extract_all(title, '[A-Za-z0-9]+'))) AS word
          FROM product_feed)
    WHERE vendor <> '')
SELECT vendor, a.title AS title_a, b.title AS title_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b USING (vendor, word)
WHERE a.title < b.title
GROUP BY vendor, a.title, b.title, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
"""
