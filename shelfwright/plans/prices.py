"""Queries for price history, outliers and cross-channel conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from shelfwright.functions.columns import evaluate_once
from shelfwright.functions.products import clean_type
from shelfwright.operators import price_history as history
from shelfwright.operators import prices
from shelfwright.operators.cleaning import coerce_price
from shelfwright.operators.dedup import deduplicate_feed
from shelfwright.operators.skew import lookup_join
from shelfwright.operators.validation import check_json
from shelfwright.plans import sql
from shelfwright.plans.uploads import SCAN_CSV_FILES_SQL
from shelfwright.record import PRODUCT
from shelfwright.sources import csv
from shelfwright.sources.tables import read_table


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 price history per SKU, including duplicate and late rows cleaning drops."""
    return history.price_history(read_table(spark, data_dir, "product_feed"))


PRICE_HISTORY_SQL = f"""
WITH points AS (
    SELECT sku, updated_at, arg_max(price, row_id) AS price FROM product_feed
    WHERE sku <> '' AND updated_at IS NOT NULL AND {sql.VALID_PRICE} GROUP BY ALL),
marked AS (
    SELECT *,
           price IS DISTINCT FROM lag(price) OVER (PARTITION BY sku ORDER BY updated_at) AS starts
    FROM points),
runs AS (
    SELECT sku, version, price, min(updated_at) AS valid_from, count(*) AS observations
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sku ORDER BY updated_at) AS version
          FROM marked)
    GROUP BY ALL)
SELECT sku, version, price, lag(price) OVER w AS previous_price, valid_from,
       lead(valid_from) OVER w AS valid_to, observations
FROM runs
WINDOW w AS (PARTITION BY sku ORDER BY version)
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid prices that are outliers for their product type, such as amounts in cents."""
    feed = read_table(spark, data_dir, "product_feed")
    products = deduplicate_feed(
        feed, clean_type("product_type").alias("product_type"), "price"
    )
    return prices.price_outliers(products.drop("title"))


PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
    SELECT row_id, sku, {sql.PRODUCT_TYPE} AS product_type, price FROM {sql.DEDUPLICATED_FEED}
    WHERE {sql.VALID_PRICE}),
medians AS (
    SELECT product_type, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY ALL)
SELECT row_id, sku, product_type, price, median_price,
       if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_type)
WHERE price > 10 * median_price OR price * 10 < median_price
"""


def channel_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs whose latest price differs across the feed, CSV uploads and JSON records."""
    files = read_table(spark, data_dir, "csv_files")
    csv_rows = coerce_price(csv.extract_product_rows(csv.parse_file_contents(files)))
    uploads = lookup_join(
        csv_rows, files.select("file_id", "landed_at"), ["file_id"], ["record_no"]
    )
    payloads = read_table(spark, data_dir, "product_json")
    json_records = check_json(payloads, PRODUCT.only(["sku", "price"]))

    def select_offers(df: DataFrame, *order_cols: str) -> DataFrame:
        """Select SKU, price and arrival order, evaluated once so later filters do not reparse."""
        offer = struct("sku", "price", struct(*order_cols).alias("arrival"))
        return df.select(evaluate_once(offer).alias("offer")).select("offer.*")

    return prices.find_channel_conflicts(
        {
            "feed": select_offers(
                read_table(spark, data_dir, "product_feed"), "received_at", "row_id"
            ),
            "csv": select_offers(uploads, "landed_at", *csv.RECORD_ORDER),
            "json": select_offers(json_records, "received_at", "record_id"),
        }
    )


CHANNEL_PRICE_CONFLICTS_SQL = f"""
WITH offers AS (
    SELECT 'feed' AS channel, sku, price, [epoch_us(received_at), row_id] AS arrival
    FROM product_feed
    UNION ALL
    SELECT 'csv', sku, {sql.as_decimal("price")}, [epoch_us(landed_at), file_id, record_no]
    FROM ({SCAN_CSV_FILES_SQL}) JOIN csv_files USING (file_id)
    UNION ALL
    SELECT 'json', doc ->> 'sku', try_cast(doc ->> 'price' AS DOUBLE),
           [epoch_us(received_at), record_id]
    FROM (SELECT *, {sql.strict_json("payload")} AS doc FROM product_json)
    WHERE json_type(doc, 'sku') = 'VARCHAR'
      AND json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
last_offers AS (
    FROM offers WHERE sku <> '' AND {sql.VALID_PRICE}
    QUALIFY row_number() OVER (PARTITION BY channel, sku ORDER BY arrival DESC) = 1)
SELECT sku, max(price) FILTER (channel = 'feed') AS feed_price,
       max(price) FILTER (channel = 'csv') AS csv_price,
       max(price) FILTER (channel = 'json') AS json_price, max(price) - min(price) AS spread
FROM last_offers
GROUP BY sku
HAVING spread > 0.005
"""
