"""Queries over the uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs.cleaning import clean_uploads
from shelfwright.operators import cleaning, uploads
from shelfwright.plans import sql
from shelfwright.record import CORE
from shelfwright.sources import csv
from shelfwright.sources.tables import read_table
from shelfwright.workspace import new_scratch_path

_FIELD = r'(?:"(?:[^"]|"")*")?[^,\n]*'

_RECORDS = rf"""
WITH cut AS (
    SELECT file_id,
           [regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(regexp_replace(content, '^\x{{feff}}', '') || chr(10),
                                           '{_FIELD}(?:,{_FIELD})*\n')
            IF NOT regexp_full_match(line, '\r?\n')] AS lines
    FROM csv_files),
split AS (
    SELECT file_id, record_no,
           [if(regexp_full_match(f, '(?s)".*" *'), replace(rtrim(f, ' ')[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS record_no FROM cut)),
headers AS (
    SELECT file_id, fields AS header, [lower(f) FOR f IN fields] AS names
    FROM split WHERE record_no = 0),
records AS (SELECT * FROM split JOIN headers USING (file_id) WHERE record_no > 0),
cells AS (
    SELECT file_id, record_no, column_no, names[column_no] AS field,
           nullif(fields[column_no], '') AS raw_value
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS column_no FROM records))
"""

CSV_CELLS_SQL = f"{_RECORDS} FROM cells"


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploads into one DataFrame of the core fields, regardless of each file's schema."""
    return csv.extract_product_rows(_read_csv_records(spark, data_dir))


_CORE_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in CORE.names
)

SCAN_CSV_FILES_SQL = f"""{_RECORDS}
SELECT file_id, record_no, {_CORE_FIELDS}, len(fields) <> len(names) AS malformed FROM records
"""


def catalog_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on all uploads: write the product table, verify it and mirror it."""
    root = new_scratch_path(spark, "etl")
    table = clean_uploads(
        _read_csv_records(spark, data_dir), f"{root}/clean", mirror=f"{root}/mirror"
    )
    return table.rows.select(*csv.RECORD_ORDER, *CORE.names, "features")


CATALOG_ETL_SQL = f"""
SELECT file_id, record_no, {sql.CLEAN_VALUES}
FROM (SELECT * REPLACE ({sql.as_decimal("price")} AS price) FROM ({SCAN_CSV_FILES_SQL})
      QUALIFY row_number() OVER (PARTITION BY title, sku ORDER BY file_id, record_no) = 1)
"""


def coerce_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each uploaded price to a number, defaulting to 0.0 if missing or unparseable."""
    products_df = csv.extract_product_rows(_read_csv_records(spark, data_dir))
    return cleaning.coerce_price(products_df).select(*csv.RECORD_ORDER, "price")


COERCE_PRICE_SQL = f"""
SELECT file_id, record_no, coalesce({sql.as_decimal("price")}, 0) AS price
FROM ({SCAN_CSV_FILES_SQL})
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to surface non-numeric prices and numeric-looking SKUs."""
    return uploads.infer_column_types(_read_csv_records(spark, data_dir))


INFER_CSV_SCHEMA_SQL = f"""{_RECORDS}
SELECT file_id, column_no::INT AS column_no, column_name, count(raw_value) AS value_count,
       CASE WHEN bool_and(regexp_full_match(raw_value, ' *[+-]?[0-9]+ *')
                          AND try_cast(raw_value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(raw_value, ' *({sql.DECIMAL_PATTERN}|NaN) *')) THEN 'double'
            WHEN bool_and(lower(trim(raw_value, ' ')) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_id, unnest(header) AS column_name, unnest(range(1, len(header) + 1)) AS column_no
      FROM headers)
LEFT JOIN (SELECT * FROM cells WHERE raw_value IS NOT NULL) USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
"""


def csv_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that do not match their declared type, such as prices that would default to 0."""
    return uploads.find_type_violations(_read_csv_records(spark, data_dir))


CSV_TYPE_VIOLATIONS_SQL = f"""{_RECORDS}
SELECT file_id, record_no, field, raw_value
FROM (SELECT *, regexp_full_match(raw_value, ' *{sql.DECIMAL_PATTERN} *') AS is_number FROM cells)
WHERE field IN ('price', 'weight') AND NOT is_number
   OR field = 'inventory_quantity' AND NOT (is_number AND try_cast(raw_value AS DOUBLE) % 1 = 0)
   OR field IN ('requires_shipping', 'taxable')
      AND lower(trim(raw_value, ' ')) NOT IN ('true', 'false')
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the uploaded header layouts, with the missing and undeclared columns of each."""
    return uploads.summarize_header_layouts(read_table(spark, data_dir, "csv_files"))


CSV_HEADER_DRIFT_SQL = f"""{_RECORDS},
layouts AS (
    SELECT coalesce(names, []) AS names, count(*) AS file_count, min(landed_at) AS first_landed,
           max(landed_at) AS last_landed,
           ['title', 'sku', 'vendor', 'product_type', 'tags', 'price', 'description'] AS core,
           ['features', 'inventory_quantity', 'weight', 'requires_shipping', 'taxable', 'barcode',
            'images'] AS further
    FROM csv_files LEFT JOIN headers USING (file_id) GROUP BY 1)
SELECT coalesce(array_to_string(names, ','), '') AS layout, file_count, first_landed, last_landed,
       coalesce(array_to_string([n FOR n IN core IF NOT list_contains(names, n)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(core || further, n)], ','),
                '') AS undeclared_columns,
       list_has_all(names, ['title', 'sku']) AS has_required
FROM layouts
"""


def resent_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that look like new input but duplicate an earlier file's content."""
    return uploads.find_duplicate_files(read_table(spark, data_dir, "csv_files"))


RESENT_CSV_FILES_SQL = """
SELECT file_id, first(file_id) OVER same AS original_file_id,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER same)) // 1000000 AS delay_seconds,
       path = first(path) OVER same AS same_path
FROM csv_files
WHERE content <> ''
WINDOW same AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
"""


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.parse_file_contents(read_table(spark, data_dir, "csv_files"))
