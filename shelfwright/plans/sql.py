"""Shared SQL fragments and expression builders."""

WHITESPACE_CLASS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

VENDOR = "coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor')"
PRODUCT_TYPE = "coalesce(nullif(trim(product_type, ' '), ''), 'General')"
BAD_PRICE = "(price IS NULL OR isnan(price) OR price <= 0)"
PRICE = f"if({BAD_PRICE}, 0::DOUBLE, price)"
VALID_PRICE = "(price > 0 AND isfinite(price))"
FEATURES = "coalesce(description, 'High-quality product with excellent features')"

CLEAN_VALUES = f"""
    trim(title, ' ') AS title, sku, {VENDOR} AS vendor, {PRODUCT_TYPE} AS product_type,
    trim(tags, ' ') AS tags, {PRICE} AS price, description, {FEATURES} AS features"""

DEDUPLICATED_FEED = """(
    SELECT * FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY title, sku ORDER BY row_id) = 1)"""

CLEAN = f"(SELECT row_id, {CLEAN_VALUES} FROM {DEDUPLICATED_FEED})"

ATTEMPTS = "(SELECT DISTINCT * FROM publish_log)"
CALLS = "(SELECT DISTINCT * FROM provider_calls)"

SANDBOX_STATUS = """
    CASE WHEN length(tags) > 500 THEN 'error'
         WHEN title = '' OR length(title) > 255 THEN 'rejected'
         ELSE 'created' END"""


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def escape_html(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def as_decimal(expr: str) -> str:
    is_number = f"regexp_full_match({expr}, ' *({DECIMAL_PATTERN}|[+-]?Infinity) *')"
    return f"CASE WHEN {is_number} THEN try_cast({expr} AS DOUBLE) END"


def strict_json(expr: str) -> str:
    """Null out invalid JSON, including the trailing commas, NaN and infinities DuckDB accepts."""
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr} END"


def tokens(usage_field: str) -> str:
    is_number = (
        f"json_type(reply, '$.usage.{usage_field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    token_count = f"try_cast(json_extract(reply, '$.usage.{usage_field}') AS DOUBLE)"
    return f"if({is_number} AND {token_count} % 1 = 0, {token_count}, 0)"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def iso_text(timestamp: str) -> str:
    return f"replace(strftime({utc(timestamp)}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def report_key(timestamp: str) -> str:
    return f"strftime({utc(timestamp)}, 'reports/summary_%Y%m%d.json')"


TEMPLATE = f"""
    'Meet the ' || {escape_html("coalesce(title, 'product')")}
    || ' from ' || {escape_html("coalesce(vendor, 'our trusted vendor')")} || '. Get yours now.'"""

REPLIES = f"""(
    SELECT *, CASE WHEN json_type(reply, '$.choices[0].message.content') = 'VARCHAR'
                   THEN json_extract_string(reply, '$.choices[0].message.content') END AS content
    FROM (SELECT *, CASE WHEN http_status = 200 THEN {strict_json("body")} END AS reply
          FROM {CALLS}))"""

LATEST_REPLIES = f"""(
    SELECT * FROM {REPLIES}
    QUALIFY row_number() OVER (
        PARTITION BY sku, provider ORDER BY called_at DESC, call_id DESC) = 1)"""


def described(products_table: str) -> str:
    """Build a subquery adding descriptions from logged responses, falling back to the template."""
    return f"""(
    WITH latest AS {LATEST_REPLIES}
    SELECT p.*,
           CASE WHEN one.content IS NOT NULL THEN 'primary'
                WHEN two.content IS NOT NULL THEN 'secondary'
                ELSE 'template' END AS description_source,
           coalesce({strip_whitespace("coalesce(one.content, two.content)")}, {TEMPLATE}) AS body_html
    FROM {products_table} p
    LEFT JOIN latest one ON one.sku = p.sku AND one.provider = 'primary'
    LEFT JOIN latest two ON two.sku = p.sku AND two.provider = 'secondary')"""
