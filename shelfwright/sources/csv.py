"""Read supplier CSV files with headers, plain or compressed, whose columns vary between files.

Files are parsed into *records*: rows with ``file_id``, ``record_no`` (0 for the header, then from
1), the file's ``header``, its lowercase column ``names``, and the record's ``fields`` as strings.

A quote at the start of a field opens a quoted field only if it is closed later in the file;
otherwise it is a literal character. File size affects read parallelism, never the parsed records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_and,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    map_filter,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from shelfwright.functions.columns import string_array_literal
from shelfwright.functions.csv_text import (
    parse_header,
    lower_all,
    split_fields,
    split_records,
)
from shelfwright.functions.numbers import DECIMAL_PATTERN, matches_pattern
from shelfwright.functions.rules import TYPE_MISMATCHES_COLUMN, try_cast_text
from shelfwright.operators.skew import lookup_join, spread, repartition_small_scan
from shelfwright.record import CORE, PRODUCT, FieldType
from shelfwright.sources.csv_lines import records_from_lines

RECORD_ORDER = ("file_id", "record_no")

# Files larger than this are read line by line instead of as whole text.
WHOLE_FILE_BYTES = 64 * 1024 * 1024
# File extensions that Spark decompresses, and the assumed compression ratio.
COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
EXPANSION = 64
# Maximum on-disk size of a tiny file, and how many tiny-file partitions to coalesce per task.
TINY_FILE_BYTES, TINY_FILE_SHARES = 16 * 1024, 32
# Chunk size for distributing records across tasks when file contents are stored in a column.
RECORDS_PER_BUNDLE = 1000

READ_OPTIONS = {"recursiveFileLookup": True, "ignoreCorruptFiles": False}

# Candidate types for schema inference, narrowest first, with the pattern their values must match.
INFERRED_TYPES = {
    "int": "[+-]?[0-9]++",
    "bigint": "[+-]?[0-9]++",
    "double": f"{DECIMAL_PATTERN}|NaN|[+-]?Inf(?:inity)?",
    "boolean": "(?i:true|false)",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}.*",
}


def read_uniform_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV files that share the same header, inferring column types if no schema is given.

    Values that cannot be cast to their declared type become null.
    """
    records = read_files(spark, path)
    data_rows = records.where(col("record_no") > 0)
    columns = StructType.fromDDL(schema) if schema else _infer_schema(records)
    return data_rows.select(
        [
            get("fields", i).try_cast(c.dataType).alias(c.name)
            for i, c in enumerate(columns)
        ]
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a CSV file or all files under a directory. ``file_id`` is the file path."""
    scan = spark.read.options(**READ_OPTIONS).text(path, wholetext=True)
    small_file_records = parse_whole_files(scan.where(~is_large_file()))
    # Planning the scan does not open any files or list the directory again.
    if scan.where(is_large_file()).rdd.getNumPartitions() == 0:
        return small_file_records
    return small_file_records.union(read_by_line(spark, path, is_large_file()))


def is_large_file() -> Column:
    """Return a scan predicate for files too large for one task, evaluated on metadata only."""
    factor = when(col("_metadata.file_name").rlike(COMPRESSED), EXPANSION).otherwise(1)
    return col("_metadata.file_size") * factor > WHOLE_FILE_BYTES


def parse_whole_files(scan: DataFrame) -> DataFrame:
    """Parse records from a batch or streaming whole-text scan (one row per file)."""
    records = posexplode(split_records(col("content"))).alias("record_no", "record")
    files = _with_header(repartition_small_scan(_coalesce_small_files(scan)), "content")
    return _parse_records(files.select("file_id", "header", "names", records))


def read_by_line(spark: SparkSession, path: str, which: Column) -> DataFrame:
    """Read records from files whose ``_metadata`` matches ``which``, using many tasks per file."""
    lines = spark.read.options(**READ_OPTIONS).text(path, lineSep="\n").where(which)
    line_pos = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    raw_records = records_from_lines(_with_file_id(lines, line_pos.alias("place")))
    headers = _with_header(raw_records.where(col("record_no") == 0), "record")
    headers = headers.select("file_id", "header", "names")
    return _parse_records(lookup_join(raw_records, headers, ["file_id"], ["record_no"]))


def parse_file_contents(files: DataFrame) -> DataFrame:
    """Parse records from a table holding each file's ``file_id`` and full ``content``."""
    all_records = col("records")
    split_df = _with_header(files, "content").withColumn(
        "records", split_records(col("content"))
    )
    offsets = sequence(lit(0), size(all_records), lit(RECORDS_PER_BUNDLE))
    bundles = transform(
        offsets, lambda i: F.slice(all_records, i + 1, RECORDS_PER_BUNDLE)
    )
    file_cols = ("file_id", "header", "names")
    bundled = split_df.select(
        *file_cols, posexplode(bundles).alias("bundle", "records")
    )
    shuffled = spread(bundled, "file_id", "bundle")
    exploded = shuffled.select(
        *file_cols, "bundle", posexplode("records").alias("place", "record")
    )
    record_no = col("bundle").cast("bigint") * RECORDS_PER_BUNDLE + col("place")
    return _parse_records(exploded.withColumn("record_no", record_no))


def extract_product_rows(records: DataFrame) -> DataFrame:
    """Return one row per non-header record, with the core fields as strings.

    Empty and missing fields are null. ``malformed`` flags records whose field count differs from
    the header's; they are kept because their leading fields are usually correct.
    """
    return _select_named_fields(records, CORE.names)


def extract_typed_products(records: DataFrame) -> DataFrame:
    """Like ``extract_product_rows``, but return all declared fields in a fixed schema.

    Fields are cast to their declared types, except price, which is parsed during cleaning. Values
    that fail the cast are kept in the ``misfits`` map, and undeclared columns in the
    ``other_fields`` map.
    """
    undeclared = array_except("names", string_array_literal(PRODUCT.names))
    extras = map_from_arrays(undeclared, transform(undeclared, _get_field)).alias(
        "other_fields"
    )
    non_text_fields = (field for field in PRODUCT if field.kind is not FieldType.TEXT)
    typed = {
        field.name: try_cast_text(field, col(field.name)) for field in non_text_fields
    }
    failed_casts = (when(value.isNull(), col(name)) for name, value in typed.items())
    mismatches = map_from_arrays(string_array_literal(typed), array(*failed_casts))
    del typed["price"]
    return _select_named_fields(records, PRODUCT.names, extras).withColumns(
        {
            **typed,
            TYPE_MISMATCHES_COLUMN: map_filter(
                mismatches, lambda _, text: text.isNotNull()
            ),
        }
    )


def _select_named_fields(
    records: DataFrame, names: Sequence[str], *extras: Column
) -> DataFrame:
    return records.where(col("record_no") > 0).select(
        *RECORD_ORDER,
        *(_get_field(lit(name)).alias(name) for name in names),
        *extras,
        (size("fields") != size("names")).alias("malformed"),
    )


def _get_field(name: Column) -> Column:
    """Look up a record's field by its lowercase ``name``, returning null if it is missing."""
    return get("fields", (array_position("names", name) - 1).cast("int"))


def _infer_schema(records: DataFrame) -> StructType:
    """Infer the narrowest type for each column, taking names from the first file's header."""
    value = col("value")
    cells = records.select("*", posexplode("header").alias("place", "name"))
    cells = cells.withColumn(
        "value", when(col("record_no") > 0, get("fields", "place"))
    )

    def match_type(dtype: str, pattern: str) -> Column:
        is_castable = (
            matches_pattern(value, pattern) & value.try_cast(dtype).isNotNull()
        )
        return when(bool_and(when(value.isNotNull(), is_castable)), dtype)

    inferred = coalesce(
        *(match_type(*item) for item in INFERRED_TYPES.items()), lit("string")
    )
    columns = sorted(
        cells.groupBy("place").agg(min_by("name", "file_id"), inferred).collect()
    )
    return StructType(
        [StructField(name, DataType.fromDDL(dtype)) for _, name, dtype in columns]
    )


def _coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Apply ``_with_file_id``, coalescing partitions if there are many tiny files.

    Spark counts every file as at least 4 MB, so each task gets few files and expression setup
    dominates its runtime. Other files are not coalesced, to avoid oversized partitions.
    """
    if scan.isStreaming:
        return _with_file_id(scan)
    is_tiny = col("_metadata.file_size") <= TINY_FILE_BYTES
    tiny_df = _with_file_id(scan.where(is_tiny))
    other_df = _with_file_id(scan.where(~is_tiny))
    num_partitions = tiny_df.rdd.getNumPartitions()
    min_partitions = 2 * scan.sparkSession.sparkContext.defaultParallelism
    if num_partitions <= min_partitions:
        return _with_file_id(scan)
    return other_df.union(
        tiny_df.coalesce(max(min_partitions, num_partitions // TINY_FILE_SHARES))
    )


def _with_file_id(scan: DataFrame, *extras: Column) -> DataFrame:
    """Select a text scan's value as ``content`` and its source path as ``file_id``."""
    content = make_valid_utf8("value").alias("content")
    return scan.select(col("_metadata.file_path").alias("file_id"), content, *extras)


def _with_header(df: DataFrame, text: str) -> DataFrame:
    with_header = df.withColumn("header", parse_header(col(text)))
    return with_header.withColumn("names", lower_all(col("header")))


def _parse_records(df: DataFrame) -> DataFrame:
    fields = split_fields(col("record")).alias("fields")
    return df.select(
        "file_id", col("record_no").cast("bigint"), "header", "names", fields
    )
