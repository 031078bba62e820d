"""Stream product rows from a directory of CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwright.sources import csv
from shelfwright.sources.parquet import empty_table
from shelfwright.sources.tables import create_stream_reader

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_uploaded_products(
    spark: SparkSession, upload_dir: str, staging: str
) -> DataFrame:
    """Stream typed products from the CSV files under ``upload_dir``, parsed as in the batch job.

    The stream can only read whole files. Files that are too large for that, and that no earlier
    call has processed, are therefore converted eagerly to Parquet under ``staging`` and streamed
    from there. An interrupted conversion can stage rows twice, so deduplicate downstream.
    """
    reader = create_stream_reader(spark, "value string").options(**csv.READ_OPTIONS)
    texts = reader.text(upload_dir, wholetext=True)
    small_file_products = csv.extract_typed_products(
        csv.parse_whole_files(texts.where(~csv.is_large_file()))
    )
    staged_path = f"{staging}/rows"
    empty_table(spark, small_file_products.schema).write.mode("ignore").parquet(
        staged_path
    )

    def stage_large_files(large_files: DataFrame, batch_id: int) -> None:
        # Safe to collect: the byte limit on a micro-batch also bounds its number of large files.
        if paths := [row.file_path for row in large_files.collect()]:
            records = csv.read_by_line(
                spark, upload_dir, col("_metadata.file_path").isin(paths)
            )
            csv.extract_typed_products(records).write.mode("append").parquet(
                staged_path
            )

    files = create_stream_reader(spark, FILE_SCHEMA).load(
        upload_dir, "binaryFile", **csv.READ_OPTIONS
    )
    writer = files.where(csv.is_large_file()).select("_metadata.file_path").writeStream
    writer = writer.foreachBatch(stage_large_files).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{staging}/checkpoint").awaitTermination()
    return small_file_products.union(
        create_stream_reader(spark, small_file_products.schema).parquet(staged_path)
    )
