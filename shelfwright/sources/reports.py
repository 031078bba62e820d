"""Read and write run summaries as JSON documents, one per date."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfwright.sources.parquet import empty_table
from shelfwright.sources.storage import Folder

REPORT_SCHEMA = (
    "report_key string, run_id bigint, execution_date string, pipeline string, status string, "
    "components struct<etl:string,processing:string,upload:string>, timestamp string"
)


def write_reports(reports: DataFrame, root: str) -> None:
    """Write each report to its ``report_key`` under ``root``, leaving other dates unchanged."""
    folder = Folder(reports.sparkSession, root)
    with folder.staging() as staging:
        staged = Folder(reports.sparkSession, f"{folder.path}/{staging}")
        keyed = reports.withColumn("key", col("report_key"))
        keyed.write.mode("append").partitionBy("key").json(
            staged.path, ignoreNullFields=False
        )
        for partition in staged.subfolders():
            key = unquote(partition.removeprefix("key="))
            folder.publish_part_file(f"{staging}/{partition}", key)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read all reports under ``root``."""
    folder = Folder(spark, f"{root}/reports")
    if not folder.exists():
        return empty_table(spark, StructType.fromDDL(REPORT_SCHEMA))
    return spark.read.json(folder.path, REPORT_SCHEMA, pathGlobFilter="summary_*.json")
