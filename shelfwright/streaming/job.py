"""Shared startup logic and table sinks for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwright.sources.parquet import read_or_empty
from shelfwright.streaming.tables import UpsertTable

# Use the RocksDB state store: with one row per product, the state is too large for the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. ``read`` returns its current output table."""

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given processing-time trigger interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all input available since the last checkpoint, stop, and return the output."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )
        with _apply_default_settings(self.spark, _state_settings(self.spark)):
            return writer.start()


def build_append_job(
    stream: DataFrame, output: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends each row of the stream to a Parquet table exactly once."""
    spark = stream.sparkSession
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        spark, writer, checkpoint, lambda: read_or_empty(spark, output, stream.schema)
    )


def build_upsert_job(
    aggregate: DataFrame, keys: Sequence[str], output: str, checkpoint: str
) -> StreamJob:
    """Build a job that upserts the results of a streaming aggregation into a table by key."""
    table = UpsertTable(aggregate.sparkSession, output, aggregate.schema, keys)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(aggregate.sparkSession, writer, checkpoint, table.read)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings.

    Each shuffle partition has its own store, so local mode uses only one partition per core.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
        }
    return STATE_SETTINGS


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
