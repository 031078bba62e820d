"""Parquet tables that are written one micro-batch at a time.

Each batch writes to its own directory and overwrites it on replay. Readers see only committed
directories. Combined with the checkpoint, this provides exactly-once semantics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from shelfwright.operators.dedup import keep_last
from shelfwright.sources.parquet import empty_table
from shelfwright.sources.storage import Folder

# Batches between compaction checks, which compare the size of the changes to the last snapshot.
WEIGH_EVERY = 20


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return self.batches(0, self.last_batch()).drop("batch_id")

    def last_batch(self, max_batch_id: float = math.inf) -> int:
        """Return the latest committed batch ID up to ``max_batch_id``, or -1 if there is none."""
        folder = Folder(self.spark, self.path)
        newest_first = (
            n for n in reversed(folder.numbered("batch_id=")) if n <= max_batch_id
        )
        return next(
            (n for n in newest_first if folder.is_committed(f"batch_id={n}")), -1
        )

    def batches(self, first: int, last: int) -> DataFrame:
        """Read batches ``first`` through ``last`` (inclusive), with a ``batch_id`` column."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        if last < max(first, 0):
            return empty_table(self.spark, schema)
        paths = (
            f"{self.path}/batch_id={batch_id}" for batch_id in range(first, last + 1)
        )
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch upserts rows by ``keys``.

    A batch writes only changed rows. Once the changes reach the size of the last snapshot, the
    table is compacted into a new one, keeping only rows that match ``worth_keeping``. Compaction
    cost thus scales with change volume, not table size. Reads skip batches before the snapshot.
    """

    keys: Sequence[str]
    worth_keeping: str = "true"

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes``, which must have unique keys, and compact the table if needed."""
        self.write(changes, batch_id)
        if (
            batch_id
            and batch_id % WEIGH_EVERY == 0
            and self._changes_outweigh_snapshot(batch_id)
        ):
            merged = self._merged(
                self._snapshots.last_batch(batch_id - 1), batch_id, lit(True)
            )
            self._snapshots.write(merged.where(self.worth_keeping), batch_id)

    def read(self) -> DataFrame:
        return self.as_of(self.last_batch(), lit(True))

    def as_of(self, batch_id: int, predicate: Column) -> DataFrame:
        """Read rows as of a batch. ``predicate`` must match either all of a key's rows or none."""
        return self._merged(self._snapshots.last_batch(batch_id), batch_id, predicate)

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshots", self.schema)

    def _changes_outweigh_snapshot(self, batch_id: int) -> bool:
        folder = Folder(self.spark, self.path)
        snapshot = self._snapshots.last_batch(batch_id - 1)
        # Use the first batch as the baseline until a snapshot exists.
        base = f"snapshots/batch_id={snapshot}" if snapshot > 0 else "batch_id=0"
        delta_batch_ids = range(max(snapshot, 0) + 1, batch_id + 1)
        return sum(
            folder.size(f"batch_id={n}") for n in delta_batch_ids
        ) >= folder.size(base)

    def _merged(self, snapshot: int, batch_id: int, predicate: Column) -> DataFrame:
        base = self._snapshots.batches(snapshot, snapshot)
        merged = base.union(self.batches(snapshot + 1, batch_id)).where(predicate)
        if batch_id > max(snapshot, 0):
            merged = keep_last(merged, self.keys, ["batch_id"])
        return merged.drop("batch_id")
