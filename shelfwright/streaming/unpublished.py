"""Find billed description calls whose product was not created within a deadline.

A stream-stream outer join would need a watermark, so it would drop late rows and never emit the
final calls, and it would pair every call for a hot sku with every attempt. Instead, an unmatched
call is reported immediately and retracted if a match arrives later.

Time is bucketed into slots as long as the deadline. A call is matched if and only if the last
creation in its own slot is not before it, or the first creation in the next slot is within the
deadline. The only state needed for the attempts is therefore two timestamps per run, sku and slot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from shelfwright.functions.times import add_duration, time_bucket_start
from shelfwright.operators.skew import salted_join
from shelfwright.services.http import CREATED, OK
from shelfwright.streaming.job import StreamJob
from shelfwright.streaming.tables import AppendTable, UpsertTable

CALL_COLUMNS = ("call_id", "run_id", "sku", "provider", "called_at")
SLOT_KEY = ("run_id", "sku", "slot")

MATCH_RESULT_SCHEMA = (
    "call_id bigint, run_id bigint, sku string, provider string, called_at timestamp, "
    "matched boolean"
)
CREATION_SCHEMA = "run_id bigint, sku string, slot timestamp, last_here timestamp, first_next timestamp"


def unpublished_replies(
    calls: DataFrame,
    publish_log: DataFrame,
    output: str,
    checkpoint: str,
    deadline: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Maintain a table of successful calls whose run did not create the sku within ``deadline``."""
    successful_calls = calls.where(col("http_status") == OK)
    creations = publish_log.where(col("http_status") == CREATED)
    events = successful_calls.select(*CALL_COLUMNS).unionByName(
        creations.select("run_id", "sku", "attempted_at"), allowMissingColumns=True
    )
    matcher = _Matcher(calls.sparkSession, output, deadline)
    writer = events.writeStream.foreachBatch(matcher.take)
    return StreamJob(calls.sparkSession, writer, checkpoint, matcher.unmatched)


class _Matcher:
    """Maintains the job's two state tables: product creations and reported calls."""

    def __init__(self, spark: SparkSession, output: str, deadline: timedelta) -> None:
        self.deadline = deadline
        self.creations = AppendTable(
            spark, f"{output}/creations", StructType.fromDDL(CREATION_SCHEMA)
        )
        self.verdicts = UpsertTable(
            spark,
            f"{output}/calls",
            StructType.fromDDL(MATCH_RESULT_SCHEMA),
            ["call_id"],
            "NOT matched",
        )

    def unmatched(self) -> DataFrame:
        return self.verdicts.read().where(~col("matched")).drop("matched")

    def take(self, events: DataFrame, batch_id: int) -> None:
        """Match new calls against all creations, and reported calls against new creations."""
        matched = col("matched")
        self.creations.write(
            self._by_slot(events.dropna(subset="attempted_at")), batch_id
        )
        new_calls = events.dropna(subset="call_id").select(*CALL_COLUMNS)
        slot_filter = self._in_reach(
            "slot", new_calls.select(time_bucket_start("called_at", self.deadline))
        )
        creations = self.creations.batches(0, batch_id).where(slot_filter)
        changes = self._judge(new_calls, creations).where(~matched).distinct()
        if batch_id:
            new_creations = self.creations.batches(batch_id, batch_id)
            call_filter = self._in_reach("called_at", new_creations.select("slot"))
            reported_calls = self.verdicts.as_of(batch_id - 1, call_filter).where(
                ~matched
            )
            changes = changes.unionByName(
                self._judge(reported_calls, new_creations).where(matched)
            )
        self.verdicts.upsert(changes, batch_id)

    def _by_slot(self, creations: DataFrame) -> DataFrame:
        """Aggregate creations into their slot's ``last_here`` and the prior's ``first_next``."""
        attempted_at = col("attempted_at")
        own_slot = time_bucket_start("attempted_at", self.deadline)
        slots = explode(array(own_slot, add_duration(own_slot, -self.deadline)))
        is_own_slot = col("slot") == own_slot
        timestamps = {
            "last_here": when(is_own_slot, attempted_at),
            "first_next": when(~is_own_slot, attempted_at),
        }
        return _aggregate_by_slot(
            creations.withColumn("slot", slots).withColumns(timestamps)
        )

    def _in_reach(self, time_column: str, slots: DataFrame) -> Column:
        """Build a time range filter spanning all ``slots``, for Parquet predicate pushdown."""
        starts = slots.toDF("slot").select(unix_micros("slot").alias("start"))
        bounds = starts.agg(F.min("start"), F.max("start")).first()
        first, last = (timestamp_micros(lit(start)) for start in bounds)
        return (col(time_column) >= first) & (
            col(time_column) < add_duration(last, self.deadline)
        )

    def _judge(self, calls: DataFrame, creations: DataFrame) -> DataFrame:
        """Flag each call as ``matched`` if a creation follows it within the deadline."""
        bucketed_calls = calls.withColumn(
            "slot", time_bucket_start("called_at", self.deadline)
        )
        in_own_slot = col("last_here") >= col("called_at")
        in_next_slot = col("first_next") <= add_duration("called_at", self.deadline)
        return salted_join(
            bucketed_calls, _aggregate_by_slot(creations), SLOT_KEY, ["call_id"]
        ).select(
            *CALL_COLUMNS,
            (in_own_slot | in_next_slot).eqNullSafe(True).alias("matched"),
        )


def _aggregate_by_slot(df: DataFrame) -> DataFrame:
    return df.groupBy(*SLOT_KEY).agg(
        F.max("last_here").alias("last_here"), F.min("first_next").alias("first_next")
    )
