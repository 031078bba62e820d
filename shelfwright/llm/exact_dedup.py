"""Exact deduplication, with heavy hitters handled separately to avoid skew.

A Misra-Gries summary finds candidate heavy-hitter digests, and a second pass computes their exact
counts and the rows to keep. This small table is broadcast, so the remaining duplicates of a heavy
hitter are resolved without a shuffle. All other rows are shuffled by digest and contain no hot
keys.

Texts are duplicates if they are identical ignoring ASCII whitespace. Each group keeps its longest
text, in code points, with ties broken by the smallest ``doc_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    lower,
    replace,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from shelfwright.llm.corpus import text_digest, row_as_struct, text_or_empty
from shelfwright.llm.words import WHITESPACE
from shelfwright.operators.tasks import ArrowBatches, map_batches
from shelfwright.workspace import materialize_with_count

# A digest is a heavy hitter if it accounts for more than 1 / HEAVY_HITTER_DIVISOR of the rows.
HEAVY_HITTER_DIVISOR = 10_000


def mark_exact_duplicates(
    docs: DataFrame, divisor: int = HEAVY_HITTER_DIVISOR
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null text is treated as empty, and long texts are hashed in full. A null ``doc_id`` sorts last
    when breaking ties. Exactly one row per group is ``kept``, even if the top-ranked row is
    repeated. Empty input produces no rows. Other columns are ignored.
    """
    keys, row_count = materialize_with_count(docs.select(*_dedup_keys()))
    joined = keys.join(
        broadcast(find_heavy_hitters(keys, row_count, divisor)), "digest", "left"
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known_duplicates = joined.where(_is_known_duplicate()).withColumn(
        "kept", lit(False)
    )
    shuffled = joined.where(~_is_known_duplicate()).withColumns(
        {
            "winner": first("precedence").over(group_window),
            "copies": coalesce("copies", count("*").over(group_window)),
            "kept": row_number().over(_dedup_window()) == 1,
        }
    )
    return known_duplicates.unionByName(shuffled).select(
        col("precedence.doc_id").alias("doc_id"),
        col("winner.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, divisor: int = HEAVY_HITTER_DIVISOR
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with all columns regardless of name."""
    heavy_hitters = find_heavy_hitters(
        *materialize_with_count(docs.select(*_dedup_keys())), divisor
    )
    joined = docs.select(row_as_struct(docs), *_dedup_keys()).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    ranked = joined.where(~_is_known_duplicate()).withColumn(
        "place", row_number().over(_dedup_window())
    )
    return ranked.where(col("place") == 1).select("row.*")


def find_heavy_hitters(keys: DataFrame, row_count: int, divisor: int) -> DataFrame:
    """Return the ``winner`` and exact ``copies`` count for each repeated heavy-hitter digest.

    A heavy hitter has more than ``row_count / divisor`` rows. With ``2 * divisor`` counters per
    task, the summed estimates undercount by less than half that threshold. At most ``2 * divisor``
    digests are therefore candidates, and fewer than ``divisor`` are returned.
    """
    threshold = row_count / divisor
    summaries = map_batches(
        keys.select("digest"),
        lambda batches: iter(misra_gries(batches, 2 * divisor).to_batches()),
        StructType.fromDDL("digest binary, count long"),
    )
    estimates = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = estimates.where(col("count") > threshold / 2).select("digest")
    return (
        keys.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("precedence").alias("winner"), count("*").alias("copies"))
        .where(col("copies") > max(threshold, 1))
    )


def misra_gries(batches: ArrowBatches, num_counters: int) -> pa.Table:
    """Build a Misra-Gries frequency summary of at most ``num_counters`` digests.

    Counts are underestimated by at most rows / (num_counters + 1). Each batch is merged in a single
    step, as in Agarwal et al., "Mergeable summaries" (2012).
    """
    summary = pa.schema({"digest": pa.binary(), "count": pa.int64()}).empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], summary.schema
        )
        merged = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        totals = merged.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > num_counters:
            counts = counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
        summary = pa.table([totals["digest"], counts], summary.schema).filter(
            counts > 0
        )
    return summary


def _dedup_keys() -> list[Column]:
    """Return the ``digest`` grouping key and the ``precedence`` sort key (lowest is kept)."""
    normalized = text_or_empty()
    for char in WHITESPACE:
        normalized = replace(normalized, lit(char))
    doc_id = col("doc_id").cast("long")
    precedence = struct(
        (-length(text_or_empty())).alias("shortness"),
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
    )
    return [text_digest(normalized).alias("digest"), precedence.alias("precedence")]


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy("precedence")


def _is_known_duplicate() -> Column:
    return col("winner").isNotNull() & (col("precedence") > col("winner"))
