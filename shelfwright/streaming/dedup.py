"""Deduplication for streams with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.operators.tasks import ArrowBatches, map_batches


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, as a map-side step before ``dropDuplicates``.

    Streaming ``dropDuplicates`` has no partial aggregation: it shuffles every row for a key to one
    task. This step reduces a hot key to one row per batch. Only duplicates are dropped, so the
    set of keys is unchanged.
    """
    key_cols = list(keys)

    def deduplicate(batches: ArrowBatches) -> ArrowBatches:
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "_at", [np.arange(len(batch))]
            )
            min_indices = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(min_indices["_at_min"].combine_chunks())

    return map_batches(stream, deduplicate, stream.schema)
