"""Uniform shuffling into shards of exact sizes, using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008). The matrix gives the number of
rows each source partition sends to each target. Each partition picks those rows with a local
permutation, a single exchange moves them, and each target permutes the rows it receives.

A source partition is a fixed row range of one Parquet file, so it is stable across scan splits and
task retries. A target, or cell, is a contiguous range of one shard's slots, so no task has to hold
a whole shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, floor, row_number, xxhash64

from shelfwright.llm.arrays import lengths_to_offsets
from shelfwright.llm.corpus import make_arrow_udf, cache_per_worker, row_as_struct
from shelfwright.workspace import new_scratch_path

ROWS_PER_SOURCE = 2**20
ROWS_PER_CELL = 100_000
MIN_CELLS = 2048


class CommunicationMatrix:
    """A random count matrix with fixed row and column sums, distributed as in a uniform shuffle.

    The full matrix is never materialized. The sources are bisected recursively, and each draw
    depends only on the seed and the range being split, so every task can compute its own row.
    """

    def __init__(
        self, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
    ) -> None:
        self._source_bounds = lengths_to_offsets(source_sizes)
        self._target_sizes = target_sizes
        self._seed = seed

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows ``source`` sends to each target."""
        counts = self._target_sizes
        low = 0
        high = len(self._source_bounds) - 1
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._seed, low, high])
            size = self._source_bounds[middle] - self._source_bounds[low]
            lower_counts = draw_without_replacement(rng, counts, size)
            if source < middle:
                counts, high = lower_counts, middle
            else:
                counts, low = counts - lower_counts, middle
        return counts

    def deal(self, source: int) -> tuple[np.ndarray, np.ndarray]:
        """Assign each row of ``source`` a target and a random sort key within that target."""
        counts = self.row(source)
        rng = np.random.default_rng([self._seed, source, source + 1])
        targets = rng.permutation(np.repeat(np.arange(len(counts)), counts))
        return targets, rng.integers(2**63, size=len(targets))


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, without NumPy's limit of one billion items.

    Items are selected by Bernoulli sampling, and any shortfall or excess is then added or removed
    the same way. All items are treated alike, so every subset of ``size`` items is equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Write ``df`` to the shared scratch directory, then shuffle it with ``shuffle_files``."""
    path = new_scratch_path(df.sparkSession, "unshuffled")
    df.write.parquet(path)
    return shuffle_files(df.sparkSession, path, shards, seed)


def shuffle_files(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row of a Parquet table a ``shard`` and a contiguous, zero-based ``slot`` in it.

    Every permutation is equally likely, and the result is deterministic for the same files and
    seed. The first shards have at most one row more than the last.

    Column values are never inspected: rows with nulls, empty or long text, and duplicate rows each
    get their own slot. An empty table yields no rows. Existing ``shard`` and ``slot`` columns are
    overwritten, and all others pass through.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    scan = spark.read.parquet(path)
    metadata = scan.metadataColumn("_metadata")
    indexed = scan.select(
        row_as_struct(scan.drop("shard", "slot")),
        metadata["file_path"].alias("file"),
        floor(metadata["row_index"] / ROWS_PER_SOURCE).alias("stretch"),
        (metadata["row_index"] % ROWS_PER_SOURCE).alias("place"),
    ).withColumn("source", xxhash64("file", "stretch"))
    # Small enough to collect: about one row per file, like the file listing Spark already holds.
    sources = indexed.groupBy("file", "stretch", "source").count().toArrow()
    sources = sources.sort_by([("file", "ascending"), ("stretch", "ascending")])
    source_ids = sources["source"].to_pylist()
    sizes = sources["count"].to_numpy()
    get_assigner = cache_per_worker(
        spark, lambda: _CellAssigner(source_ids, sizes, shards, seed)
    )
    route_udf = make_arrow_udf(
        lambda source, offset: get_assigner().route(
            source.to_numpy(), offset.to_numpy()
        ),
        "shard int, first_slot long, turn long",
    )
    routed = indexed.select("row", route_udf("source", "place").alias("to")).select(
        "row", "to.*"
    )
    cell_window = Window.partitionBy("shard", "first_slot").orderBy("turn")
    slot = col("first_slot") + row_number().over(cell_window) - 1
    return routed.select("row", "shard", slot.alias("slot")).select(
        "row.*", "shard", "slot"
    )


class _CellAssigner:
    """Splits the shards into cells and assigns each source row to a cell."""

    def __init__(
        self, source_ids: list[int], sizes: np.ndarray, shards: int, seed: int
    ) -> None:
        total = sizes.sum()
        self._cells_per_shard = math.ceil(
            max(MIN_CELLS, total / ROWS_PER_CELL) / shards
        )
        cell_sizes = _split_evenly(_split_evenly(total, shards), self._cells_per_shard)
        self._first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()
        self._matrix = CommunicationMatrix(sizes, cell_sizes.ravel(), seed)
        self._numbers = {source_id: index for index, source_id in enumerate(source_ids)}
        self._last_dealt: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def route(self, sources: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        cell, sort_key = np.empty((2, len(offsets)), np.int64)
        for source in np.unique(sources).tolist():
            if source not in self._last_dealt:
                self._last_dealt = {source: self._matrix.deal(self._numbers[source])}
            mask = sources == source
            cell[mask], sort_key[mask] = (
                values[offsets[mask]] for values in self._last_dealt[source]
            )
        shard = (cell // self._cells_per_shard).astype(np.int32)
        columns = {
            "shard": shard,
            "first_slot": self._first_slots[cell],
            "turn": sort_key,
        }
        return pa.record_batch(columns).to_struct_array()


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total along a new axis into ``num_parts`` parts that differ by at most one."""
    return (totals[..., None] + np.arange(num_parts)[::-1]) // num_parts
