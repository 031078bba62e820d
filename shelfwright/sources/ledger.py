"""Append-only ledger tables that track completed work for idempotent processing."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, pmod, xxhash64

from shelfwright.sources.parquet import replace_table
from shelfwright.sources.storage import Folder
from shelfwright.workspace import new_scratch_path

# Each chunk reads whole Parquet pages from every file, so small pages reduce read amplification.
ROWS_PER_PAGE = 1000


def process_once(
    df: DataFrame, key: str, process: Callable[[DataFrame], list[DataFrame]], path: str
) -> DataFrame:
    """Process rows whose ``key`` is not yet in the ledger at ``path``, and return all results.

    ``key`` must be unique in ``df`` and preserved in the results. ``process`` returns lazy chunks,
    each committed before the next starts, so an interruption loses at most one and a restart does
    only the remaining work. The result is read from the ledger, so using it reprocesses nothing.
    """
    spark = df.sparkSession
    is_restart = Folder(spark, path).exists()
    pending = df
    if is_restart:
        processed_keys = spark.read.schema(df.select(key).schema).parquet(path)
        pending = df.join(processed_keys, key, "left_anti")
    for results in process(pending):
        results.write.mode("append").parquet(path)
    ledger = spark.read.schema(results.schema).parquet(path)
    if not is_restart:
        return ledger
    # The input may have changed since the first attempt, so use its current rows and values.
    ledger_results = ledger.drop(*(column for column in df.columns if column != key))
    return df.join(ledger_results, key).select(*ledger.columns)


def portions(
    df: DataFrame, key: str, get_num_chunks: Callable[[int], int]
) -> list[DataFrame]:
    """Materialize ``df`` and split it into ``get_num_chunks(row_count)`` chunks (at least one).

    Each chunk covers a range of the key's hash. Files are sorted by that hash, so reading one
    chunk skips the Parquet pages of the others.
    """
    key_hash = col("_turn")
    observation = Observation()
    ordered = df.withColumn("_turn", pmod(xxhash64(key), 2**32)).sortWithinPartitions(
        key_hash
    )
    observed = ordered.observe(observation, count("*").alias("rows"))
    scratch_path = new_scratch_path(df.sparkSession, "portions")
    staged = replace_table(observed, scratch_path, rows_per_page=ROWS_PER_PAGE)
    num_chunks = max(1, get_num_chunks(observation.get["rows"]))
    bounds = pairwise(2**32 * i // num_chunks for i in range(num_chunks + 1))
    return [
        staged.where((key_hash >= lo) & (key_hash < hi)).drop("_turn")
        for lo, hi in bounds
    ]
