"""Join and repartitioning helpers that keep tasks balanced on skewed data."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfwright.functions.columns import all_of, estimate_row_bytes
from shelfwright.workspace import materialize_with_count

# A lookup table is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = 32 * 1024 * 1024

# In a shuffle join, a key with more rows than this is salted across multiple tasks.
ROWS_PER_SALT = 50_000
# Many-to-many joins pair up the rows of each key, so they use a much lower threshold.
PAIRED_ROWS_PER_SALT = 32
# If the hot keys would need more salts than this in total, the rows per salt increase instead.
# This bounds the broadcast list of hot keys while still splitting every key above the new limit.
TOTAL_SALTS = 500_000


class Lookup(NamedTuple):
    """A materialized table with one or a few rows per key, and whether it can be broadcast."""

    table: DataFrame
    is_small: bool


def materialize_lookup(table: DataFrame) -> Lookup:
    """Materialize a lookup table and measure its size in the same pass."""
    materialized, size_bytes = materialize_with_count(
        table, estimate_row_bytes(table.schema)
    )
    return Lookup(materialized, size_bytes <= BROADCAST_BYTES)


def prune_lookup(lookup: Lookup, rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Filter a large lookup to the keys in ``rows``, if they can be broadcast to avoid a shuffle."""
    if lookup.is_small:
        return lookup
    distinct_keys, can_broadcast = materialize_lookup(rows.select(*keys).distinct())
    if not can_broadcast:
        return lookup
    return materialize_lookup(
        lookup.table.join(broadcast(distinct_keys), list(keys), "left_semi")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Enrich ``rows`` with the columns of ``lookup`` using a ``left`` or ``inner`` join.

    A plain DataFrame is first evaluated eagerly by ``materialize_lookup``. A small lookup is
    broadcast to avoid shuffling ``rows``; a larger one uses ``salted_join``, which documents the
    remaining arguments.
    """
    table, is_small = (
        lookup if isinstance(lookup, Lookup) else materialize_lookup(lookup)
    )
    if is_small:
        return join_on(rows, broadcast(table), keys, how, nulls_match)
    return salted_join(
        rows, table, keys, spread_by, how, nulls_match=nulls_match, census=census
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup of any size with one or a few rows per key, salting hot keys.

    Hot keys are detected by first counting the keys of ``rows``. Their rows are salted by a hash of
    ``spread_by``, and only their lookup rows are replicated for each salt. If ``rows`` is expensive
    to compute, pass a cheaper DataFrame with the same hot keys as ``census``; this affects only
    performance.
    """
    hot_keys = _find_hot_keys(rows if census is None else census, keys, ROWS_PER_SALT)
    salted, replicated = _salt_join_inputs(rows, lookup, keys, spread_by, hot_keys)
    # Force a sort-merge join so that Spark does not broadcast a side based on a size estimate.
    return join_on(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a salted inner join on keys that may have many rows on both sides (high fan-out).

    Spark sizes tasks by their input, so by default it would leave such keys unsplit and coalesce
    their partitions.
    """
    hot_keys = _find_hot_keys(left, keys, PAIRED_ROWS_PER_SALT)
    salted_keys = [*keys, "_salt"]
    salted, replicated = (
        side.repartition(get_partition_count(left.sparkSession), *salted_keys)
        for side in _salt_join_inputs(left, right, keys, spread_by, hot_keys)
    )
    return salted.join(replicated.hint("merge"), salted_keys).drop("_salt")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Run a left, inner or anti join on same-named keys, keeping one copy of each key column."""
    equal = equal_null if nulls_match else operator.eq
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(equal(col(key), col(alias)) for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan evenly across the cores before expensive per-row work.

    All of its rows may be in one or two Parquet row groups. A large input already has more
    partitions than cores and is never shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() > num_cores:
        return scan
    return scan.repartition(num_cores)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that is compute-heavy relative to its input size.

    Otherwise Spark coalesces partitions by size before that step, often into a single partition.
    """
    # Hash the keys, or Spark would optimize the shuffle away after an aggregation on the same keys.
    return rows.repartition(get_partition_count(rows.sparkSession), F.hash(*keys))


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one salt."""
    counts = rows.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    hot_keys, total_rows = materialize_with_count(
        counts.where(col("count") > rows_per_salt), col("count")
    )
    num_salts = ceil(col("count") / max(rows_per_salt, total_rows / TOTAL_SALTS))
    # The literal predicate lets Spark eliminate joins with this table when there are no hot keys.
    return hot_keys.where((num_salts > 1) & lit(total_rows > 0)).select(
        "_key_hash", num_salts.alias("_salts")
    )


def _salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    hot_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Assign one ``_salt`` to each left row and replicate each right row across its key's salts."""

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key_hash", xxhash64(*keys))
        with_salt_counts = hashed.join(broadcast(hot_keys), "_key_hash", "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*spread_by), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    return with_salt(left, row_salt), with_salt(right, explode(all_salts))
