"""Spark helpers shared by the corpus operators: columns, text batching and corpus-wide counts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, struct, unhex
from pyspark.sql.types import StructType

from shelfwright.functions.columns import named
from shelfwright.llm.arrays import cells, chunk_by_size
from shelfwright.operators.tasks import (
    ArrowBatches,
    map_batches,
    register_pickle_by_value,
)

# Approximate size of the Arrow batches Spark sends to Python, unless the session overrides it.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
# Texts are processed in chunks of this size to bound the size of intermediate arrays.
CHUNK_BYTES = 1024 * 1024
# Count arrays are split into this many stripes so that tasks can aggregate them in parallel.
NUM_STRIPES = 256
# A frequency filter has one bit for each of its 2 ** FREQUENCY_FILTER_BITS hash buckets.
FREQUENCY_FILTER_BITS = 27

Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with everything it references, so its closure must be bounded in size.
    """
    register_pickle_by_value()
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_instance() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = cloudpickle.loads(cache["build"])()
            del cache["build"]
        return cache["tool"]

    return get_instance


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return struct(*map(named, df.columns)).alias("row")


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text, 256))


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of ``texts`` of about ``limit`` bytes each. A single text is never split."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def rebatch_by_bytes(batches: ArrowBatches, limit: int = CHUNK_BYTES) -> ArrowBatches:
    """Split each batch into chunks with about ``limit`` bytes of ``text``."""
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["text"], limit):
            yield batch[chunk_slice]


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set an Arrow batch byte limit suited to long texts, unless the session already has one.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_text_batches(
    df: DataFrame, function: Callable[[ArrowBatches], ArrowBatches], schema: StructType
) -> DataFrame:
    """Run ``map_batches`` with a batch byte limit suited to rows that hold full documents."""
    limit_arrow_batch_bytes(df.sparkSession)
    return map_batches(df, function, schema)


def map_portions(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``select_id_and_text(docs)`` to any number of rows using ``function``."""

    def apply(batches: ArrowBatches) -> ArrowBatches:
        return map(function, rebatch_by_bytes(batches, limit))

    return map_text_batches(select_id_and_text(docs), apply, StructType.fromDDL(schema))


def iter_sorted_groups(
    batches: ArrowBatches, keys: Sequence[str], limit: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same integer ``keys``.

    A group larger than ``limit`` bytes may be split across several batches.
    """
    buffer, current_key, buffered_bytes = [], None, 0
    for batch in rebatch_by_bytes(batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = 1 + np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1))
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if buffer and (key != current_key or buffered_bytes > limit):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:end])
            current_key = key
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def make_arrow_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` as an Arrow UDF. Columns that are not passed to it stay in the JVM."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    register_pickle_by_value()
    return arrow_udf(apply, result_type)


def make_text_udf(
    function: Callable[..., pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs in chunks. Its first argument must be non-null text."""

    def apply(texts: pa.Array, *other_arrays: pa.Array) -> pa.Array:
        slices = text_chunk_slices(texts, limit) or [slice(0)]
        results = [
            function(*(array[chunk] for array in (texts, *other_arrays)))
            for chunk in slices
        ]
        return pa.concat_arrays(results)

    limit_arrow_batch_bytes(SparkSession.active())
    return make_arrow_udf(apply, result_type)


def aggregate_corpus_counts(
    docs: DataFrame, size: int, update_counts: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Aggregate an array of ``size`` counts over the whole corpus.

    ``update_counts(counts, texts)`` adds one chunk of texts to a task-local array in place. These
    partial counts are summed by stripe in a shuffle, so only the totals are collected to the driver.
    """

    def count_partition(batches: ArrowBatches) -> ArrowBatches:
        partial_counts = np.zeros(size, np.int64)
        for chunk in rebatch_by_bytes(batches):
            update_counts(partial_counts, chunk["text"])
        yield _compress_stripes(
            dict(enumerate(np.array_split(partial_counts, NUM_STRIPES)))
        )

    def merge_counts(batches: ArrowBatches) -> ArrowBatches:
        totals = defaultdict(int)
        for batch in batches:
            for stripe_id, counts in _decompress_stripes(batch):
                totals[stripe_id] += counts
        yield _compress_stripes(totals)

    schema = StructType.fromDDL("stripe int, cells int, counts binary")
    partials = map_text_batches(
        docs.select(text_or_empty().alias("text")), count_partition, schema
    )
    merged = map_batches(partials.repartition("stripe"), merge_counts, schema)
    corpus_counts = np.zeros(size, np.int64)
    stripes = np.array_split(corpus_counts, NUM_STRIPES)
    for stripe_id, counts in _decompress_stripes(merged.toArrow()):
        stripes[stripe_id] += counts
    return corpus_counts


def build_frequency_filter(
    df: DataFrame,
    extract_hashes: Callable[[ArrowBatches], Iterator[np.ndarray]],
    min_count: int = 1,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a predicate that tasks can use to test if a hash may occur at least ``min_count`` times.

    Hashes from ``extract_hashes`` are counted per bucket. There are no false negatives, but
    collisions cause false positives, which become more frequent as the input grows. The filter is
    only an optimization: values that pass must still be counted or looked up exactly.
    """
    width = 2**FREQUENCY_FILTER_BITS // NUM_STRIPES

    def encode_buckets(batches: ArrowBatches) -> ArrowBatches:
        for hashes in extract_hashes(batches):
            buckets = np.sort(cells(hashes, FREQUENCY_FILTER_BITS).astype(np.int32))
            stripes = np.split(
                buckets,
                np.searchsorted(buckets, width * np.arange(1, NUM_STRIPES, dtype="i4")),
            )
            deltas = (
                np.diff(stripe % width, prepend=-1).astype(np.int64)
                for stripe in stripes
            )
            yield _compress_stripes(dict(enumerate(deltas)))

    def build_bitmaps(batches: ArrowBatches) -> ArrowBatches:
        stripes = (stripe for batch in batches for stripe in _decompress_stripes(batch))
        for stripe_id, group in groupby(stripes, lambda stripe: stripe[0]):
            counts = np.zeros(width, np.int64)
            for _, deltas in group:
                np.add.at(counts, deltas.cumsum() - 1, 1)
            yield _compress_stripes(
                {stripe_id: np.packbits(counts >= min_count).view(np.int64)}
            )

    schema = StructType.fromDDL("stripe int, cells int, counts binary")
    shuffled = (
        map_text_batches(df, encode_buckets, schema)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    bitmap = np.zeros((NUM_STRIPES, width // 8), np.uint8)
    for stripe_id, bits in _decompress_stripes(
        map_batches(shuffled, build_bitmaps, schema).toArrow()
    ):
        bitmap[stripe_id] = bits.view(np.uint8)
    get_bitmap = cache_per_worker(df.sparkSession, lambda: bitmap.ravel())

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        buckets = cells(hashes, FREQUENCY_FILTER_BITS)
        return get_bitmap()[buckets >> 3] << (buckets & 7).astype(np.uint8) >= 128

    return might_contain


def _compress_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Compress the nonzero stripes, first grouping bytes by significance because most are zero."""
    nonzero = {
        stripe_id: counts for stripe_id, counts in stripes.items() if counts.any()
    }
    byte_planes = (
        counts.view(np.uint8).reshape(-1, 8).T.copy() for counts in nonzero.values()
    )
    columns = {
        "stripe": pa.array(list(nonzero), pa.int32()),
        "cells": pa.array(map(len, nonzero.values()), pa.int32()),
        "counts": pa.array(
            (pa.compress(planes, "zstd", asbytes=True) for planes in byte_planes),
            "binary",
        ),
    }
    return pa.record_batch(columns)


def _decompress_stripes(
    stripes: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for stripe_id, size, blob in zip(
        *(column.to_pylist() for column in stripes.columns)
    ):
        byte_planes = np.frombuffer(
            pa.decompress(blob, 8 * size, "zstd"), np.uint8
        ).reshape(8, size)
        yield stripe_id, byte_planes.T.copy().view(np.int64).ravel()
