"""Running Python on Arrow batches inside tasks, for the work that expressions cannot do."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfwright
from shelfwright.services.errors import try_call

BATCH_SIZE = 100

ArrowBatches = Iterator[pa.RecordBatch]
# Takes the inputs of a batch of rows and gives one tuple of outputs for each.
Handler = Callable[[list[Any]], Sequence[tuple]]


def register_pickle_by_value() -> None:
    """Have this package's code travel with its tasks, so that executors need not have it."""
    cloudpickle.register_pickle_by_value(shelfwright)


def map_batches(
    rows: DataFrame,
    function: Callable[[ArrowBatches], ArrowBatches],
    schema: StructType,
) -> DataFrame:
    """``mapInArrow`` for functions of this package."""
    register_pickle_by_value()
    return rows.mapInArrow(function, schema)


def call_in_batches(
    rows: DataFrame,
    inputs: str,
    outputs: str,
    connect: Callable[[], Handler],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Hand the column ``inputs`` to a handler in batches, and replace it with the ``outputs``.

    ``connect`` makes the handler, once per task. It gets structs as dictionaries and arrays as
    NumPy arrays; the other columns pass by in Arrow. The result is lazy, so write it before using
    it twice if the handler has effects.
    """
    added = StructType.fromDDL(outputs)
    arrow_fields = list(to_arrow_schema(added))

    def call(batches: ArrowBatches) -> ArrowBatches:
        handle = connect()
        for batch in batches:
            # This is several times as fast as to_pylist.
            arguments = batch[inputs].to_pandas(integer_object_nulls=True).tolist()
            results = []
            for start in range(0, batch.num_rows, batch_size):
                results += handle(arguments[start : start + batch_size])
            answered = batch.drop_columns(inputs)
            for place, field in enumerate(arrow_fields):
                values = pa.array([result[place] for result in results], field.type)
                answered = answered.append_column(field, values)
            yield answered

    return map_batches(rows, call, StructType([*rows.drop(inputs).schema, *added]))


def isolate_row_errors(
    rows: DataFrame, inputs: str, function: Callable[[Any], Any], result_type: str
) -> DataFrame:
    """Call ``function`` on each row's ``inputs``, so that an exception costs the row, not the job.

    ``inputs`` gives way to ``result``, ``error_text`` and ``status``, which is ``ok`` or ``error``.
    """

    def handle(batch: list[Any]) -> list[tuple]:
        return [try_call(function, value) for value in batch]

    outputs = f"result {result_type}, error_text string"
    status = when(col("error_text").isNull(), "ok").otherwise("error")
    return call_in_batches(rows, inputs, outputs, lambda: handle).withColumn(
        "status", status
    )
