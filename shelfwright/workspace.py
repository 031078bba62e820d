"""Scratch space on shared storage, for intermediate tables that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, a local session falls back to a temporary directory; others raise.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfwright-")
    if not current_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path. An application's paths share a parent, so they can expire together."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_root(spark)}/shelfwright-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that it is computed only once."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(
    rows: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count or total ``weight``, observed on write."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, F.sum(lit(weight)).alias("total"))
    )
    return checkpointed, observation.get["total"] or 0


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` for intermediate results, whose checkpoints are deleted on exit.

    Within the block, Spark also cleans up each query's shuffle files as soon as the query ends.
    """
    checkpoint_paths = []

    def materialize_temporary(rows: DataFrame) -> DataFrame:
        checkpointed = materialize(rows)
        checkpoint_paths.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed

    previous_setting = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        yield materialize_temporary
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_setting)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, checkpoint_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
