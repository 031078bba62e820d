"""Tests for checkpoint directory selection and materialization of intermediate DataFrames."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from shelfwright.workspace import materialize_with_count, get_checkpoint_root


def session(master, checkpoint_dir=None):
    spark = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert get_checkpoint_root(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_only_local_session_falls_back_to_temp_dir():
    local_spark = session("local[2]")
    get_checkpoint_root(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session("yarn"))


def test_materialization_uses_reliable_checkpoint(spark):
    df, count = materialize_with_count(spark.range(5))
    assert count == df.count() == 5
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
