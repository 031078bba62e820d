"""Sharding must produce exact shard sizes and a uniformly random permutation of the rows."""

from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfwright.llm import sharding
from shelfwright.llm.sharding import CommunicationMatrix, draw_without_replacement
from tests.llm.support import make_corpus, edge_case_rows, physical_plan
from tests.support import settings, collect_sorted_tuples


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population_counts = np.array([4, 0, 6])
    outcome_counts = Counter(
        tuple(draw_without_replacement(rng, population_counts, 5)) for _ in range(5000)
    )
    for k in range(5):
        probability = comb(4, k) * comb(6, 5 - k) / comb(10, 5)
        assert outcome_counts[k, 0, 5 - k] / 5000 == pytest.approx(
            probability, abs=0.02
        )


@pytest.mark.parametrize("scale", [1, 10**11])
def test_separately_sampled_matrix_rows_have_exact_marginals(scale):
    source_sizes = np.array([7, 0, 1, 12, 10]) * scale
    target_sizes = np.array([10, 10, 0, 10]) * scale
    matrix = np.array(
        [CommunicationMatrix(source_sizes, target_sizes, 3).row(n) for n in range(5)]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_all_permutations_are_equally_likely():
    permutation_counts = Counter()
    for seed in range(2400):
        matrix = CommunicationMatrix(np.array([1, 2, 1]), np.array([2, 2]), seed)
        targets, sort_keys = np.concatenate(
            [matrix.deal(source) for source in range(3)], axis=1
        )
        permutation_counts[tuple(np.lexsort((sort_keys, targets)))] += 1
    # With 23 degrees of freedom, chi-squared exceeds 50 with a probability of about 0.001.
    assert (
        len(permutation_counts) == 24
        and sum((n - 100) ** 2 / 100 for n in permutation_counts.values()) < 50
    )


def test_shuffle_is_independent_of_input_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_SOURCE", 700)
    path = str(tmp_path / "rows")
    spark.range(0, 10_003, numPartitions=3).write.option(
        "parquet.block.size", 4000
    ).parquet(path)
    sharded_df = sharding.shuffle_files(spark, path, 4)
    assert physical_plan(sharded_df).count("Exchange") == 1
    sharded_rows = collect_sorted_tuples(sharded_df)
    assert [row[0] for row in sharded_rows] == list(range(10_003))
    expected_slots = [
        (shard, slot) for shard in range(4) for slot in range(2501 - (shard == 3))
    ]
    assert sorted(row[1:] for row in sharded_rows) == expected_slots
    assert np.abs(np.corrcoef(np.array(sharded_rows).T)[0, 1:]).max() < 0.04
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert (
            collect_sorted_tuples(sharding.shuffle_files(spark, path, 4))
            == sharded_rows
        )
    assert (
        collect_sorted_tuples(sharding.shuffle_files(spark, path, 4, seed=1))
        != sharded_rows
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = make_corpus(spark, edge_case_rows())
    sharded_df = sharding.shuffle_into_shards(docs.withColumn("Shard", lit("old")), 16)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    sharded_rows = collect_sorted_tuples(sharded_df)
    assert [row[:-2] for row in sharded_rows] == collect_sorted_tuples(docs)
    assert sorted(row[-2:] for row in sharded_rows) == [
        (shard, 0) for shard in range(len(sharded_rows))
    ]


def test_empty_corpus_produces_no_shards(spark):
    assert sharding.shuffle_into_shards(make_corpus(spark, []), 3).collect() == []
