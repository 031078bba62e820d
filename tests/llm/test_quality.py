"""Tests for the quality model on held-out documents. All texts and toxic words are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfwright.llm import quality
from shelfwright.llm.arrays import RaggedArray
from shelfwright.llm.ordinal import fit_ordinal
from shelfwright.llm.queries import read_corpus_table
from tests.llm.support import make_corpus, edge_case_rows, random_text
from tests.support import data_folder, collect_sorted_tuples

GRADE_COLUMNS = ("expected_grade", "tail_probability")


def make_ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.0, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    feature_mask = rng.random((20_000, 4)) < 0.5
    grades = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    features = RaggedArray.from_lists(pa.array(map(np.flatnonzero, feature_mask)))
    model = fit_ordinal(features, 10 * grades + 5, 4)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    tail_probs = model.tail_probabilities(features)
    assert (np.diff(tail_probs, axis=1) < 0).all()
    assert model.expected_grades(tail_probs).mean() == pytest.approx(
        10 * grades.mean() + 5, abs=0.1
    )


def test_model_separates_grades_on_held_out_documents(spark):
    data_dir = data_folder("sf0.1")
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings_df = quality.ratings_from_labels(
        read_corpus_table(spark, data_dir, "labels")
    )
    model = quality.fit_quality_model(docs, ratings_df.where("doc_id % 4 > 0"))
    held_out_df = docs.join(ratings_df.where("doc_id % 4 = 0"), "doc_id")
    predictions_by_grade = defaultdict(list)
    for grade, *prediction in collect_sorted_tuples(
        quality.with_grades(held_out_df, model, 2), "grade", *GRADE_COLUMNS
    ):
        predictions_by_grade[grade].append(prediction)
    pass_rates = [
        mean(tail_prob >= 0.5 for _, tail_prob in predictions_by_grade[grade])
        for grade in range(3)
    ]
    assert pass_rates[0] < 0.03 and pass_rates[1] < 0.35 and pass_rates[2] > 0.99
    selected_df = quality.select_by_grade(held_out_df, model, quality.CLEAN)
    counts = Counter(grade for (grade,) in collect_sorted_tuples(selected_df, "grade"))
    junk_rate, toxic_rate, clean_rate = (
        counts[grade] / len(predictions_by_grade[grade]) for grade in range(3)
    )
    assert junk_rate < 0.02 and toxic_rate < 0.1 and clean_rate > 0.98
    for grade, predictions in predictions_by_grade.items():
        assert mean(
            expected_grade for expected_grade, _ in predictions
        ) == pytest.approx(grade, abs=0.4)


def test_generalizes_to_unseen_inflections_of_toxic_word():
    rng = Random(3)

    def make_features(suffixes):
        words = [stem + suffix for suffix in suffixes for stem in ("grobl", "sanft")]
        return quality.extract_text_features(
            pa.array(f"{random_text(rng, 80)} {word}" for word in words)
        )

    suffixes = ["".join(letters) for letters in product("aeimnost", repeat=3)]
    rng.shuffle(suffixes)
    grades = np.tile([quality.TOXIC, quality.CLEAN], 200)
    model = fit_ordinal(make_features(suffixes[:200]), grades, quality.DIMENSION)
    clean_probs = model.tail_probabilities(make_features(suffixes[200:]))[:, -1]
    assert clean_probs[0::2].max() < 0.1 and clean_probs[1::2].min() > 0.9


def test_handles_edge_case_rows_and_ratings(spark):
    rng = Random(5)
    rows = [
        (n, random_text(rng, 80) if n % 2 else "!!" * (n % 3)) for n in range(100, 200)
    ]
    grades = [(n, 2 * (n % 2)) for n in range(100, 200)]
    grades += [(100, 2), (101, None), (None, 2), (999, 7), (1, 0), (4, 0)]
    docs = make_corpus(spark, [*rows, *edge_case_rows()])
    model = quality.fit_quality_model(docs, make_ratings(spark, grades))
    assert model.grades.tolist() == [0, 2]
    graded_df = quality.with_grades(
        docs.withColumn("expected_grade", lit("old")), model, 1
    )
    assert graded_df.columns == [*docs.columns, *GRADE_COLUMNS]
    graded_rows = collect_sorted_tuples(graded_df)
    assert [row[:-2] for row in graded_rows] == collect_sorted_tuples(docs)
    prediction_by_text = {row[1]: row[-2:] for row in graded_rows}
    assert (
        prediction_by_text[None] == prediction_by_text[""]
        and prediction_by_text[""][1] < 0.1
    )
    assert all(prediction_by_text[text][1] > 0.9 for doc_id, text in rows if doc_id % 2)
    selected_rows = collect_sorted_tuples(
        quality.select_by_grade(docs, model, 1, min_probability=0.5)
    )
    assert selected_rows == [row[:-2] for row in graded_rows if row[-1] >= 0.5]
    assert quality.with_grades(make_corpus(spark, []), model, 1).collect() == []


def test_sample_capped_at_one_example_predicts_constant_grade(spark):
    docs = make_corpus(spark, [(1, "a"), (2, "b"), (3, "c")])
    model = quality.fit_quality_model(
        docs, make_ratings(spark, [(1, 1), (2, 2), (3, 3)]), max_examples=1
    )
    (grade,) = model.grades.tolist()
    assert set(
        collect_sorted_tuples(quality.with_grades(docs, model, grade), *GRADE_COLUMNS)
    ) == {(grade, 1)}
    assert set(
        collect_sorted_tuples(
            quality.with_grades(docs, model, grade + 1), *GRADE_COLUMNS
        )
    ) == {(grade, 0)}


def test_keeps_all_documents_when_ratings_are_empty(spark):
    docs = make_corpus(spark, edge_case_rows())
    assert quality.fit_quality_model(docs, make_ratings(spark, [])) is None
    assert set(
        collect_sorted_tuples(quality.with_grades(docs, None, 2), *GRADE_COLUMNS)
    ) == {(None, None)}
    assert collect_sorted_tuples(
        quality.select_by_grade(docs, None, 2)
    ) == collect_sorted_tuples(docs)
