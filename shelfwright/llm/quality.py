"""Document quality scoring and filtering with ordinal regression on hashed text features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when, xxhash64

from shelfwright.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_offsets,
    cells,
    ragged_ranges,
)
from shelfwright.llm.corpus import (
    select_id_and_text,
    cache_per_worker,
    make_text_udf,
    text_or_empty,
)
from shelfwright.llm.ordinal import OrdinalModel, fit_ordinal
from shelfwright.llm.words import PUNCTUATION_SPLIT_TABLE, split_words, utf8_bytes

# Hash width, in bits, for word and stem features.
WORD_BITS = 20
# Prefix lengths, in bytes, used as stems. Stems let rare forms of a word share features.
STEM_BYTES = (4, 6, 8)
# Levels per text shape metric. Metrics are thermometer-encoded: one feature per level reached.
LEVELS = 16
DIMENSION = 2**WORD_BITS + 8 * LEVELS
# Maximum number of rated documents used for training.
MAX_EXAMPLES = 20_000
# Selection threshold. Assumes keeping a bad document costs as much as dropping four good ones.
MIN_PROBABILITY = 0.8

JUNK, TOXIC, CLEAN = 0, 1, 2

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation.translate(str.maketrans("", "", ".,")),
)
_CLASS_TABLES = [
    bytes(chr(byte) in char_class for byte in range(256))
    for char_class in _CHARACTER_CLASSES
]


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to grades: 0 junk, 1 good quality but toxic, 2 clean.

    A null ``toxic`` is treated as not toxic, and a null ``quality`` yields a null grade.
    """
    non_junk_grade = when(col("toxic") == 1, TOXIC).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, non_junk_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = MAX_EXAMPLES
) -> OrdinalModel | None:
    """Fit a model on ``ratings``, which maps ``doc_id`` to ``grade`` (higher is better).

    Trains on the ``max_examples`` rated documents with the lowest id hashes. Ratings with a null
    grade or no matching document are dropped. A document with several ratings gets the lowest, and
    documents are deduplicated by id. Returns None if there are no training examples.
    """
    texts = select_id_and_text(docs)
    sample = (
        ratings.dropna(subset="grade")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("grade").alias("grade"))
        .join(texts.select("doc_id").distinct().hint("merge"), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    features_udf = make_text_udf(
        lambda batch: extract_text_features(batch).to_lists(), "array<int>"
    )
    examples = (
        texts.join(broadcast(sample), "doc_id")
        .select("doc_id", "grade", features_udf("text").alias("features"))
        .groupBy("doc_id", "grade")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not examples.num_rows:
        return None
    features = RaggedArray.from_lists(examples["features"].combine_chunks())
    return fit_ordinal(features, examples["grade"].to_numpy(), DIMENSION)


def with_grades(
    docs: DataFrame, model: OrdinalModel | None, min_grade: float
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Both are null if ``model`` is None. Null text is scored as empty, and long text is not
    truncated. Rows are scored independently, so identical texts get identical scores, and null ids
    and empty tables need no special handling. Existing columns with these two names are
    overwritten, and all others pass through.
    """
    prediction = _predict_grade(docs.sparkSession, model, min_grade)
    output_columns = ("expected_grade", "tail_probability")
    return docs.withColumns({name: prediction[name] for name in output_columns})


def select_by_grade(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that pass ``is_selected``, preserving all columns regardless of name."""
    tail_probability = _predict_grade(docs.sparkSession, model, min_grade)[
        "tail_probability"
    ]
    return docs.where(is_selected(tail_probability, min_probability))


def is_selected(
    tail_probability: Column, min_probability: float = MIN_PROBABILITY
) -> Column:
    """Return whether the probability meets the threshold. Nulls (no model) always pass."""
    return coalesce(tail_probability >= min_probability, lit(True))


def extract_text_features(texts: pa.Array) -> RaggedArray:
    """Return each text's feature indices: distinct word and stem hashes, plus shape levels."""
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    hashes = words.hashes()
    term_hashes = [
        hashes.values,
        *(words.stems(size).hashes().values for size in STEM_BYTES),
    ]
    buckets = np.column_stack(
        [cells(hashed, WORD_BITS).astype(np.int32) for hashed in term_hashes]
    )
    terms, _ = RaggedArray(buckets.ravel(), hashes.bounds * len(term_hashes)).distinct()
    metrics = _shape_features(
        utf8_bytes(texts), hashes, hashes.sums(words.ends - words.starts)
    )
    levels = np.clip(metrics * LEVELS, 0, LEVELS).astype(np.int64)
    offsets = 2**WORD_BITS + LEVELS * np.indices(levels.shape)[1]
    shape_indices = ragged_ranges(offsets.ravel(), levels.ravel()).values
    shape_counts = levels.sum(axis=1)
    values = np.insert(
        terms.values, np.repeat(terms.bounds[1:], shape_counts), shape_indices
    )
    return RaggedArray(values, terms.bounds + lengths_to_offsets(shape_counts))


def _predict_grade(
    spark: SparkSession, model: OrdinalModel | None, min_grade: float
) -> Column:
    schema = "struct<expected_grade: double, tail_probability: double>"
    if model is None:
        return lit(None).cast(schema)
    get_model = cache_per_worker(spark, lambda: model)
    grade_index = np.searchsorted(model.grades, min_grade)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        tail_probs = get_model().tail_probabilities(extract_text_features(texts))
        columns = {
            "expected_grade": get_model().expected_grades(tail_probs),
            "tail_probability": tail_probs[:, grade_index:].max(axis=1, initial=0),
        }
        return pa.record_batch(columns).to_struct_array()

    return make_text_udf(predict_batch, schema)(text_or_empty())


def _shape_features(
    text_bytes: RaggedArray, words: RaggedArray, word_bytes: np.ndarray
) -> np.ndarray:
    """Compute eight shape metrics per text, scaled to lie mostly between 0 and 1."""
    previous = np.roll(words.values, 1)
    previous[words.bounds[:-1][words.lengths > 0]] = 0
    bigrams, _ = RaggedArray(
        previous * GOLDEN_RATIO_64 + words.values, words.bounds
    ).distinct()
    raw = text_bytes.values.tobytes()
    word_count = np.maximum(words.lengths, 1)
    class_counts = (
        text_bytes.sums(np.frombuffer(raw.translate(table), np.uint8))
        for table in _CLASS_TABLES
    )
    return np.column_stack(
        [
            np.log2(1 + words.lengths) / 8,
            word_bytes / word_count / 12,
            np.sqrt((words.lengths - bigrams.lengths) / word_count),
            np.sqrt(words.sums(previous == words.values) / word_count),
            *(
                np.sqrt(counts / np.maximum(text_bytes.lengths, 1))
                for counts in class_counts
            ),
        ]
    )
