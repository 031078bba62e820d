"""Product type and tag prediction from term-label co-occurrence in the stored catalog.

The model is a count-based table that maps each term to the labels common among products with that
term. Predictions are a weighted vote over a product's terms. The table is sparse and distributed,
so neither the vocabulary nor the number of labels needs a limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    desc,
    explode,
    lit,
    log1p,
    max_by,
    row_number,
    size,
    struct,
)

from shelfwright.functions.products import stated_type
from shelfwright.functions.text import tag_list
from shelfwright.models.terms import terms
from shelfwright.operators.skew import lookup_join
from shelfwright.workspace import materialize

# Bias term added to every product. It acts as a weak prior for the most frequent labels.
ANY_PRODUCT = ""
NEGLIGIBLE_WEIGHT = 0.001


@dataclass(frozen=True)
class VotingConfig:
    """Parameters for weighted term voting.

    Attributes:
        min_share: minimum fraction of a term's products that must have a label for it to get a vote.
        smoothing: pseudo-count of unlabelled products added to each term to downweight rare terms.
        choices: number of labels to predict per product.
    """

    min_share: float
    smoothing: float
    choices: int


TYPE_VOTING = VotingConfig(min_share=0.3, smoothing=1, choices=1)
TAG_VOTING = VotingConfig(min_share=0.2, smoothing=8, choices=3)

# Added to the confidence denominator so that predictions with few votes get low confidence.
CONFIDENCE_SMOOTHING = 0.1


def predict_types(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``stated_type``, the type predicted from its text, and a confidence."""
    terms_col = terms(["title", "tags", "description"])
    label = stated_type("product_type")
    examples = catalog.where(label.isNotNull()).select(
        terms_col, array(label).alias("labels")
    )
    scores = _score_labels(
        products.select("row_id", label.alias("stated_type"), terms_col),
        _fit_term_weights(examples, TYPE_VOTING),
    )
    score = col("score")
    return scores.groupBy("row_id", "stated_type").agg(
        max_by("label", struct(score, "label")).alias("predicted_type"),
        (F.max(score) / (F.sum(score) + CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def suggest_tags(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Predict top tags from each product's title, type and description, and flag untagged products."""
    terms_col = terms(["title", "description"], ["product_type"])
    tags = tag_list(col("tags"))
    examples = catalog.where(size(tags) > 0).select(terms_col, tags.alias("labels"))
    scores = _score_labels(
        products.select("row_id", (size(tags) == 0).alias("untagged"), terms_col),
        _fit_term_weights(examples, TAG_VOTING),
    )
    rank = row_number().over(
        Window.partitionBy("row_id").orderBy(desc("score"), "label")
    )
    return (
        scores.dropna(subset="label")
        .select("row_id", rank.alias("tag_rank"), col("label").alias("tag"), "untagged")
        .where(col("tag_rank") <= TAG_VOTING.choices)
    )


def _explode_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("term", explode(array_append("terms", ANY_PRODUCT))).drop(
        "terms"
    )


def _fit_term_weights(examples: DataFrame, config: VotingConfig) -> DataFrame:
    """Compute the voting ``weight`` of each (``term``, ``label``) pair."""
    # Append a null label to every example so the same aggregation also counts products per term.
    label = explode(array_append("labels", lit(None).cast("string"))).alias("label")
    counts = materialize(
        _explode_terms(examples).select("term", label).groupBy("term", "label").count()
    )
    totals = counts.where(col("label").isNull()).select(
        "term", col("count").alias("products")
    )
    share = col("count") / (col("products") + config.smoothing)
    with_totals = lookup_join(
        counts.dropna(subset="label"), totals, ["term"], ["label"], "inner"
    )
    predictive_pairs = with_totals.where(
        (col("term") != ANY_PRODUCT) & (share >= config.min_share)
    )
    top_labels = (
        counts.where((col("term") == ANY_PRODUCT) & col("label").isNotNull())
        .orderBy(desc("count"), "label")
        .limit(config.choices)
    )
    weights = predictive_pairs.select(
        "term", "label", (share * share).alias("weight")
    ).unionByName(
        top_labels.select(
            "term", "label", (NEGLIGIBLE_WEIGHT * log1p("count")).alias("weight")
        )
    )
    # Decimal sums are exact, so ties do not depend on aggregation order.
    return weights.withColumn("weight", col("weight").cast("decimal(8,7)"))


def _score_labels(products: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each label's ``score`` per product. An empty model yields a single null label."""
    passthrough_cols = [column for column in products.columns if column != "terms"]
    return (
        lookup_join(_explode_terms(products), model, ["term"], ["row_id"], "left")
        .where(col("label").isNotNull() | (col("term") == ANY_PRODUCT))
        .groupBy(*passthrough_cols, "label")
        .agg(F.sum("weight").cast("double").alias("score"))
    )
