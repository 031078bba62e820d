"""Price estimation from a product's text, vendor and type."""

from __future__ import annotations

import math
import sys

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
)

from shelfwright.functions.products import is_valid_price
from shelfwright.models.terms import terms
from shelfwright.operators.skew import lookup_join
from shelfwright.workspace import materialize_with_count

# Feature hashing keeps the model size fixed regardless of vocabulary size.
FEATURE_COUNT = 2**16
# L2 regularization strength, expressed as an equivalent number of training examples.
RIDGE_PENALTY = 4.0
ITERATIONS = 25
# Training prices are clipped to within this factor of the median for their product type.
# Outliers are mostly data entry errors, such as cents entered as whole units.
MAX_FACTOR = 8
MIN_PRICE = 0.01


def estimate_prices(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``stated_price``, if valid, and an ``estimated_price`` rounded to cents.

    The model is a ridge regression on the catalog's log prices, so type, material and vendor have
    multiplicative effects. Estimates are null if the catalog has no valid prices.
    """
    price = col("price")
    terms_col = terms(["title", "tags", "description"], ["vendor", "product_type"])
    hashing_tf = HashingTF(
        numFeatures=FEATURE_COUNT, inputCol="terms", outputCol="features"
    )
    priced = catalog.where(is_valid_price(price)).withColumn("label", log(price))
    median = col("usual")
    max_deviation = math.log(MAX_FACTOR)
    label = least(
        greatest("label", median - max_deviation), median + max_deviation
    ).alias("label")
    with_medians = lookup_join(
        priced,
        _median_log_prices(priced),
        ["product_type"],
        ["title"],
        nulls_match=True,
    )
    featurized = hashing_tf.transform(with_medians.select(terms_col, label))
    examples, num_examples = materialize_with_count(featurized.drop("terms"))
    stated_price = when(is_valid_price(price), price).alias("stated_price")
    scoring_df = products.select("row_id", stated_price, terms_col)
    if num_examples == 0:
        return scoring_df.withColumn("estimated_price", lit(None).cast("double")).drop(
            "terms"
        )

    model = LinearRegression(
        regParam=RIDGE_PENALTY / num_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=ITERATIONS,
    ).fit(examples)
    finite_price = least(exp("prediction"), lit(sys.float_info.max))
    estimate = greatest(bround(finite_price, 2), lit(MIN_PRICE))
    predictions = model.transform(hashing_tf.transform(scoring_df))
    return predictions.select(
        "row_id", "stated_price", estimate.alias("estimated_price")
    )


def _median_log_prices(priced: DataFrame) -> DataFrame:
    """Compute the median log price per product type, as the column ``usual``.

    Rounded to two decimals, the log of a double has fewer than 150,000 distinct values, so an
    exact, deterministic median is feasible at any scale.
    """
    rounded = rint(col("label") * 100) / 100
    return priced.groupBy("product_type").agg(F.median(rounded).alias("usual"))
