"""Product category discovery by clustering titles, tags and descriptions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    initcap,
    nullif,
    row_number,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from shelfwright.functions.columns import nulls
from shelfwright.functions.text import extract_keywords, tag_list, words
from shelfwright.operators.cleaning import conform_columns
from shelfwright.workspace import materialize, materialize_with_count

# Feature hashing keeps the model size fixed regardless of vocabulary size.
FEATURE_COUNT = 2**14
# Weight of title and tag terms relative to description terms.
HEADLINE_WEIGHT = 3
ITERATIONS = 12
NAME_TERMS = 3

CATEGORY_COLUMNS = "category_id int, category_name string, category_size bigint"


def discover_categories(
    products: DataFrame, count: int = 24, seed: int = 0
) -> DataFrame:
    """Cluster products into at most ``count`` categories using spherical k-means on TF-IDF vectors.

    Adds ``category_id``, ``category_name`` (built from the category's most distinctive terms) and
    ``category_size``. These are null only for products with no text.
    """
    headline = array_union(extract_keywords("title"), tag_list(col("tags")))
    terms = concat(
        flatten(array_repeat(headline, HEADLINE_WEIGHT)),
        extract_keywords("description"),
    )
    fallback_terms = words(concat_ws(" ", "title", "description"))
    terms = coalesce(nullif(terms, array()), fallback_terms)
    tokenized = conform_columns(products).withColumn("terms", terms)
    has_terms = size("terms") > 0
    tokenized, num_with_terms = materialize_with_count(tokenized, has_terms.cast("int"))
    null_category_cols = nulls(StructType.fromDDL(CATEGORY_COLUMNS))
    uncategorized = tokenized.where(~has_terms).select(
        *products.columns, *null_category_cols
    )
    if not num_with_terms:
        return uncategorized

    vectors = materialize(_with_tf_idf(tokenized.where(has_terms)))
    k_means = KMeans(k=count, seed=seed, maxIter=ITERATIONS, distanceMeasure="cosine")
    clustered = k_means.setPredictionCol("category_id").fit(vectors).transform(vectors)
    sizes = clustered.groupBy("category_id").agg(F.count("*").alias("category_size"))
    categories = broadcast(sizes.join(_name_categories(clustered), "category_id"))
    return (
        clustered.join(categories, "category_id")
        .select(*uncategorized.columns)
        .union(uncategorized)
    )


def _with_tf_idf(tokenized: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=FEATURE_COUNT, inputCol="terms", outputCol="counts"
    )
    term_counts = hashing_tf.transform(tokenized)
    # Keep weights positive even for terms in every product: cosine distance needs non-zero vectors.
    weights = IDF(inputCol="counts").fit(term_counts).idf.toArray() + 0.1
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    return scaler.transform(term_counts).drop("counts")


def _name_categories(clustered: DataFrame) -> DataFrame:
    """Name each category after its most frequent terms, weighted by its share of their occurrences."""
    occurrences = clustered.select("category_id", explode("terms").alias("term"))
    term_counts = occurrences.groupBy("category_id", "term").count()
    share = col("count") / F.sum("count").over(Window.partitionBy("term"))
    rank_window = Window.partitionBy("category_id").orderBy(desc("weight"), "term")
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        term_counts.withColumn("weight", col("count") * share)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= NAME_TERMS)
        .groupBy("category_id")
        .agg(initcap(array_join(sorted_terms, " / ")).alias("category_name"))
    )
