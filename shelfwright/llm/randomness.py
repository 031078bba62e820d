"""Statistical randomness tests for encoded strings, implemented as Spark expressions.

The null hypothesis of each test is that a token's symbols were drawn independently and uniformly
from its encoding's alphabet, as in a randomly generated key. Throughout, ``codes`` holds the
alphabet index of each character and ``symbols`` is the alphabet size.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    position,
    sequence,
    size,
    split,
    sqrt,
    transform,
    when,
)

from shelfwright.functions.columns import let

# Alphabets of common encodings, ordered from smallest to largest.
ALPHABETS = {
    "decimal": DIGITS,
    "hex": DIGITS + "abcdef",
    "upperhex": DIGITS + "ABCDEF",
    "lower": LOWER,
    "upper": UPPER,
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "upper36": DIGITS + UPPER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": "+/" + DIGITS + UPPER + LOWER,
    "base64url": "-_" + DIGITS + UPPER + LOWER,
    "mixed": "+/-_" + DIGITS + UPPER + LOWER,
}
# Vowels, and the most frequent half of the alphabet in Latin-script languages.
VOWELS, COMMON_LETTERS = "aeiou", "aeioucdhlnrst"
# The chi-squared test bins adjacent symbols until each cell has this expected count.
EXPECTED_PER_CELL = 4
# P-values are bucketed on a log scale with this many steps per factor of two.
GRID_STEPS = 16


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet covering ``token``, or null if none does."""
    candidates = (
        when(token.rlike(f"^[{re.escape(alphabet)}]++$"), name)
        for name, alphabet in ALPHABETS.items()
    )
    return coalesce(*candidates)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the uniformity, runs and serial correlation p-values using Fisher's method.

    A low p-value indicates a non-random token. These tests barely distinguish words from random
    single-case letters, so such tokens also go through the spelling test and get twice the lower of
    the two p-values (Bonferroni correction).
    """
    alphabet = create_map(*(lit(text) for pair in ALPHABETS.items() for text in pair))[
        encoding
    ]
    symbols = F.length(alphabet)

    def neg_log_p_sum(codes: Column) -> Column:
        tests = (uniformity_p_value, runs_p_value, serial_p_value)
        return -sum(log(test(codes, symbols)) for test in tests)

    def combine_p_values(codes: Column) -> Column:
        fisher_p = let(neg_log_p_sum(codes), lambda x: exp(-x) * (1 + x + x * x / 2))
        bonferroni_p = 2 * least(fisher_p, spelling_p_value(codes), lit(0.5))
        return when(encoding.isin("lower", "upper"), bonferroni_p).otherwise(fisher_p)

    return let(
        transform(split(token, ""), lambda c: position(c, alphabet) - 1),
        combine_p_values,
    )


def uniformity_p_value(codes: Column, symbols: Column) -> Column:
    """Return the p-value of a chi-squared test for a uniform distribution over the alphabet."""
    length = size(codes).cast("long")
    cell_count = greatest(lit(2), least(floor(length / EXPECTED_PER_CELL), symbols))

    def chi_squared_term(cell: Column) -> Column:
        low, high = (floor(edge * symbols / cell_count) for edge in (cell - 1, cell))
        expected = length * (high - low) / symbols
        observed = size(F.filter(codes, lambda code: (code >= low) & (code < high)))
        return F.pow(observed - expected, 2) / expected

    dof = cell_count - 1
    statistic = _sum_by(sequence(lit(1), cell_count), chi_squared_term)
    # Wilson-Hilferty approximation: the cube root of a chi-squared variable is nearly normal.
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def runs_p_value(codes: Column, symbols: Column) -> Column:
    """Return the p-value of a runs test on transitions between the two halves of the alphabet."""
    pair_count = size(codes) - 1
    transitions = _sum_over_adjacent_pairs(
        codes, lambda a, b: ((2 * a < symbols) != (2 * b < symbols)).cast("int")
    )
    return 2 * _normal_tail(F.abs(2 * transitions - pair_count) / sqrt(pair_count))


def serial_p_value(codes: Column, symbols: Column) -> Column:
    """Return the p-value of a lag-1 serial correlation test on the alphabet indices."""
    mean = (symbols - 1) / 2
    variance = (symbols * symbols - 1) / 12
    products = _sum_over_adjacent_pairs(codes, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(F.abs(products) / variance / sqrt(size(codes) - 1))


def spelling_p_value(codes: Column) -> Column:
    """Return the p-value for an excess of common letters and vowel/consonant transitions."""
    vowels, common = (
        list(map(LOWER.index, letters)) for letters in (VOWELS, COMMON_LETTERS)
    )
    length = size(codes)
    p_vowel = len(VOWELS) / len(LOWER)
    transitions = _sum_over_adjacent_pairs(
        codes, lambda a, b: (a.isin(vowels) != b.isin(vowels)).cast("int")
    )
    common_excess = 2 * size(F.filter(codes, lambda code: code.isin(common))) - length
    p_transition = 2 * p_vowel * (1 - p_vowel)
    # A transition is correlated with the next one, and with whether its two letters are common.
    transition_var = (length - 1) * p_transition * (1 - p_transition) + (
        length - 2
    ) * p_transition * (1 - 2 * p_transition)
    variance = length + transition_var + 4 * (length - 1) * p_vowel * (1 - 2 * p_vowel)
    return _normal_tail(
        (common_excess + transitions - (length - 1) * p_transition) / sqrt(variance)
    )


def benjamini_hochberg_cutoffs(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the ``cutoff`` for each ``band``, at or below which a ``p_value`` is significant.

    Applies the Benjamini-Hochberg step-up procedure at ``false_discovery_rate``. P-values are
    rounded up to a grid, which preserves FDR control and leaves one row per grid point to rank.
    """
    level = F.pow(2, ceil(log2("p_value") * GRID_STEPS) / GRID_STEPS).alias("level")
    window = Window.partitionBy("band")
    cumulative_share = F.sum("count").over(window.orderBy("level")) / F.sum(
        "count"
    ).over(window)
    ranked = (
        test_results.groupBy("band", level)
        .count()
        .withColumn("share", cumulative_share)
    )
    significant = ranked.where(col("level") <= false_discovery_rate * col("share"))
    return significant.groupBy("band").agg(F.max("level").alias("cutoff"))


def _sum_by(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + term(value))


def _sum_over_adjacent_pairs(
    codes: Column, term: Callable[[Column, Column], Column]
) -> Column:
    indices = sequence(lit(1), size(codes) - 1)
    return _sum_by(indices, lambda i: term(get(codes, i - 1), get(codes, i)))


def _normal_tail(z_score: Column) -> Column:
    """Return P(Z > ``z_score``) for a standard normal Z, using Page's logistic approximation."""
    clipped = least(lit(8.0), greatest(lit(-8.0), z_score))
    return let(clipped, lambda z: 1 / (1 + exp(1.5976 * z + 0.070566 * z * z * z)))
