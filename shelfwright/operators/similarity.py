"""Exact set-similarity self-join that finds near-duplicate titles within each vendor.

Two word sets with an intersection of size ``i`` reach Jaccard similarity ``t`` if their symmetric
difference has at most ``i * (1 - t) / t`` words. A short title can therefore drop only one or two
words, so its possible intersections are enumerated and used as join keys. Titles that join on one
are true matches, so the cost scales with the output rather than with the vendor's title count.
Long titles have too many subsets and are joined on their rarest words instead (prefix and
positional filtering, Xiao et al., 2008). When even those words are frequent, titles must also
match on a partition of the vocabulary (the signatures of Arasu, Ganti and Kaushik, 2006).
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_union,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shelfwright.functions.columns import let, evaluate_once
from shelfwright.functions.text import ascii_words
from shelfwright.operators.skew import lookup_join, many_to_many_join, spread
from shelfwright.workspace import materialize

# A title is short if it has at most this many words and can drop at most two and still match.
MAX_SHORT_WORDS = 14
# A word is frequent if it appears in more than this many of a vendor's long titles.
POPULAR_FROM = 32
# Number of hash groups per vocabulary block. Each signature omits two of them.
GROUPS_PER_BLOCK = 5
# The signature count grows with the word count, so titles above this limit get no signatures.
MAX_SIGNED_WORDS = 128


def find_similar_titles(
    feed: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find same-vendor pairs of trimmed titles with Jaccard ``similarity`` >= ``threshold``."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    titles = materialize(
        feed.select(trim("vendor").alias("vendor"), trim("title").alias("title"))
        .where((col("vendor") != "") & col("title").rlike("[A-Za-z0-9]"))
        .distinct()
        .withColumn("words", ascii_words(col("title")))
    ).withColumn("size", F.size("words"))
    max_short_size = min(MAX_SHORT_WORDS, math.ceil(3 / (1 - threshold)) - 1)
    short_pairs = _find_short_title_pairs(
        titles.where(col("size") <= max_short_size), threshold
    )
    pairs = short_pairs.unionByName(
        _find_long_title_candidates(titles, max_short_size + 1, threshold)
    )
    overlap = col("common")
    union_size = col("one.size") + col("other.size") - overlap
    return pairs.where(_meets_threshold(overlap, threshold)).select(
        "vendor",
        least("one.title", "other.title").alias("title_a"),
        greatest("one.title", "other.title").alias("title_b"),
        (overlap / union_size).alias("similarity"),
    )


def _find_short_title_pairs(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar short titles, matching each pair on the subset equal to its intersection."""
    subsets = _explode_word_subsets(titles, threshold)
    num_dropped = col("lost")
    # For the larger title, enumerate how many words its match may drop, making this an equi-join.
    max_diff = _floor_multiply(col("size") - num_dropped, (1 - threshold) / threshold)
    allowed_drops = explode(
        sequence(lit(0), least(num_dropped, max_diff - num_dropped))
    )
    larger = subsets.select(
        "subset", "vendor", allowed_drops.alias("lost"), _title_struct("one")
    )
    smaller = subsets.where(num_dropped * 2 <= max_diff).select(
        "subset", "vendor", num_dropped, _title_struct("other")
    )
    pairs = _with_common(_join_candidates(larger, smaller))
    return pairs.where(col("common") == col("other.size") - num_dropped).drop(
        "subset", "lost"
    )


def _explode_word_subsets(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one row per candidate ``subset`` of each title, with the dropped word count in ``lost``.

    A subset is keyed by the XOR of its word hashes, so dropping a word takes a single operation.
    """
    num_dropped = col("lost")
    hashes = col("hashes")
    zero = lit(0).cast("bigint")

    def xor_with_preceding(word_hash: Column, index: Column) -> Column:
        return transform(F.slice(hashes, 1, index), lambda x: word_hash.bitwiseXOR(x))

    drop_masks = (
        when(num_dropped == 0, array(zero))
        .when(num_dropped == 1, hashes)
        .otherwise(flatten(transform(hashes, xor_with_preceding)))
    )
    return (
        titles.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("whole", aggregate(hashes, zero, lambda acc, x: acc.bitwiseXOR(x)))
        .withColumn(
            "lost",
            explode(sequence(lit(0), _floor_multiply(col("size"), 1 - threshold))),
        )
        .withColumn("loss", explode(drop_masks))
        .withColumn("subset", col("whole").bitwiseXOR(col("loss")))
    )


def _find_long_title_candidates(
    titles: DataFrame, min_long_size: int, threshold: Fraction
) -> DataFrame:
    """Find candidate pairs involving a long title by prefix filtering on the rarest words."""
    size, count = col("size"), col("count")
    title_words = titles.where(size >= math.ceil(min_long_size * threshold)).select(
        "vendor", "title", size, explode("words").alias("word")
    )
    frequencies = title_words.groupBy("vendor", "word").count()
    frequency_window = Window.partitionBy("vendor", "title").orderBy(count, "word")
    prefix_entry = struct("word", "rarer", (count > POPULAR_FROM).alias("is_popular"))
    prefixes = materialize(
        lookup_join(title_words, frequencies, ["vendor", "word"], ["title"], "inner")
        .withColumn("rarer", row_number().over(frequency_window) - 1)
        .where((col("rarer") <= _floor_multiply(size, 1 - threshold)) & (count > 1))
        .groupBy("vendor", "title", size)
        .agg(collect_list(prefix_entry).alias("rarest"))
    )

    def get_block_count(larger_size: Column) -> Column:
        """Return enough blocks that a similar pair differs by at most two words in one of them."""
        max_diff = _floor_multiply(larger_size, 2 * (1 - threshold) / (1 + threshold))
        return when(larger_size <= MAX_SIGNED_WORDS, floor(max_diff / 3) + 1).otherwise(
            0
        )

    def build_join_side(df: DataFrame, name: str, larger_sizes: Column) -> DataFrame:
        """Pair frequent words with every signature, and others with the zero-block placeholder."""
        num_blocks = col("blocks")
        block_counts = transform(larger_sizes, get_block_count)

        def matches_block_count(entry: Column) -> Column:
            is_needed = array_contains("needed", num_blocks)
            return when(entry["is_popular"], is_needed).otherwise(num_blocks == 0)

        with_signatures = (
            df.withColumn("needed", block_counts)
            .withColumn("blocks", explode(array_union("needed", array(lit(0)))))
            .withColumn("rarest", F.filter("rarest", matches_block_count))
            .withColumn(
                "signature",
                explode(when(F.size("rarest") > 0, _signatures(num_blocks))),
            )
            .select("*", inline("rarest"))
        )
        remaining = (size - col("rarer")).alias(f"{name}_remaining")
        return with_signatures.select(
            "vendor", "word", "signature", _title_struct(name), remaining
        )

    larger = build_join_side(prefixes.where(size >= min_long_size), "one", array(size))
    smaller = build_join_side(
        prefixes, "other", sequence(size, _floor_multiply(size, 1 / threshold))
    )
    # Positional filter: overlap is bounded by the words remaining from the rarest shared word on.
    can_match = _meets_threshold(least("one_remaining", "other_remaining"), threshold)
    candidates = (
        _join_candidates(larger, smaller)
        .where(can_match)
        .select("vendor", "one", "other")
    )
    return _with_common(spread(candidates.distinct(), "one", "other"))


def _signatures(num_blocks: Column) -> Column:
    """Hash the title's words in each block, once for every way to omit two of its groups."""
    num_groups = num_blocks * GROUPS_PER_BLOCK

    def hash_group(hashes: Column, group_id: Column) -> Column:
        members = F.filter(
            hashes, lambda word_hash: pmod(word_hash, num_groups) == group_id
        )
        return xxhash64(num_groups, group_id, members)

    def hash_block(group_hashes: Column, offset: Column) -> Column:
        block = [
            get(group_hashes, (offset + n).cast("int")) for n in range(GROUPS_PER_BLOCK)
        ]
        return array(
            *(xxhash64(*combo) for combo in combinations(block, GROUPS_PER_BLOCK - 2))
        )

    def build_signatures(group_hashes: Column) -> Column:
        offsets = sequence(lit(0), num_groups - 1, lit(GROUPS_PER_BLOCK))
        return flatten(
            transform(offsets, lambda offset: hash_block(group_hashes, offset))
        )

    word_hashes = sort_array(
        transform(ascii_words(col("title")), lambda word: xxhash64(word))
    )
    group_ids = sequence(lit(0), num_groups - 1)
    by_group = let(
        word_hashes,
        lambda hashes: transform(group_ids, lambda n: hash_group(hashes, n)),
    )
    return when(num_blocks > 0, let(by_group, build_signatures)).otherwise(
        array(lit(0))
    )


def _title_struct(name: str) -> Column:
    return struct("size", "title").alias(name)


def _join_candidates(larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """Join the two sides on their shared columns, with the larger title as ``one``."""
    keys = [column for column in larger.columns if column in smaller.columns]
    return many_to_many_join(larger, smaller, keys, ["one"]).where(
        col("one") > col("other")
    )


def _with_common(pairs: DataFrame) -> DataFrame:
    shared = array_intersect(
        ascii_words(col("one.title")), ascii_words(col("other.title"))
    )
    return pairs.withColumn("common", evaluate_once(F.size(shared)))


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether a pair sharing ``overlap`` words meets the Jaccard threshold."""
    union_size = col("one.size") + col("other.size") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _floor_multiply(count: Column, factor: Fraction) -> Column:
    """Return ``floor(count * factor)``, avoiding floating-point rounding error in ``factor``."""
    return floor(count * factor.numerator / factor.denominator).cast("int")
