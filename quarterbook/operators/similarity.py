"""Exact near-duplicate name detection without an all-pairs comparison.

This is a prefix-filter join on sets of trigrams (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008; Wang et al., "Can We Beat the Prefix Filtering?", 2012). With each set
sorted by ascending trigram frequency, two similar sets must share two trigrams in their prefixes.
Only those names are compared, so legal suffixes and other common words, which make up half of a
typical name, never produce a candidate pair. A bitmap per name (Sandes et al., "Bitmap Filter",
2017) then prunes nearly all false positives within the join itself.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName
from quarterbook.operators.joins import salted_many_to_many_join
from quarterbook.sources.workspace import materialize

NGRAM_SIZE = 3
# The number of trigram pairs is quadratic in set size, so larger sets join on single trigrams.
MAX_PAIR_SIGNATURE_SET_SIZE = 100
# Stops floating-point error from pushing a product like 0.8 * 35 past its exact integer value.
_TOLERANCE = 1e-9


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to uppercase ASCII letters and digits, without accents or punctuation."""

    @F.pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    unaccented = F.regexp_replace(decompose(name), r"\p{M}", "")
    return F.trim(F.regexp_replace(F.upper(unaccented), "[^A-Z0-9]+", " "))


def find_similar_names(
    df: DataFrame, name_column: str, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of distinct normalized names with trigram Jaccard index >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    raw_names = df.select(name_column).dropna().distinct()
    names = raw_names.select(normalize_name(name_column).alias("name")).distinct()
    trigram_sets = materialize(
        _build_trigram_sets(materialize(names, "names")), "trigram-sets"
    )

    def join_trigrams(pairs: DataFrame, side: str) -> DataFrame:
        lookup = trigram_sets.select("name", "grams").toDF(
            f"name_{side}", f"grams_{side}"
        )
        return pairs.join(lookup, f"name_{side}")

    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = overlap / (F.size("grams_a") + F.size("grams_b") - overlap)
    return (
        join_trigrams(
            join_trigrams(_generate_candidate_pairs(trigram_sets, threshold), "a"), "b"
        )
        .select("name_a", "name_b", similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def _build_trigram_sets(names: DataFrame) -> DataFrame:
    """Build each name's distinct trigrams (rarest first) and ``bitmap``, skipping short names."""
    positions = F.sequence(F.lit(1), F.length("name") - NGRAM_SIZE + 1)
    trigram_array = F.transform(
        positions, lambda pos: F.substr("name", pos, F.lit(NGRAM_SIZE))
    )
    trigrams = names.where(F.length("name") >= NGRAM_SIZE).withColumn(
        "gram", F.explode(F.array_distinct(trigram_array))
    )
    # Safe to broadcast: normalized names use 37 characters, so there are at most 50,653 trigrams.
    frequencies = F.broadcast(trigrams.groupBy("gram").count())
    sorted_trigrams = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    bitmap = F.bit_xor(F.expr("shiftleft(1L, pmod(hash(gram), 64))"))
    return (
        trigrams.join(frequencies, "gram")
        .groupBy("name")
        .agg(sorted_trigrams.alias("grams"), bitmap.alias("bitmap"))
    )


def _generate_candidate_pairs(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a prefix signature and can still reach the required overlap."""
    # Sets of sizes a <= b need an overlap of at least threshold * b and overlap_ratio * (a + b).
    overlap_ratio = threshold / (1 + threshold)
    # Size bands are wide enough that the larger set is in the smaller set's band or the next one.
    band = F.floor(F.log(1.01 / threshold, "set.size"))
    smaller = _generate_prefix_signatures(
        trigram_sets, 2 * overlap_ratio, threshold
    ).select(
        "signature",
        F.explode(F.array(band, band + 1)).alias("band"),
        F.col("set").alias("a"),
    )
    larger = _generate_prefix_signatures(trigram_sets, threshold, threshold).select(
        "signature", band.alias("band"), F.col("set").alias("b")
    )
    smaller, larger = (materialize(side, "signatures") for side in (smaller, larger))
    total_size = F.col("a.size") + F.col("b.size")
    # Each differing bit implies a trigram that is in only one of the two sets.
    bitmap_bound = (
        total_size - F.bit_count(F.col("a.bitmap").bitwiseXOR(F.col("b.bitmap")))
    ) / 2
    max_overlap = F.least("a.possible_overlap", "b.possible_overlap", bitmap_bound)
    return (
        salted_many_to_many_join(larger, smaller, ["signature", "band"])
        .where(max_overlap >= overlap_ratio * total_size - _TOLERANCE)
        .where(F.struct("a.size", "a.name") < F.struct("b.size", "b.name"))
        .select(
            F.least("a.name", "b.name").alias("name_a"),
            F.greatest("a.name", "b.name").alias("name_b"),
        )
        .distinct()
    )


def _generate_prefix_signatures(
    trigram_sets: DataFrame, overlap_ratio: float, threshold: float
) -> DataFrame:
    """Hash each trigram pair that could be a set's first two matches, given ``overlap_ratio``.

    If a matching set could be too large for pair signatures, or could share only one trigram, the
    set also emits single-trigram signatures, encoded as a trigram paired with itself.
    """
    size = F.size("grams")
    first = F.col("first")
    second = F.col("second")
    max_unmatched = size - F.ceil(size * overlap_ratio - _TOLERANCE).cast("int")
    emit_singles = (size * threshold <= 1 + _TOLERANCE) | (
        size > MAX_PAIR_SIGNATURE_SET_SIZE * threshold
    )
    max_second = F.when(
        size <= MAX_PAIR_SIGNATURE_SET_SIZE, F.least(max_unmatched + 1, size - 1)
    ).otherwise(first)
    max_overlap = size - second + (first < second).cast("int")
    set_metadata = F.struct(
        "name", "bitmap", size.alias("size"), max_overlap.alias("possible_overlap")
    )
    return (
        trigram_sets.withColumn("first", F.explode(F.sequence(F.lit(0), max_unmatched)))
        .withColumn("second", F.explode(F.sequence(first, max_second)))
        .where((first < second) | emit_singles)
        .select(
            F.xxhash64(F.col("grams")[first], F.col("grams")[second]).alias(
                "signature"
            ),
            set_metadata.alias("set"),
        )
    )
