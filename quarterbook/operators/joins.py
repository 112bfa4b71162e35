"""Join helpers that handle skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import verbatim
from quarterbook.partitioning import fits_broadcast, get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 100_000
PAIRS_PER_SALT_BUCKET = 1_000_000
# A key outside the 10,000 most frequent has under 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

LEFT_PARTITIONABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_HASH_UNSTABLE_TYPES = r"\b(?:map|variant|float|double)\b"


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how, counts=counts)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each hot key of ``facts``, including null, into salt buckets.

    Only the dimension rows of hot keys are replicated, once per bucket. A fact row's salt is
    derived from its values and input partition, so it is deterministic across task retries.

    Detecting hot keys requires a scan of ``facts``, unless ``counts`` provides their ``row_count``
    grouped by ``keys`` or by a superset of those columns.
    """
    if how not in LEFT_PARTITIONABLE_JOIN_TYPES:
        raise ValueError(
            f"A salted join must be one of {LEFT_PARTITIONABLE_JOIN_TYPES}, not {how!r}"
        )
    if counts is None:
        key_counts = _count_rows_per_key(facts, keys)
    else:
        grouped = counts.groupBy(F.xxhash64(*keys).alias("_hash"))
        key_counts = grouped.agg(F.sum("row_count").alias("count"))
    hot_keys = _select_hot_keys(key_counts, F.col("count") / rows_per_slice)
    return _join_with_salt(facts, dimension, keys, how, hot_keys)


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_slice: int = PAIRS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a many-to-many inner join, salting each key according to its output row count."""
    counts = _count_rows_per_key(left, keys).join(
        _count_rows_per_key(right, keys).toDF("_hash", "n"), "_hash"
    )
    hot_keys = _select_hot_keys(counts, F.col("count") / pairs_per_slice * F.col("n"))
    return _join_with_salt(left, right, keys, "inner", hot_keys)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows with a null-safe key match in ``keys_df``, or those without for ``left_anti``."""
    keys_df = keys_df.select([F.col(key).alias(f"_wanted_{key}") for key in keys])
    return df.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys], how
    )


def has_hot_key(df: DataFrame, key: str, max_rows: int) -> Column:
    """Return whether a row's ``key``, including null, has an estimated count above ``max_rows``.

    Scans the key column once in bounded memory. The result is approximate, so use it only to
    control partitioning, never in logic that affects the output.
    """
    key_hash = F.xxhash64(key)
    max_tracked = F.lit(MAX_HOT_KEYS)
    top_keys = df.agg(
        F.call_function("approx_top_k", key_hash, max_tracked, max_tracked)
    ).first()[0]
    return key_hash.isin([value for value, count in top_keys if count > max_rows])


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(F.xxhash64(*keys).alias("_hash")).count()


def _select_hot_keys(counts: DataFrame, required_buckets: Column) -> DataFrame:
    """Return the hashes of the hottest keys and the number of salt buckets for each."""
    num_buckets = F.least(
        F.ceil(required_buckets), F.lit(4 * get_shuffle_partitions(counts))
    ).cast("int")
    return (
        counts.filter(required_buckets > 1)
        .orderBy(required_buckets.desc(), "_hash")
        .limit(MAX_HOT_KEYS)
        .select("_hash", num_buckets.alias("_slices"))
    )


def _join_with_salt(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    num_buckets = F.coalesce("_slices", F.lit(1))

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hash"), "left"
        )

    # Maps cannot be hashed, and floating-point sums may change when recomputed.
    stable_cols = [
        name
        for name, dtype in facts.dtypes
        if not re.search(_HASH_UNSTABLE_TYPES, dtype)
    ]
    salt = (
        F.hash(F.lit(0), *map(verbatim, stable_cols)).cast("long")
        + F.spark_partition_id()
    )
    salt_bucket = F.when(
        num_buckets > 1, F.pmod(salt, num_buckets).cast("int")
    ).otherwise(0)
    salted = with_bucket_count(facts).withColumn("_slice", salt_bucket)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    replicated = with_bucket_count(dimension).withColumn("_slice", all_buckets)
    return (
        salted.drop("_hash", "_slices")
        .join(replicated.drop("_hash", "_slices"), [*keys, "_slice"], how)
        .drop("_slice")
    )
