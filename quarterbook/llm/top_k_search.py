"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and the corpus into shards. Each task multiplies one block
by one shard, tile by tile, and selects the top k per query without a full sort. The per-shard lists
are then combined by tree aggregation, so no task holds more than ``fan_in`` lists for one query.
Nothing is broadcast or collected, so both sides can be arbitrarily large.

Edge cases: a row is dropped if its id or vector is null, or if a component is null, NaN or
infinite. Duplicate ids are deduplicated. Shorter vectors are zero-padded. Ties are broken in favor
of the smaller id. Integer vectors give exact integer scores, clamped to the ``bigint`` range. If
either side is empty, so is the result. Other columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quarterbook.llm.arrays import to_list_array, from_list_array, lengths_to_offsets
from quarterbook.llm.corpus import deduplicate_by_id

# Number of scores a task holds in memory at a time.
SCORES_PER_TILE = 1 << 20


def is_valid_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are non-null and finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or return null for an invalid vector."""
    floored = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    return F.when(is_valid_vector(vector), floored)


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` corpus rows of each query.

    Both sides need ``vec_id`` and ``embedding``. Blocks and shards hold about ``block_rows`` rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, corpus = _prepare_vectors(queries, numeric_type), _prepare_vectors(
        corpus, numeric_type
    )
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, corpus)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    candidates = (
        _replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(_replicate_and_group(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            search,
            f"query_id bigint, shard int, best array<struct<cost: {numeric_type}, id: bigint>>",
        )
    )
    while num_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
        candidates = candidates.groupBy("query_id", parent_shard).agg(
            merged.alias("best")
        )
        num_shards = math.ceil(num_shards / fan_in)
    return candidates.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("vec_id"),
        (0 - F.col("col.cost")).alias("score"),
    )


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    return deduplicate_by_id(typed_df, "vec_id")


def _replicate_and_group(
    df: DataFrame, hash_col: str, num_buckets: int, replica_col: str, num_replicas: int
):
    """Hash valid rows into buckets, replicate them to each bucket of the other side, and group."""
    valid_df = df.filter(is_valid_vector(F.col("embedding")))
    return valid_df.select(
        "vec_id",
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias(hash_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    ).groupBy("block", "shard")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top ``k`` in one shard as ascending ``(cost, id)``; cost = -score."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    left, right = _to_aligned_matrices(block["embedding"], shard["embedding"])
    # Fetch one extra candidate when excluding self-matches, since the query may be among them.
    num_candidates = min(k + exclude_self, len(corpus_ids))
    indices = np.empty((len(left), num_candidates), np.int64)
    costs = np.empty((len(left), num_candidates), left.dtype)
    tile_rows = max(1, SCORES_PER_TILE // max(1, len(corpus_ids)))
    for start in range(0, len(left) if num_candidates else 0, tile_rows):
        tile = slice(start, start + tile_rows)
        indices[tile], costs[tile] = _select_lowest_costs(
            -_inner_products(left[tile], right), num_candidates
        )

    mask = (corpus_ids[indices] != query_ids[:, None]) | (not exclude_self)
    mask &= mask.cumsum(axis=1) <= k
    matches = pa.StructArray.from_arrays(
        [costs[mask], corpus_ids[indices[mask]]], ["cost", "id"]
    )
    top_k_lists = to_list_array(matches, lengths_to_offsets(mask.sum(axis=1)))
    return pa.table(
        {"query_id": query_ids, "shard": block["shard"], "best": top_k_lists}
    )


def _to_aligned_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, truncated or zero-padded to a common width.

    Truncation does not change the inner products: beyond that width, one side is all zeros.
    """
    flattened = [from_list_array(column) for column in columns]
    width = min(np.diff(offsets).max(initial=0) for _, offsets in flattened)
    matrices = []
    for values, offsets in flattened:
        indices = offsets[:-1, None] + np.arange(width)
        matrices.append(
            np.where(indices < offsets[1:, None], values.take(indices, mode="clip"), 0)
        )
    return matrices


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, multiplying integers as doubles whenever that is exact."""
    left_floats = left.astype(float, copy=False)
    right_floats = right.astype(float, copy=False)
    if left.dtype.kind == "f":
        return np.nan_to_num(left_floats @ right_floats.T)
    bounds = np.abs(left_floats).sum(axis=1).max() * np.abs(right_floats).max(
        axis=1, initial=0
    )
    needs_exact = bounds >= 2.0**53
    right_floats[needs_exact] = 0
    scores = (left_floats @ right_floats.T).astype(np.int64)
    if needs_exact.any():
        exact_scores = left.astype(object) @ right[needs_exact].astype(object).T
        scores[:, needs_exact] = np.clip(exact_scores, 1 - 2**63, 2**63 - 1)
    return scores


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` lowest costs, breaking ties by index."""
    cutoff = np.partition(costs, k - 1, axis=1)[:, k - 1, None]
    below, tied = costs < cutoff, costs == cutoff
    remaining = k - below.sum(axis=1, keepdims=True)
    selected = below | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    indices = np.nonzero(selected)[1].reshape(-1, k)
    values = costs[selected].reshape(-1, k)
    order = np.argsort(values, axis=1, kind="stable")
    return np.take_along_axis(indices, order, 1), np.take_along_axis(values, order, 1)
