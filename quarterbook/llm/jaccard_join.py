"""Exact Jaccard similarity self-join on word n-grams, using a blocked sparse matrix product.

If ``A`` is the document-by-shingle incidence matrix, ``A @ A.T`` holds all intersection sizes. The
product is computed only for candidates that pass filters derived from the set sizes:

1. Identical shingle sets are deduplicated into one row with a copy count.
2. ``A`` is shuffled by column. Columns that occur in only one document are dropped, and identical
   columns are merged into one weighted column. Hot columns stay partitioned by row to avoid skew.
3. The remaining cells are shuffled by row and prefix filtered. Two matching sets must share one of
   the rarest ``size - ceil(threshold * size) + 1`` shingles of each, so rows with no shared shingle
   in that prefix are dropped. The other rows get one blocking key per prefix shingle, derived from
   the minimum id of the documents that contain it.
4. Each block is split into tiles of bounded size, which are multiplied independently. A tile emits
   link counts and one edge per document rather than every matching pair.

Shingles are compared by 64-bit hash. Matrix cells are shuffled in packed binary batches rather
than one per Spark row.

Edge cases: a null text or one without words has an empty set and matches nothing. A text with
fewer than ``n`` words has one shingle. Long texts are not truncated. Rows with a null id are
dropped, and duplicate ids count once. Empty input gives an empty result. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import (
    to_list_array,
    segment_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    split_text_batches,
)
from quarterbook.llm.cell_packs import pack, unpack_records
from quarterbook.llm.corpus import deduplicate_by_id
from quarterbook.llm.sparse_product import tile_links
from quarterbook.llm.words import shingle_sets, split_words
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import lookup_join
from quarterbook.partitioning import get_shuffle_partitions
from quarterbook.sources.workspace import materialize

# Approximate number of matrix cells a task holds in memory: per shuffle group, and per tile side.
CELLS_PER_GROUP = 1 << 21
CELLS_PER_PART = 1 << 19
# Tiles with fewer rows per side cost more to shuffle than to multiply.
MIN_TILE_ROWS = 64
# A shingle is hot if it occurs in at least this many sampled documents.
HOT_SHINGLE_MIN_COUNT = 16
# Maximum number of hot shingles sent to the tasks. Any others are shuffled like regular shingles.
MAX_HOT_SHINGLES = 1 << 20

_PRIME = 2**31 - 1
_CELL_DTYPE = np.dtype([("shingle", "<i8"), ("id", "<i8")])
_SHARED_CELL_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("column", "<i4"),
        ("weight", "<i4"),
        ("block", "<i4"),
        ("frequency", "i1"),
    ]
)


def cluster_by_jaccard(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 512,
    hot_rows: int = 65_536,
) -> DataFrame:
    """Cluster documents and return ``n_shingles``, ``component_id`` and ``n_links`` for each.

    A document's shingle set is the distinct word ``n``-grams of its ASCII-lowercased text. Two
    documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the minimum id in the connected component, and ``n_links`` counts directly linked documents.

    The other arguments affect only the execution plan: tiles have about ``tile_rows`` rows per
    side, and shingles in more than about ``hot_rows`` documents stay distributed across all tasks.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    sample_stride = max(1, hot_rows // HOT_SHINGLE_MIN_COUNT)
    sets = materialize(_summarize_shingle_sets(texts, n, sample_stride), "shingle-sets")
    distinct_sets = materialize(
        sets.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    num_cells = sets.agg(F.sum("size")).first()[0] or 0
    num_groups = max(
        get_shuffle_partitions(docs), math.ceil(num_cells / CELLS_PER_GROUP)
    )
    shared_cells = _build_shared_columns(
        texts, n, _find_hot_shingles(sets, sample_stride), num_groups
    )
    candidates = materialize(
        _select_candidate_rows(shared_cells, distinct_sets, min_jaccard, num_groups),
        "candidate-rows",
    )
    links = materialize(
        _multiply_blocks(candidates, min_jaccard, tile_rows), "tile-links"
    )

    components = connected_components(links.select("doc_id", "root")).toDF(
        "doc_id", "component"
    )
    clusters = (
        distinct_sets.join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .join(components, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
        )
    )
    return lookup_join(sets, clusters, ["digest"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.zeroifnull("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, with all its columns."""
    canonical_ids = (
        cluster_by_jaccard(docs, n, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs).join(canonical_ids, "doc_id", "left_semi")


def _extract_shingles(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(batch["text"])), n)


def _summarize_shingle_sets(texts: DataFrame, n: int, sample_stride: int) -> DataFrame:
    """Return each shingle set's size and 128-bit digest, plus the shingles of sampled documents.

    About one in ``sample_stride`` documents is sampled.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = _extract_shingles(batch, n)
            sizes = np.diff(offsets)
            is_sampled = splitmix64(batch["doc_id"].to_numpy()) % sample_stride == 0
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            sample = to_list_array(
                shingles[np.repeat(is_sampled, sizes)],
                lengths_to_offsets(sizes * is_sampled),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": digests,
                    "sighted": sample,
                }
            )

    schema = "doc_id bigint, size bigint, digest binary, sighted array<bigint>"
    return texts.mapInArrow(summarize_batches, schema)


def _find_hot_shingles(sets: DataFrame, sample_stride: int) -> pa.Table:
    """Return the most frequent shingles, sorted by hash.

    Each has its estimated document frequency and the minimum id of the sampled documents that
    contain it. Sampling error does not affect the join's result, because prefix filtering only
    needs a consistent ordering of the columns.
    """
    return (
        sets.select("doc_id", F.explode("sighted").alias("shingle"))
        .groupBy("shingle")
        .agg(
            (F.count("*") * sample_stride).alias("holders"),
            F.min("doc_id").alias("first"),
        )
        .filter(F.col("holders") >= HOT_SHINGLE_MIN_COUNT * sample_stride)
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )


def _build_shared_columns(
    texts: DataFrame, n: int, hot_table: pa.Table, num_groups: int
) -> DataFrame:
    """Return the cells of the columns shared by multiple documents, packed by row group."""
    hot_shingles, hot_doc_freqs, hot_min_ids = (
        column.to_numpy() for column in hot_table.columns
    )

    def find_hot_indices(shingles: np.ndarray) -> np.ndarray:
        if not len(hot_shingles):
            return np.full(len(shingles), -1)
        indices = np.searchsorted(hot_shingles, shingles)
        return np.where(
            hot_shingles.take(indices, mode="clip") == shingles, indices, -1
        )

    def partition_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = _extract_shingles(batch, n)
            ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            group_ids = shingles % num_groups
            is_hot = find_hot_indices(shingles) >= 0
            group_ids[is_hot] = -1 - _hash_to_row_group(ids[is_hot], num_groups)
            yield pack(group_ids, _CELL_DTYPE, shingle=shingles, id=ids)

    def reduce_columns(packs: pa.Table) -> pa.Table:
        source_group = packs["group"][0].as_py()
        cells, _ = unpack_records(packs["cells"], _CELL_DTYPE)
        shingles, ids = cells["shingle"], cells["id"]
        if source_group < 0:
            columns = find_hot_indices(shingles)
            doc_freqs = hot_doc_freqs
            min_ids = hot_min_ids
            weights = np.ones(len(doc_freqs))
        else:
            ids, columns, weights, doc_freqs, min_ids = _deduplicate_columns(
                shingles, ids
            )
        # Sorted ids compress far better in the shuffle.
        order = np.argsort(ids)
        ids, columns = ids[order], columns[order]
        packed = pack(
            _hash_to_row_group(ids, num_groups),
            _SHARED_CELL_DTYPE,
            id=ids,
            column=columns,
            weight=weights[columns],
            block=min_ids[columns] % _PRIME,
            frequency=np.log2(doc_freqs[columns]),
        )
        return pa.table(packed).append_column(
            "origin", [np.full(len(packed), max(source_group, -1))]
        )

    return (
        texts.mapInArrow(partition_cells, "group int, cells binary")
        .repartitionById(get_shuffle_partitions(texts), "group")
        .groupBy("group")
        .applyInArrow(reduce_columns, "group int, cells binary, origin bigint")
    )


def _deduplicate_columns(
    shingles: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop columns that occur in only one document and merge identical columns.

    Returns the document id and column index of each remaining cell, followed by each column's
    weight (the number of shingles merged into it), document frequency and minimum document id.
    """
    order = np.argsort(shingles)
    offsets = run_offsets(shingles[order])
    doc_freqs = np.diff(offsets)
    starts = offsets[:-1][doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    ids = ids[order[concat_ranges(starts, doc_freqs)]]
    offsets = lengths_to_offsets(doc_freqs)
    signatures = segment_sums(splitmix64(ids), offsets)
    _, unique_idx, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    ids = ids[concat_ranges(offsets[unique_idx], doc_freqs[unique_idx])]
    offsets = lengths_to_offsets(doc_freqs[unique_idx])
    return (
        ids,
        offsets_to_parent_indices(offsets),
        weights,
        doc_freqs[unique_idx],
        np.minimum.reduceat(ids, offsets[:-1]),
    )


def _select_candidate_rows(
    shared_cells: DataFrame,
    distinct_sets: DataFrame,
    min_jaccard: Fraction,
    num_groups: int,
) -> DataFrame:
    """Return the rows that pass the prefix filter, each with its blocking keys."""

    def build_candidate_rows(packs: pa.Table, sets: pa.Table) -> pa.Table:
        sets = sets.select(["doc_id", "size", "copies"])
        cells, counts = unpack_records(packs["cells"], _SHARED_CELL_DTYPE)
        rows = pc.index_in(cells["id"].copy(), sets["doc_id"]).fill_null(-1).to_numpy()
        sizes = sets["size"].to_numpy()
        min_overlap = -(-sizes * min_jaccard.numerator // min_jaccard.denominator)
        # How many of a row's shared shingles a match may lack. Exact duplicates have row index -1.
        slack = np.bincount(rows + 1, cells["weight"], len(sizes) + 1)[1:] - min_overlap
        cell_idx = np.flatnonzero(np.append(slack, -1)[rows] >= 0)
        cell_idx = cell_idx[
            np.lexsort(
                (cells["block"][cell_idx], cells["frequency"][cell_idx], rows[cell_idx])
            )
        ]
        rows, cells = rows[cell_idx], cells[cell_idx]
        columns = (
            np.repeat(packs["origin"].to_numpy() << 32, counts)[cell_idx]
            + cells["column"]
        )
        offsets = run_offsets(rows)
        cum_weights = lengths_to_offsets(cells["weight"])
        in_prefix = (
            cum_weights[:-1] - cum_weights[offsets][offsets_to_parent_indices(offsets)]
            <= slack[rows]
        )
        member_rows, blocks = np.unique(
            [rows[in_prefix], cells["block"][in_prefix]], axis=1
        )
        return (
            sets.take(rows[offsets[:-1]])
            .append_column("blocks", to_list_array(blocks, run_offsets(member_rows)))
            .append_column("columns", to_list_array(columns, offsets))
            .append_column("weights", to_list_array(cells["weight"].copy(), offsets))
        )

    row_group = _hash_to_row_group(F.col("doc_id"), num_groups).cast("int")
    sets = distinct_sets.drop("digest").withColumn("group", row_group)
    return (
        shared_cells.groupBy("group")
        .cogroup(sets.groupBy("group"))
        .applyInArrow(
            build_candidate_rows,
            "doc_id bigint, size bigint, copies bigint, "
            "blocks array<int>, columns array<bigint>, weights array<int>",
        )
    )


def _multiply_blocks(
    candidates: DataFrame, min_jaccard: Fraction, tile_rows: int
) -> DataFrame:
    """Return ``(doc_id, root, links)`` per tile: a (``low``, ``high``) pair of a block's parts."""
    return (
        candidates.drop("blocks")
        .join(_assign_rows_to_blocks(candidates, min_jaccard, tile_rows), "doc_id")
        .select("*", F.col("places.block").alias("blocks"), F.inline("places"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "facing"), "high": F.greatest("part", "facing")}
        )
        .drop("places", "parts", "facing")
        .groupBy("block", "low", "high")
        .applyInArrow(
            lambda tile: tile_links(tile, min_jaccard),
            "doc_id bigint, root bigint, links bigint",
        )
    )


def _assign_rows_to_blocks(
    candidates: DataFrame, min_jaccard: Fraction, tile_rows: int
) -> DataFrame:
    """Return each row's ``places``: the blocks it shares with other rows, with their part counts.

    A length filter keeps a row in a block only if the block has another row of compatible size.
    Near duplicates co-occur in many blocks, so co-occurring rows are then reassigned together to
    the minimum block id among them. This loses no pairs and leaves most rows in a single block.
    """
    # Size bands are wide enough that matching sets fall in the same band or in adjacent ones.
    size_band = F.floor(F.log(1.01 / min_jaccard, "size"))
    members = candidates.withColumn(
        "band", F.explode(F.array(size_band, size_band + 1))
    ).select(
        "doc_id",
        F.size("weights").alias("cells"),
        F.array_min("blocks").alias("least"),
        F.explode("blocks").alias("old"),
        "band",
    )
    block_mapping = (
        members.groupBy("old", "band")
        .agg(F.min("least").alias("block"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = lookup_join(members, block_mapping, ["old", "band"], "inner")
    members = materialize(
        members.select("doc_id", "cells", "block").distinct(), "block-members"
    )
    blocks = _partition_blocks(members, tile_rows)
    return (
        lookup_join(members, blocks, ["block"], "inner")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("block", "parts")).alias("places"))
    )


def _partition_blocks(members: DataFrame, tile_rows: int) -> DataFrame:
    """Choose each block's number of ``parts`` to bound tile size and balance load across tasks."""
    num_rows = F.col("rows")
    blocks = members.groupBy("block").agg(
        F.count("*").alias("rows"), F.sum("cells").alias("cells")
    )
    work_share = F.pow(num_rows, 2) / blocks.agg(F.sum(F.pow(num_rows, 2))).scalar()
    balanced_parts = F.least(
        F.sqrt(4 * get_shuffle_partitions(members) * work_share),
        num_rows / MIN_TILE_ROWS,
    )
    num_parts = F.ceil(
        F.greatest(
            num_rows / tile_rows, F.col("cells") / CELLS_PER_PART, balanced_parts
        )
    )
    return blocks.select("block", F.least(num_parts, num_rows).alias("parts"))


def _hash_to_row_group(ids, num_groups: int):
    """Hash ids to row groups, with identical results for a Spark column and a NumPy array."""
    return (ids % _PRIME + _PRIME) * 1_103_515_245 % _PRIME % num_groups
