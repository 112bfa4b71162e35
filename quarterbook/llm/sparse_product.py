"""Compute one tile of the product of a document-shingle matrix with its transpose."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Columns are multiplied in panels of this width to bound the memory used per tile.
PANEL_COLUMNS = 256
# Approximate number of dense multiply-adds that take as long as one sparse multiply-add.
DENSE_SPEEDUP = 100


class Entries(NamedTuple):
    """A sparse matrix in COO format. Each column represents ``weights`` identical columns."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Entries":
        """Return the entries selected by an index array, mask or slice."""
        return Entries(*(field[selection] for field in self))

    def of_rows(self, rows: np.ndarray, num_rows: int) -> "Entries":
        """Return the submatrix of the given ``rows``, reindexed from 0."""
        row_mapping = np.full(num_rows, -1)
        row_mapping[rows] = np.arange(len(rows))
        reindexed = self._replace(rows=row_mapping[self.rows])
        return reindexed.take(reindexed.rows >= 0)


def tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find similar pairs between two parts of a block and return one row per matched document.

    ``links`` counts its neighbors, including exact duplicates, and ``root`` is the minimum id in
    its connected component. A pair that shares several blocks is counted only in the first one.
    """
    ids, sizes, copies, parts = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies", "part")
    )
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    left, right = np.flatnonzero(parts == low), np.flatnonzero(parts == high)

    def count_overlaps(matrix: Entries) -> np.ndarray:
        sides = (matrix.of_rows(side, len(ids)) for side in (left, right))
        return compute_overlap_counts(*sides, (len(left), len(right)))

    def meets_threshold(overlaps: np.ndarray) -> np.ndarray:
        unions = np.add.outer(sizes[left], sizes[right]) - overlaps
        return overlaps * threshold.denominator >= unions * threshold.numerator

    # Size filter: the overlap cannot exceed the smaller set, so prune pairs of dissimilar sizes.
    pairs = meets_threshold(np.minimum.outer(sizes[left], sizes[right]))
    if low == high:
        pairs &= np.less.outer(left, right)
    blocks, offsets = from_list_array(tile["blocks"])
    pairs &= (
        count_overlaps(
            Entries(offsets_to_parent_indices(offsets), blocks, blocks < block).take(
                blocks < block
            )
        )
        == 0
    )

    left_mask = pairs.any(axis=1)
    right_mask = pairs.any(axis=0)
    left, right, pairs = (
        left[left_mask],
        right[right_mask],
        pairs[left_mask][:, right_mask],
    )
    columns, offsets = from_list_array(tile["columns"])
    incidence = Entries(
        offsets_to_parent_indices(offsets), columns, from_list_array(tile["weights"])[0]
    )
    left_matches, right_matches = np.nonzero(
        pairs & meets_threshold(count_overlaps(incidence))
    )

    src = np.concatenate([left[left_matches], right[right_matches]])
    dst = np.concatenate([right[right_matches], left[left_matches]])
    links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    roots = _find_component_roots(ids, src, dst)
    return pa.table({"doc_id": ids, "root": roots, "links": links}).filter(links > 0)


def compute_overlap_counts(
    left: Entries, right: Entries, shape: tuple[int, int]
) -> np.ndarray:
    """Return the total weight of the shared columns for every pair of left and right rows.

    Columns are sorted by the number of pairs they contribute to. Sparse panels are accumulated
    pair by pair, and dense panels use a dense matrix multiplication.
    """
    counts = np.zeros(shape)
    column_ids, codes = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.columns)])
    pair_counts = np.bincount(left_codes, minlength=len(column_ids))
    pair_counts *= np.bincount(right_codes, minlength=len(column_ids))
    order = np.argsort(-pair_counts)
    ranks = np.argsort(order)
    left, left_offsets = _sort_by_column(left, ranks[left_codes], len(column_ids))
    right, right_offsets = _sort_by_column(right, ranks[right_codes], len(column_ids))

    num_shared = np.count_nonzero(pair_counts)
    for start in range(0, num_shared, PANEL_COLUMNS):
        stop = min(start + PANEL_COLUMNS, num_shared)
        left_panel = left.take(slice(left_offsets[start], left_offsets[stop]))
        if pair_counts[order[start:stop]].sum() * DENSE_SPEEDUP > counts.size * (
            stop - start
        ):
            right_panel = right.take(slice(right_offsets[start], right_offsets[stop]))
            left_dense = np.zeros((shape[0], stop - start))
            right_dense = np.zeros((stop - start, shape[1]))
            left_dense[left_panel.rows, left_panel.columns - start] = left_panel.weights
            right_dense[right_panel.columns - start, right_panel.rows] = 1
            counts += left_dense @ right_dense
        else:
            right_starts = right_offsets[left_panel.columns]
            match_counts = right_offsets[left_panel.columns + 1] - right_starts
            flat_indices = np.repeat(left_panel.rows * shape[1], match_counts)
            flat_indices += right.rows[concat_ranges(right_starts, match_counts)]
            np.add.at(
                counts.reshape(-1),
                flat_indices,
                np.repeat(left_panel.weights.astype(float), match_counts),
            )
    return counts.astype(np.int64)


def _sort_by_column(
    matrix: Entries, columns: np.ndarray, num_columns: int
) -> tuple[Entries, np.ndarray]:
    """Assign new column indices, sort by them, and return the matrix and its column offsets."""
    sorted_matrix = matrix._replace(columns=columns).take(np.argsort(columns))
    return sorted_matrix, lengths_to_offsets(
        np.bincount(columns, minlength=num_columns)
    )


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots
