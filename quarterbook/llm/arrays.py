"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus list offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so tasks process slices of this size.
SLICE_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``values`` by row index into a matrix with ``num_rows`` rows."""
    width = values.shape[-1]
    flat_indices = (
        np.arange(num_rows * width).reshape(num_rows, width).take(row_indices, axis=0)
    )
    return np.bincount(flat_indices.ravel(), values.ravel(), num_rows * width).reshape(
        num_rows, width
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices, each exceeding ``target_size`` by less than its last item's size."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, stop)


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            yield batch[row_slice]
    # The worker may now sit idle alongside others, and Arrow's pool would retain its peak memory.
    pa.default_memory_pool().release_unused()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the offsets of an Arrow list column, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list column."""
    return pc.list_flatten(lists).to_numpy(), list_offsets(lists)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)
