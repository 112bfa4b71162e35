"""Pack many small records into one binary value per shuffle key instead of one row per record.

Each value is stored as byte planes: the first byte of every record, then the second, and so on.
The high bytes of IDs and counts then form long runs that compress well during the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets


def pack(
    group_ids: np.ndarray, record_dtype: np.dtype, **fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one ``(group, cells)`` row per group, preserving order within groups."""
    # NumPy uses radix sort for narrow integer types, which is several times faster.
    sort_dtype = np.min_scalar_type(-1 - np.abs(group_ids).max(initial=0))
    order = np.argsort(group_ids.astype(sort_dtype), kind="stable")
    offsets = run_offsets(group_ids[order]).astype(np.int32)
    records = np.empty(len(order), record_dtype)
    for name, values in fields.items():
        records[name] = values[order]
    byte_planes = records.view(np.uint8).reshape(-1, record_dtype.itemsize).T.copy()
    grouped_planes = (
        pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(plane)],
        )
        for plane in byte_planes
    )
    packed = pc.binary_join_element_wise(*grouped_planes, b"")
    return pa.record_batch(
        {"group": group_ids[order[offsets[:-1]]].astype(np.int32), "cells": packed}
    )


def unpack_records(
    packed: pa.ChunkedArray, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values, returning all records and the record count of each value."""
    counts = pc.binary_length(packed).to_numpy() // record_dtype.itemsize
    buffer = np.frombuffer(b"".join(packed.to_numpy()), np.uint8)
    byte_indices = concat_ranges(
        lengths_to_offsets(counts)[:-1] * record_dtype.itemsize, counts
    )
    strides = np.repeat(counts, counts)
    records = np.empty(len(byte_indices), record_dtype)
    for plane in records.view(np.uint8).reshape(-1, record_dtype.itemsize).T:
        plane[:] = buffer.take(byte_indices)
        byte_indices += strides
    return records, counts
