"""Helpers for ragged arrays: variable-length rows stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def covering_windows(
    lengths: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cover each row with sliding windows; return per-row counts and row-relative window starts.

    The last window is aligned to the end of the row. A row shorter than `size` has one window.
    """
    last_start = np.maximum(lengths - size, 0)
    counts = -(-last_start // stride) + 1
    return counts, np.minimum(
        expand_ranges(0, counts) * stride, np.repeat(last_start, counts)
    )


def to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Cast a string or binary column to one binary array, replacing nulls with empty bytes."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data buffer viewed as `dtype`, and its row offsets."""
    column = to_binary_array(column)
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from flat values and row offsets. The inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def build_list_array(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` has each value's row and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)), values
    )
