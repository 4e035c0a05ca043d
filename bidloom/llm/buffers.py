"""Convert between Arrow binary columns and flat NumPy arrays without creating per-row Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def to_buffer(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a non-null string or binary column to (values, offsets). Row i spans offsets i to i + 1."""
    binary = column.cast(pa.large_binary())
    array = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def from_buffer(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. This is the inverse of `to_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
