"""Conversions between Arrow list columns, binary columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().astype(dtype, copy=False).reshape(len(lists), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert an array to an Arrow column with one list, nested if needed, per entry of the first axis."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column


def lists_as_bytes(lists: pa.Array) -> pa.Array:
    """Reinterpret each numeric list as one binary value without copying its elements."""
    elements = lists.flatten().to_numpy()
    buffers = (
        lists.is_valid().buffers()[1],
        _offsets(pc.list_value_length(lists)) * elements.itemsize,
        elements,
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(lists), list(map(pa.py_buffer, buffers))
    ).cast(pa.binary())


def bytes_as_lists(values: pa.Array, dtype: type) -> pa.Array:
    """Reinterpret each binary value as a list of ``dtype``; the inverse of :func:`lists_as_bytes`."""
    _, offsets_buffer, data_buffer = (values := values.cast(pa.binary())).buffers()
    offsets = _offsets(pc.binary_length(values)) // np.dtype(dtype).itemsize
    start_byte = (
        np.frombuffer(offsets_buffer, np.int32, values.offset + 1)[-1]
        if offsets[-1]
        else 0
    )
    elements = np.frombuffer(data_buffer or b"", dtype, offsets[-1], start_byte)
    return pa.ListArray.from_arrays(
        offsets, elements, mask=values.is_null() if values.null_count else None
    )


def _offsets(lengths: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64))
