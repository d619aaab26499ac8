"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open ranges."""
    coverage = np.zeros(size + 1, np.int32)
    np.add.at(coverage, starts, np.int32(1))
    np.add.at(coverage, ends, np.int32(-1))
    return np.cumsum(coverage, out=coverage)[:-1] > 0


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Sum each row's elements, which may be vectors. An empty row sums to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the distinct tuples of `keys` as integer codes, in sorted order.

    Returns each element's code, and the index of each code's first occurrence.
    """
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    is_group_start = np.arange(len(order)) == 0
    for key in keys:
        sorted_key = key[order]
        is_group_start[1:] |= sorted_key[1:] != sorted_key[:-1]
    codes = np.empty(len(order), np.int32)
    codes[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return codes, np.minimum.reduceat(order, np.flatnonzero(is_group_start))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack the raw bytes of each row's elements into one Arrow binary value."""
    buffers = (offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `to_binary_array` output into values and offsets. Nulls become empty rows."""
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = blobs.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
