"""Vectorized NumPy and Arrow helpers for tasks that process batches of text.

Ragged arrays are stored flat with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert the sizes of consecutive lists to offsets."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    result = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.diff(offsets) > 0
    result[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in at least one range ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def adjacent_duplicate_mask(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of rows equal to an adjacent row, given the output of :func:`run_starts`."""
    return ~(is_start & np.roll(is_start, -1))


def find_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and the first occurrence of each key."""
    order = np.argsort(keys)
    is_start = run_starts(keys[order])
    is_duplicate = np.empty_like(is_start)
    is_first = np.zeros_like(is_start)
    is_duplicate[order] = adjacent_duplicate_mask(is_start)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_start))] = True
    return is_duplicate, is_first


def sum_by_key(keys, weights: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct keys and their summed integer weights, or their counts if unweighted."""
    encoded = pc.dictionary_encode(keys)
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), weights).astype(
        np.int64
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert :func:`to_flat_bytes`; ``data_type`` is ``pa.string()`` or ``pa.binary()``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
