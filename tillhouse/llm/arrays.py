"""NumPy and Arrow helpers for ragged arrays.

A ragged array is a flat array plus *bounds*: segment `i` is `flat[bounds[i]:bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    nonempty_ids = np.flatnonzero(np.diff(bounds))
    nonempty_sums = np.add.reduceat(values, bounds[nonempty_ids], axis=0)
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_ids] = nonempty_sums
    return sums


def segment_count_nonzero(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the non-zero elements in each segment. Faster than a sum for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(mark_run_starts(*keys)), len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def flatten_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and bounds of a list column, treating null lists as empty."""
    return lists.flatten(), sizes_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` into codes and distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def find_first_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by `factorize`."""
    return np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))


def lookup_indices(table: pa.Array, values: pa.Array) -> np.ndarray:
    """Return each value's index in `table`, or -1 if absent. Neither may contain duplicates."""
    matches = pc.index_in(table, value_set=values).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(values), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices
