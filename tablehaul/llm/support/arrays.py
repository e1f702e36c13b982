"""NumPy and Arrow helpers for processing data within a single task.

A ragged array is stored as one flat array plus offsets, ``bounds``: list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Values per block, small enough to stay in the CPU cache between passes.
_CACHE_BLOCK_SIZE = 1 << 15


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    bounds[1:] = lengths
    return np.cumsum(bounds, out=bounds)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def take_or_default(values: np.ndarray, indices: np.ndarray, default) -> np.ndarray:
    """Return ``values[indices]``, using ``default`` where the index is -1."""
    return np.append(values, np.array(default, values.dtype))[indices]


def hash64(values: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Compute well-distributed 64-bit hashes of 64-bit values. Pass a previous hash as ``seed`` to hash a sequence."""
    hashes = values.view(np.uint64) ^ seed
    for start in range(0, len(hashes), _CACHE_BLOCK_SIZE):
        # Constants from the SplitMix64 generator.
        block = hashes[start : start + _CACHE_BLOCK_SIZE]
        block += np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            block ^= block >> np.uint64(shift)
            block *= np.uint64(multiplier)
        block ^= block >> np.uint64(31)
    return hashes


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to bucket indices. ``num_buckets`` must be less than 2**32."""
    scaled = hashes >> np.uint64(32)
    scaled *= np.uint64(num_buckets)
    scaled >>= np.uint64(32)
    return scaled.view(np.int64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an array whose element ``i`` is the little-endian uint64 starting at byte ``data[i]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def argsort_low_bits(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``values`` by as many low bits as fit in a uint64 alongside an index.

    Sorting these packed keys takes a third of the time of ``argsort``.
    """
    index_bits = len(values).bit_length()
    packed_keys = values.view(np.uint64) << index_bits
    packed_keys |= np.arange(len(values), dtype=np.uint64)
    packed_keys.sort()
    packed_keys &= (1 << index_bits) - 1
    return packed_keys.view(np.int64)


class KeyGroups:
    """Groups the rows of an array by key, in order of first appearance."""

    def __init__(self, keys: np.ndarray):
        self.of_row, self.keys = pd.factorize(keys)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of one representative row per group."""
        rows = np.empty(len(self.keys), np.int64)
        rows[self.of_row] = np.arange(len(self.of_row))
        return rows

    def sizes(self) -> np.ndarray:
        return np.bincount(self.of_row, minlength=len(self.keys))

    def sum(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.keys), values.dtype)
        np.add.at(sums, self.of_row, values)
        return sums

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the group index of each key, or -1 if it is not found."""
        return pd.Index(self.keys).get_indexer(keys)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary column. The column must not contain nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = whole(column).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one value per list, containing the raw bytes of its elements."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
