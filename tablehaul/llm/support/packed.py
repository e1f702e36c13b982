"""Pack many small records of 64-bit integers into one Spark row.

N-gram jobs shuffle one record per word in the corpus. As individual Spark rows these take several times the size of
the text, so each batch's records are packed into one row per shard with a variable-length integer encoding. There is
no per-row Python work, so with more shards than records in a batch this simply degrades to one row per record.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tablehaul.llm.support.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    lengths_to_bounds,
    sliding_uint64_view,
    flat_bytes,
    to_list_array,
    expand_ranges,
    argsort_low_bits,
    find_run_bounds,
    whole,
)

NUMBERS = "struct<widths: binary, digits: binary>"
RECORDS = f"array<{NUMBERS}>"
DEALT = f"shard long, records {RECORDS}"
PLANES = "struct<byte_0: binary, byte_1: binary, byte_2: binary, byte_3: binary>"

# Number of records one task holds in memory at a time.
RECORDS_PER_SHARD = 1_000_000


def required_shard_count(num_records: int) -> int:
    return max(1, -(-num_records // RECORDS_PER_SHARD))


def pack_numbers(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode integers as a ``NUMBERS`` column with one row per list."""
    values = np.ascontiguousarray(values).view("<u8")
    values = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<"), copy=False
    )
    # A byte is significant if it or any higher byte is non-zero.
    significant_mask = (values.view(np.uint8) != 0).view(values.dtype)
    for shift in (8, 16, 32)[: values.itemsize.bit_length() - 1]:
        significant_mask |= significant_mask >> shift
    widths = np.bitwise_count(significant_mask)
    payload = np.compress(significant_mask.view(bool), values.view(np.uint8))
    columns = [
        to_binary_array(widths, bounds),
        to_binary_array(payload, lengths_to_bounds(widths)[bounds]),
    ]
    return pa.StructArray.from_arrays(columns, ["widths", "digits"])


def unpack_numbers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ``NUMBERS`` column into signed integer values and bounds."""
    (widths, bounds), (payload, _) = map(flat_bytes, whole(column).flatten())
    values = sliding_uint64_view(payload)[lengths_to_bounds(widths)[:-1]]
    values &= LOW_BYTE_MASKS.take(widths)
    return values.view(np.int64), bounds


def pack_planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode frequently read 32-bit integers as a ``PLANES`` column. Each byte plane is compressed separately."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    has_top_plane = planes[3].any()
    columns = [
        *(to_binary_array(plane, bounds) for plane in planes[:3]),
        to_binary_array(planes[3], bounds * has_top_plane),
    ]
    return pa.StructArray.from_arrays(columns, [f"byte_{index}" for index in range(4)])


def unpack_planes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ``PLANES`` column into values and bounds."""
    (low, bounds), (middle, _), (high, _), (top, top_bounds) = map(
        flat_bytes, column.flatten()
    )
    values = high.astype(np.uint32) << 16 | (middle.astype(np.uint16) << 8 | low)
    values[expand_ranges(bounds[:-1], np.diff(top_bounds))] |= (
        top.astype(np.uint32) << 24
    )
    return values, bounds


def pack_records(
    fields: Sequence[np.ndarray], bounds: np.ndarray | None = None
) -> pa.Array:
    """Encode fields as a ``RECORDS`` column, with a single row by default.

    The first field is delta-encoded, so records take the least space when sorted by it.
    """
    first_field = fields[0].view(np.int64)
    if bounds is None:
        bounds = np.array([0, len(first_field)])
    deltas = np.diff(first_field, prepend=0)
    row_starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[row_starts] = first_field[row_starts]
    field_major = pa.concat_arrays(
        [pack_numbers(field, bounds) for field in (deltas, *fields[1:])]
    )
    row_major = field_major.take(
        np.arange(len(field_major)).reshape(len(fields), len(bounds) - 1).T.ravel()
    )
    return to_list_array(row_major, np.arange(len(bounds)) * len(fields))


def unpack_records(
    column: pa.Array | pa.ChunkedArray, field_count: int
) -> list[np.ndarray]:
    """Decode a ``RECORDS`` column into one array per field."""
    row_major = whole(column).flatten()
    unpacked = [
        unpack_numbers(row_major.take(np.arange(field, len(row_major), field_count)))
        for field in range(field_count)
    ]
    deltas, bounds = unpacked[0]
    prefix_sums = lengths_to_bounds(deltas)
    return [
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        *(values for values, _ in unpacked[1:]),
    ]


def partition_by_shard(shards: np.ndarray, fields: Sequence[np.ndarray]) -> list:
    """Pack records into ``DEALT`` columns with one row per shard, preserving record order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    bounds = find_run_bounds(shards)
    return [
        shards[bounds[:-1]],
        pack_records([field[order] for field in fields], bounds),
    ]


def sort_by_first_field(fields: Sequence[np.ndarray]) -> list[np.ndarray]:
    order = argsort_low_bits(fields[0])
    return [field[order] for field in fields]
