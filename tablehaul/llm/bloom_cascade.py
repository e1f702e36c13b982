"""Exact set membership within a known universe of keys, using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives from the universe, the
third contains the member keys that are false positives of the second, and so on until a filter has no false positives.
A key is a member if it matches an odd number of filters before the first one that rejects it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    bit_or,
    col,
    md5,
    transform,
    unhex,
)

from tablehaul.llm.support.arrays import (
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
    hash64,
    numbers,
)
from tablehaul.llm.support.tasks import map_batches, ship_package
from tablehaul.llm.support.workspace import Workspace

# With k hash functions, each filter after the first has a false positive rate of about 1 / 2**k.
_LATER_LEVEL_NUM_HASHES = 4


class CascadeTooLarge(ValueError):
    """Raised when the filters would exceed the broadcast size limit."""


def digest(key: Column) -> Column:
    """Return the 128-bit MD5 digest that identifies a key in the filters."""
    return unhex(md5(key))


def _split_digests(digests: pa.Array) -> np.ndarray:
    return flat_bytes(digests)[0].view("<u8").reshape(-1, 2)


@dataclass(frozen=True)
class _BloomFilter:
    level: int
    hashes: int
    size: int
    words: np.ndarray | None = None

    def bits(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the 64-bit word index and bit mask of every key, once per hash function."""
        hash_values = hash64(keys[:, 1], hash64(keys[:, 0], self.level))
        for _ in range(self.hashes):
            hash_values = hash64(hash_values)
            yield ((hash_values >> 6) % self.size).view(np.int64), 1 << (
                hash_values & 63
            )

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce(
            [self.words[word_idx] & mask != 0 for word_idx, mask in self.bits(keys)]
        )

    def holding(self, digests_df: DataFrame) -> "_BloomFilter":
        def compute_bit_masks(batch):
            word_indices, masks = map(
                np.concatenate, zip(*self.bits(_split_digests(batch["digest"])))
            )
            return [word_indices, masks.view(np.int64)]

        merged_masks = (
            map_batches(digests_df, compute_bit_masks, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        words = np.zeros(self.size, np.int64)
        words[numbers(merged_masks[0])] = numbers(merged_masks[1])
        return replace(self, words=words.view(np.uint64))

    def let_through(self, digests_df: DataFrame) -> DataFrame:
        broadcast_filter = digests_df.sparkSession.sparkContext.broadcast(self)

        def probe_filter(batch):
            return [
                batch["digest"].filter(
                    pa.array(
                        broadcast_filter.value.passes(_split_digests(batch["digest"]))
                    )
                )
            ]

        return map_batches(digests_df, probe_filter, "digest binary")


@dataclass(frozen=True)
class BloomCascade:
    """Membership test that is exact for keys in the universe it was built from, with rare errors for other keys."""

    filters: Sequence[_BloomFilter]

    def contains(self, spark: SparkSession, keys: Column) -> Column:
        """Map an array of keys to a boolean array indicating whether each key is a member."""
        ship_package(spark)
        broadcast_filters = spark.sparkContext.broadcast(self.filters)

        def probe_cascade(digests: pa.Array) -> pa.Array:
            digest_halves = _split_digests(digests.flatten())
            active_indices = np.arange(len(digest_halves))
            is_member = np.zeros(len(digest_halves), bool)
            for bloom in broadcast_filters.value:
                active_indices = active_indices[
                    bloom.passes(digest_halves[active_indices])
                ]
                is_member[active_indices] ^= True
            return to_list_array(
                is_member, lengths_to_bounds(numbers(digests.value_lengths()))
            )

        return arrow_udf(probe_cascade, "array<boolean>")(
            transform(keys, lambda key: digest(key))
        )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 64 << 20
) -> BloomCascade:
    """Build a cascade that identifies the keys of ``members_df`` within ``universe_df``.

    Both inputs need a ``key`` column, which may contain duplicates. The cascade uses two to four bytes per member key;
    ``CascadeTooLarge`` is raised if it would exceed ``max_bytes``. The full universe is never shuffled, only the few
    keys that match the first filter.
    """
    universe_df = universe_df.filter(col("key").isNotNull())
    with Workspace(members_df.sparkSession, "cascade") as workspace:
        included_df = workspace.keep(
            members_df.filter(col("key").isNotNull())
            .select(digest(col("key")).alias("digest"))
            .distinct()
        )
        filters, excluded_df = [], None
        while num_keys := included_df.count():
            num_hashes = _LATER_LEVEL_NUM_HASHES
            if not filters:
                # Total size is near its minimum when the first filter has about as many false positives as members.
                universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
                num_hashes = max(1, (universe_size // num_keys).bit_length() - 1)
            num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
            if 8 * (num_words + sum(bloom.size for bloom in filters)) > max_bytes:
                raise CascadeTooLarge(f"the filters need more than {max_bytes} bytes")
            bloom = _BloomFilter(len(filters), num_hashes, num_words).holding(
                included_df
            )
            if filters:
                false_positives_df = bloom.let_through(excluded_df)
            else:
                matched_df = bloom.let_through(
                    universe_df.select(digest(col("key")).alias("digest"))
                )
                false_positives_df = matched_df.distinct().join(
                    included_df, "digest", "left_anti"
                )
            filters.append(bloom)
            included_df, excluded_df = workspace.keep(false_positives_df), included_df
    return BloomCascade(filters)
