"""Build each document's set of word shingles, sorted by ascending document frequency.

Shingles are identified by 63-bit hashes. Those unique to one document are only counted, since they cannot appear in
an intersection. The rest are mapped to small integer ids, which take half the space.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, octet_length

from tablehaul.llm.support.arrays import (
    KeyGroups,
    to_binary_array,
    lengths_to_bounds,
    hash_to_bucket,
    to_list_array,
    hash64,
    numbers,
    take_or_default,
    expand_ranges,
)
from tablehaul.llm.support.packed import (
    DEALT,
    sort_by_first_field,
    partition_by_shard,
    required_shard_count,
    unpack_records,
)
from tablehaul.llm.support.tasks import map_batches, map_groups
from tablehaul.llm.support.texts import doc_id, split_lower_case_words, sanitised_text

# Up to MAX_HOT_SHINGLES shingles with at least HOT_OCCURRENCES occurrences are counted up front and spread across
# shards to avoid skew.
MAX_HOT_SHINGLES = 100_000
HOT_OCCURRENCES = 1000

_BYTES_PER_WORD = 6
_BATCH_BYTES = 4 << 20


def required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles a set of each size must share with another to reach ``threshold``."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, as negative integers, and the shingle count per text.

    A non-empty text with fewer than ``width`` words produces one shingle.
    """
    words = split_lower_case_words(texts)
    lengths = np.diff(words.bounds)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    num_windows = max(len(padded_hashes) - width + 1, 0)
    shingles = 0
    for offset in range(width):
        shingles = hash64(padded_hashes[offset : offset + num_windows], shingles)
    counts = np.maximum(lengths - width + 1, np.sign(lengths))
    valid_shingles = shingles[
        expand_ranges(lengths_to_bounds(lengths + width - 1)[:-1], counts)
    ]
    return valid_shingles.view(np.int64) | np.iinfo(np.int64).min, counts


def build_ordered_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct ``id`` with its set ``size``, sorted ``shared`` shingles and their ``prefix``.

    This supports prefix filtering: two sets can reach the Jaccard ``threshold`` only if their prefixes overlap.
    Shingles unique to a document are its rarest, so they occupy the start of its prefix. If they fill it, both
    ``prefix`` and ``shared`` are empty. ``anchor`` is the minimum hash over the rarer half of the shared shingles,
    which tends to be equal for similar documents.
    """
    texts = documents.select(doc_id(), sanitised_text()).where(
        col("doc_id").isNotNull()
    )
    num_rows, num_ids, total_bytes = texts.agg(
        count("*"), count_distinct("doc_id"), F.sum(octet_length("text"))
    ).first()
    if num_rows > num_ids:
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    num_shards = required_shard_count(num_rows + (total_bytes or 0) // _BYTES_PER_WORD)
    hot_counts = documents.sparkSession.sparkContext.broadcast(
        _count_frequent_shingles(texts, width)
    )

    def partition_shingles(batch):
        """Emit ``(id, shingle)`` and ``(id, set size)`` records. Shingles are distinguished by being negative."""
        shingles, counts = hash_shingles(batch["text"], width)
        ids = numbers(batch["doc_id"])
        doc_indices = np.repeat(np.arange(len(batch)), counts)
        is_first = ~pd.Index(hash64(doc_indices, shingles.view(np.uint64))).duplicated()
        values = np.concatenate(
            [
                shingles[is_first],
                np.bincount(doc_indices[is_first], minlength=len(batch)),
            ]
        )
        ids = np.concatenate([ids[doc_indices[is_first]], ids])
        shard_keys = hash64(values)
        rekeyed_rows = np.flatnonzero(
            (hot_counts.value.index.get_indexer(values) >= 0) | (values >= 0)
        )
        shard_keys[rekeyed_rows] = hash64(ids[rekeyed_rows])
        return partition_by_shard(hash_to_bucket(shard_keys, num_shards), [ids, values])

    def count_document_frequencies(shard_table):
        """Emit ``(id, shingle id, frequency)`` records for shared shingles, and ``(id, 0, set size)`` records."""
        ids, values = unpack_records(shard_table["records"], 2)
        value_groups = KeyGroups(values)
        shingle_ids = hot_counts.value.index.get_indexer(value_groups.keys)
        is_size = value_groups.keys >= 0
        frequencies = np.where(
            shingle_ids >= 0,
            take_or_default(hot_counts.value.to_numpy(), shingle_ids, 0),
            value_groups.sizes(),
        )
        # Assign ids in hash order so they are stable across task retries. The stride keeps them unique across shards.
        unassigned = np.flatnonzero((frequencies > 1) & (shingle_ids < 0) & ~is_size)
        first_id = len(hot_counts.value) + shard_table["shard"][0].as_py()
        shingle_ids[unassigned[np.argsort(value_groups.keys[unassigned])]] = (
            first_id + num_shards * np.arange(len(unassigned))
        )

        output_rows = np.flatnonzero((is_size | (frequencies > 1))[value_groups.of_row])
        output_groups = value_groups.of_row[output_rows]
        counts = np.where(is_size, value_groups.keys, frequencies)
        fields = sort_by_first_field(
            [ids[output_rows], shingle_ids[output_groups] + 1, counts[output_groups]]
        )
        return partition_by_shard(
            hash_to_bucket(hash64(fields[0] >> 3), num_shards), fields
        )

    def build_sorted_sets(shard_table):
        ids, shingles, counts = unpack_records(shard_table["records"], 3)
        doc_groups = KeyGroups(ids)
        is_shared = shingles > 0
        shared_sizes = doc_groups.sum(is_shared.astype(np.int64))
        sizes = doc_groups.sum(np.where(is_shared, 0, counts))
        prefix_sizes = np.clip(
            shared_sizes - required_overlap(sizes, threshold) + 1, 0, shared_sizes
        )
        shared_sizes[prefix_sizes == 0] = 0

        rows = np.flatnonzero(is_shared & (prefix_sizes > 0)[doc_groups.of_row])
        sorted_shingles = shingles[
            rows[np.lexsort((shingles[rows], counts[rows], doc_groups.of_row[rows]))]
        ]
        bounds = lengths_to_bounds(shared_sizes)
        half_sizes = (shared_sizes + 1) // 2
        anchors = np.full(len(sizes), np.iinfo(np.int64).max)
        rare_hashes = hash64(
            sorted_shingles[expand_ranges(bounds[:-1], half_sizes)]
        ).view(np.int64)
        np.minimum.at(
            anchors, np.repeat(np.arange(len(sizes)), half_sizes), rare_hashes
        )
        prefixes = to_list_array(
            sorted_shingles[expand_ranges(bounds[:-1], prefix_sizes)],
            lengths_to_bounds(prefix_sizes),
        )
        return [
            doc_groups.keys,
            sizes,
            to_binary_array(sorted_shingles, bounds),
            prefixes,
            anchors,
        ]

    frequencies_df = map_groups(
        map_batches(texts, partition_shingles, DEALT, _BATCH_BYTES),
        "shard",
        count_document_frequencies,
        DEALT,
    )
    schema = "id long, size long, shared binary, prefix array<long>, anchor long"
    return map_groups(frequencies_df, "shard", build_sorted_sets, schema)


def _count_frequent_shingles(texts: DataFrame, width: int) -> pd.Series:
    """Approximate the counts of the most frequent shingles, using only batches where they occur several times.

    Any shingle ordering produces the same links, so the counts only need to make these shingles sort last.
    """

    def count_repeated_shingles(batch):
        shingles, counts = np.unique(
            hash_shingles(batch["text"], width)[0], return_counts=True
        )
        return [shingles[counts > 3], counts[counts > 3]]

    batch_counts = map_batches(
        texts.select("text"),
        count_repeated_shingles,
        "shingle long, count long",
        _BATCH_BYTES,
    )
    totals = (
        batch_counts.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= HOT_OCCURRENCES)
    )
    hot_shingles = (
        totals.orderBy(desc("count"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    return pd.Series(numbers(hot_shingles["count"]), numbers(hot_shingles["shingle"]))
