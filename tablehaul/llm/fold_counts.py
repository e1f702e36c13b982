"""A sharded table of per-fold n-gram counts, from which the counts of every cross-fitted model are derived.

An n-gram is encoded as an integer whose digits are word codes, with the last word least significant. Its home partition
is keyed on the last word of its context, so its suffixes of two or more words land in the same partition. A skewed
partition is split into several shards by the preceding word. Only bigram counts then span shards, so they are
aggregated and replicated to each shard of the partition.

A record is (n-gram, source, count). The source is a fold number, or the negated model index for a bigram total.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tablehaul.llm.support import ngrams
from tablehaul.llm.support.arrays import (
    KeyGroups,
    hash_to_bucket,
    hash64,
    find_run_bounds,
)
from tablehaul.llm.support.packed import (
    DEALT,
    partition_by_shard,
    pack_records,
    unpack_records,
)
from tablehaul.llm.support.tasks import map_batches, map_groups

# Number of folds for trusted texts, numbered from 1. Model ``i`` holds out fold ``i``, so model 0 trains on all folds.
NUM_FOLDS = 4
ALL_MODELS_MASK = (2 << NUM_FOLDS) - 1


@dataclass(frozen=True)
class WordClasses:
    """Per word code, a bitmask of the models where it is out of vocabulary (``lacking``) and its fallback class."""

    lacking: np.ndarray
    classes: np.ndarray

    @cached_property
    def _replacing(self) -> np.ndarray:
        return self.lacking * (self.classes != np.arange(len(self.classes)))

    def narrowed_by(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the models that replace any of its words with a class."""
        return reduce(np.bitwise_or, map(self._replacing.take, words))

    def narrow(
        self, codes: np.ndarray, model_mask: int | np.ndarray = ALL_MODELS_MASK
    ) -> np.ndarray:
        """Replace each code with its class if it is out of vocabulary for any model in ``model_mask``."""
        return np.where(self.lacking[codes] & model_mask, self.classes[codes], codes)


@dataclass(frozen=True)
class ShardLayout:
    """Assigns n-grams of ``order`` words to shards. ``pieces`` holds the number of shards in each home partition."""

    order: int
    words: WordClasses
    pieces: np.ndarray

    @property
    def base(self) -> int:
        return len(self.words.classes)

    @cached_property
    def homes(self) -> np.ndarray:
        """The home partition of each word code, which is the same for every model."""
        return (self.words.narrow(np.arange(self.base)) % len(self.pieces)).astype(
            np.int32
        )

    def pieces_at(self, shard: int) -> int:
        return int(self.pieces[shard % len(self.pieces)])

    def grams(self, words: Sequence[np.ndarray]) -> np.ndarray:
        return sum(word * self.base**position for position, word in enumerate(words))

    def digits(self, grams: np.ndarray) -> list[np.ndarray]:
        words = [grams]
        while len(words) < self.order:
            prefix = words[-1] // self.base
            words[-1:] = words[-1] - prefix * self.base, prefix
        return words

    def shards(self, words: Sequence[np.ndarray]) -> np.ndarray:
        shards = self.homes[words[1]].astype(np.int64)
        split_rows = np.flatnonzero(self.pieces[shards] > 1)
        keys = hash64(self.words.narrow(words[2 % self.order][split_rows]))
        shards[split_rows] += hash_to_bucket(
            keys, self.pieces[shards[split_rows]]
        ) * len(self.pieces)
        return shards

    def levels(
        self, records: pa.Array | pa.ChunkedArray, num_models: int, split: bool
    ) -> dict[int, tuple]:
        """Map each length to its n-grams and per-model counts. With ``split``, use the stored bigram totals."""
        fold_records, bigram_totals = _unpack_shard(records, num_models)
        levels = {self.order: self._longest(*fold_records, num_models)}
        for length in range(self.order - 1, 1 + split, -1):
            grams, counts = levels[length + 1]
            suffixes = KeyGroups(grams % self.base**length)
            continuation_counts = [
                np.bincount(suffixes.of_row, row > 0) for row in counts
            ]
            levels[length] = suffixes.keys, np.array(continuation_counts, np.int64)
        if split:
            levels[2] = bigram_totals
        return levels

    def _longest(
        self, grams: np.ndarray, folds: np.ndarray, counts: np.ndarray, num_models: int
    ) -> tuple:
        words = self.digits(grams)
        oov_rows = np.flatnonzero(self.words.narrowed_by(words))
        words = [word[oov_rows] for word in words]
        variants = [
            self.grams([self.words.narrow(word, 1 << model) for word in words])
            for model in range(num_models)
        ]
        groups = KeyGroups(np.concatenate([grams, *variants]))
        indices, variant_indices = np.split(groups.of_row, [len(grams)])
        totals = np.zeros((num_models, len(groups.keys)), np.int64)
        for model, model_indices in enumerate(
            variant_indices.reshape(num_models, len(oov_rows))
        ):
            indices[oov_rows] = model_indices
            np.add.at(totals[model], indices, counts * (folds != model))
        return groups.keys, totals


def _unpack_shard(
    records: pa.Array | pa.ChunkedArray, num_models: int
) -> tuple[list, tuple]:
    """Return the fields of a shard's per-fold records, and its home partition's bigrams with per-model totals.

    The totals can be many times larger than the shard. Their slices have disjoint bigrams, so each slice is unpacked
    separately.
    """

    def unpack_row(row: int) -> tuple:
        grams, sources, counts = unpack_records(records.slice(row, 1), 3)
        is_fold = sources > 0
        bigrams = KeyGroups(grams[~is_fold])
        totals = np.zeros((num_models, len(bigrams.keys)), np.int64)
        totals[-sources[~is_fold], bigrams.of_row] = counts[~is_fold]
        return grams[is_fold], sources[is_fold], counts[is_fold], bigrams.keys, totals

    *fields, bigrams, totals = map(
        np.hstack, zip(*map(unpack_row, range(max(len(records), 1))))
    )
    return fields, (bigrams, totals)


def _sum_ngram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_order = np.argsort(grams)
    starts = find_run_bounds(grams[sort_order])[:-1]
    return grams[sort_order[starts]], np.add.reduceat(counts[sort_order], starts)


def to_records(
    counts_by_source: dict[int, tuple[np.ndarray, np.ndarray]],
) -> list[np.ndarray]:
    parts = [
        (grams, np.full(len(grams), source), counts)
        for source, (grams, counts) in counts_by_source.items()
    ]
    return [np.concatenate(field) for field in zip(*parts)]


def aggregate_shard_counts(
    sharded_records: DataFrame, layout: Broadcast, num_models: int
) -> tuple[DataFrame, DataFrame]:
    """Return the summed counts, one row per shard, and the bigram totals, one slice per shard of a split partition."""
    num_partitions = len(layout.value.pieces)

    def aggregate_shard(group):
        grams, sources, counts = unpack_records(group["records"], 3)
        totals = {
            src: _sum_ngram_counts(grams[sources == src], counts[sources == src])
            for src in KeyGroups(sources).keys
        }
        shard = group["shard"][0].as_py()
        return [
            [shard],
            pack_records(to_records(totals)),
            [layout.value.pieces_at(shard)],
        ]

    def partition_bigrams(batch):
        grams, counts = layout.value.levels(batch["records"], num_models, split=False)[
            2
        ]
        sort_order = np.argsort(grams)
        grams, counts = grams[sort_order], counts.take(sort_order, axis=1)
        records = to_records(
            {-model: (grams[row > 0], row[row > 0]) for model, row in enumerate(counts)}
        )
        slice_ids = hash_to_bucket(hash64(records[0]), batch["pieces"][0].as_py())
        return partition_by_shard(
            batch["shard"][0].as_py() % num_partitions + slice_ids * num_partitions,
            records,
        )

    schema = f"{DEALT}, pieces long"
    counts = ngrams.store_shards(
        map_groups(sharded_records, "shard", aggregate_shard, schema),
        "kneser-ney-counts",
    )
    partial_bigrams = map_batches(
        counts.filter("pieces > 1"), partition_bigrams, DEALT, max_bytes=0
    )
    return counts, ngrams.store_shards(
        map_groups(partial_bigrams, "shard", aggregate_shard, schema),
        "kneser-ney-pairs",
    )


def attach_pairs(
    counts: DataFrame, bigrams: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Build the ``join_shards`` table, replicating a split partition's ``bigrams`` slices to each of its shards."""
    num_partitions = len(layout.pieces)
    partition = col("shard") % len(layout.pieces)
    shards = sequence(
        partition, partition + (col("pieces") - 1) * num_partitions, lit(num_partitions)
    )
    replicated = bigrams.select(explode(shards).alias("shard"), "records", "part")
    return counts.select("shard", "records", "part").union(replicated)
