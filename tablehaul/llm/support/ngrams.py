"""Shared utilities for n-gram models: encoding a corpus as token ids and joining its n-grams with sharded tables."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tablehaul.llm.support import packed
from tablehaul.llm.support.arrays import (
    KeyGroups,
    hash_to_bucket,
    hash64,
    numbers,
    argsort_low_bits,
)
from tablehaul.llm.support.packed import (
    DEALT,
    NUMBERS,
    partition_by_shard,
    pack_numbers,
    required_shard_count,
    unpack_numbers,
    unpack_records,
)
from tablehaul.llm.support.tasks import map_batches, map_cogroups, map_groups
from tablehaul.llm.support.workspace import Workspace, materialise_durable

# Special token ids: padding for short contexts, beginning of text and end of text.
NOTHING, BEGIN, END = 0, 1, 2

# Shards are stored in this many table partitions, which a large join processes in multiple passes.
NUM_TABLE_PARTITIONS = 12

# About a million packed token ids.
_PACKED_BATCH_BYTES = 4 << 20

# Costs are fixed-point integers, so their sums do not depend on task completion order.
LOG10_COST_SCALE = 1 << 32

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
RequestBuilder = Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence[np.ndarray]]]


def cost(probabilities: np.ndarray) -> np.ndarray:
    """Return negative log10 probabilities as integers scaled by ``LOG10_COST_SCALE``."""
    return np.rint(np.log10(probabilities) * -LOG10_COST_SCALE).astype(np.int64)


def append_end_tokens(
    token_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(token_ids, bounds[1:], END), bounds + np.arange(len(bounds))


def windows(token_ids: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as arrays in reverse order: the token, the previous token, and so on."""
    words = [token_ids]
    while len(words) < order:
        words.append(np.roll(words[-1], 1))
        words[-1][bounds[:-1]] = BEGIN
    return words


def iter_suffix_hashes(words: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield hashes of increasingly long n-gram suffixes: the last word, the last two words, and so on."""
    hashes = 0
    for word in words:
        hashes = hash64(word, hashes)
        yield hashes


def hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(lambda acc, word: hash64(word, acc), words, 0)


def sum_by_ngram(
    words: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Group by ``words`` and return the key columns followed by the sums of ``values``."""
    groups = KeyGroups(hash_ngrams(words))
    sort_order = argsort_low_bits(words[0][groups.rows])
    rows = groups.rows[sort_order]
    return [
        *(word[rows] for word in words),
        *(groups.sum(value)[sort_order] for value in values),
    ]


def encode_corpus(
    workspace: Workspace, documents: DataFrame, encode: Encoder
) -> DataFrame:
    """Materialise ``documents`` with ``text`` replaced by ``n_tokens`` and packed ``codes``, plus a ``row`` id."""
    passthrough_dtypes = documents.drop("text").dtypes

    def encode_texts(batch):
        token_ids, bounds = encode(batch["text"])
        return [
            *(batch[name] for name, _ in passthrough_dtypes),
            np.diff(bounds),
            pack_numbers(token_ids, bounds),
        ]

    schema = ", ".join(
        [*map(" ".join, passthrough_dtypes), f"n_tokens long, codes {NUMBERS}"]
    )
    return workspace.keep(
        map_batches(documents, encode_texts, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )


def extract_corpus_ngrams(batch: pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Return the row id and n-gram of every token in a batch of an encoded corpus."""
    token_ids, bounds = unpack_numbers(batch["codes"])
    return [
        np.repeat(numbers(batch["row"]), np.diff(bounds)),
        *windows(token_ids, bounds, order),
    ]


def store_shards(shards_df: DataFrame, label: str) -> DataFrame:
    """Materialise a table with one row per ``shard``, partitioned for ``join_shards``."""
    return materialise_durable(
        shards_df.withColumn("part", col("shard") % NUM_TABLE_PARTITIONS), label, "part"
    )


def join_shards(
    workspace: Workspace,
    source: DataFrame,
    build_requests: RequestBuilder,
    table: DataFrame,
    lookup_fn: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
    max_turns: int = 1,
    *,
    requests_in_turn: (
        Callable[[pa.RecordBatch, int, int], tuple[np.ndarray, Sequence[np.ndarray]]]
        | None
    ) = None,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build lookup requests from ``source``, cogroup them with their shards of ``table`` and apply ``lookup_fn``.

    A shard with more requests than fit in one task is replicated across salt buckets (``lane``), which splits hot
    n-grams. If there are more buckets than cores, the table's partitions are joined in up to ``max_turns`` passes, so
    only a fraction of the data is in shuffle files at once. The optional ``requests_in_turn`` builds only the requests
    for one pass, given the batch, pass index and pass count. The optional ``condense`` reduces each pass's results
    before the next pass starts.
    """

    def count_requests(batch):
        shard_groups = KeyGroups(build_requests(batch)[0])
        return [shard_groups.keys, shard_groups.sizes()]

    request_counts = map_batches(
        source, count_requests, "shard long, load long", _PACKED_BATCH_BYTES
    )
    salt_counts = workspace.keep(
        request_counts.groupBy("shard").agg(
            ceil(F.sum("load") / packed.RECORDS_PER_SHARD / 1.5).alias("lanes")
        )
    )
    num_tasks = salt_counts.agg(F.sum("lanes")).first()[0] or 0
    num_passes = min(
        max_turns,
        max(1, num_tasks // source.sparkSession.sparkContext.defaultParallelism),
    )

    def run_pass(pass_index: int) -> DataFrame:
        def partition_requests(batch):
            if requests_in_turn:
                return partition_by_shard(
                    *requests_in_turn(batch, pass_index, num_passes)
                )
            shards, fields = build_requests(batch)
            pass_rows = np.flatnonzero(
                shards.astype(np.uint32) % NUM_TABLE_PARTITIONS % num_passes
                == pass_index
            )
            return partition_by_shard(
                shards[pass_rows], [field[pass_rows] for field in fields]
            )

        requests_df = map_batches(
            source, partition_requests, DEALT, _PACKED_BATCH_BYTES
        ).join(salt_counts, "shard")
        requests_df = requests_df.select(
            "shard", pmod(xxhash64(col("records")[0]), "lanes").alias("lane"), "records"
        )
        shards_df = table.filter(col("part") % num_passes == pass_index).join(
            salt_counts, "shard"
        )
        shards_df = shards_df.select(
            "shard",
            explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
            "records",
        )
        results_df = workspace.keep(
            map_cogroups(requests_df, shards_df, ["shard", "lane"], lookup_fn, schema)
        )
        if not condense:
            return results_df
        reduced_df = workspace.keep(condense(results_df))
        workspace.drop(results_df)
        return reduced_df

    return reduce(
        DataFrame.union, [run_pass(pass_index) for pass_index in range(num_passes)]
    )


def sum_by_row(
    partial_df: DataFrame,
    value_names: Sequence[str],
    num_tokens: int,
    *,
    subtotals: Callable[[pa.RecordBatch], Sequence[np.ndarray]] | None = None,
) -> DataFrame:
    """Sum packed ``records`` by row id. Each record holds a row id followed by the fields in ``value_names``.

    ``num_tokens`` is the number of tokens the records were derived from and sets the shard count. If given,
    ``subtotals`` computes the fields from each batch instead, which avoids a separate upstream Python step.
    """
    num_shards = required_shard_count(num_tokens)

    def sum_records(batch):
        row_ids, *values = unpack_records(batch["records"], 1 + len(value_names))
        return sum_by_ngram([row_ids], values)

    def partition_by_row(batch):
        fields = (subtotals or sum_records)(batch)
        # Keep adjacent rows in the same shard so their delta-encoded ids stay small.
        return partition_by_shard(
            hash_to_bucket(hash64(fields[0] >> 5), num_shards), fields
        )

    schema = ", ".join(f"{name} long" for name in ("row", *value_names))
    return map_groups(
        map_batches(partial_df, partition_by_row, DEALT), "shard", sum_records, schema
    )
