import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tablehaul.llm.support.components import connected_components, summarise_links
from tablehaul.llm.support.packed import partition_by_shard, unpack_records
from tablehaul.llm.support.skew import (
    salted_left_join,
    with_running_sums,
    with_key_aggregates,
)
from tablehaul.llm.support.tasks import iter_bounded_batches, map_batches
from tablehaul.llm.support.texts import split_words
from tablehaul.llm.support.token_cache import TokenCache
from tablehaul.llm.support.workspace import Workspace
from tablehaul.session import session_settings
from tablehaul.storage import Storage
from tests.llm.corpus import EDGE_CASE_TEXTS, find_connected_components, prose, words_of

LONG_STRATEGY = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 70_000), LONG_STRATEGY, LONG_STRATEGY)))
def test_records_round_trip_through_shard_partitioning(records):
    shards, *fields = np.array(records, np.int64).reshape(-1, 3).T
    shard_ids, packed = partition_by_shard(shards, fields)
    for index, shard in enumerate(shard_ids):
        assert list(zip(*unpack_records(packed.slice(index, 1), 2))) == [
            row[1:] for row in records if row[0] == shard
        ]
    assert Counter(zip(*unpack_records(packed, 2))) == Counter(
        row[1:] for row in records
    )


def test_word_hashes_are_consistent_and_collision_free():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ".join("a" * n + end for n in range(70) for end in "\0\1ab")
    ]
    spans = split_words(pa.array(["skipped", *texts]).slice(1))
    words = [word for text in texts for word in words_of(text)]
    assert spans.strings(np.arange(len(spans.starts))) == words
    assert np.diff(spans.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(spans.hashes()))
        == len(set(zip(words, spans.hashes())))
    )


def test_token_cache_returns_correct_tokens_after_repeated_overflow():
    def tokenize(words):
        return np.array([ord(char) for word in words for char in word], int), np.array(
            list(map(len, words)), int
        )

    cache = TokenCache(tokenize, slots=64, tokens=900)
    for seed in range(12):
        texts = [prose(seed), "", prose(seed % 2, 40)]
        tokens, bounds = cache.encode(split_words(pa.array(texts)))
        decoded = [
            "".join(map(chr, text_tokens))
            for text_tokens in np.split(tokens, bounds[1:-1])
        ]
        assert decoded == ["".join(words_of(text)) for text in texts]


def test_full_token_cache_does_not_evict_recently_used_words():
    cache_misses = []

    def tokenize(words):
        cache_misses.extend(words)
        return np.array([ord(char) for word in words for char in word], int), np.array(
            list(map(len, words)), int
        )

    cache = TokenCache(tokenize, slots=1 << 16, tokens=900)
    for batch in range(30):
        text = " ".join(["common", *(f"rare{batch}x{i}" for i in range(20))])
        assert "".join(
            map(chr, cache.encode(split_words(pa.array([text])))[0])
        ) == text.replace(" ", "")
    assert cache_misses.count("common") == 1


def test_batches_respect_byte_limit_without_splitting_rows():
    texts = pa.array(["a" * 100] * 40 + ["b" * 5000] + ["c"] * 3)
    batches = list(iter_bounded_batches(texts, 1000))
    assert pa.concat_arrays(batches) == texts
    assert all(batch.nbytes <= 1000 or len(batch) == 1 for batch in batches)


def test_links_are_summarised_by_node():
    adjacency = np.array([[1, 1, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0]], bool)
    summary = summarise_links(
        adjacency,
        np.array([9, 2, 7]),
        np.array([1, 1, 5]),
        np.array([8, 5, 6, 1]),
        np.array([3, 1, 1, 1]),
    )
    assert list(zip(*summary)) == [
        (2, 2, 1),
        (5, 2, 2),
        (6, 6, 5),
        (7, 6, 1),
        (8, 2, 1),
        (9, 2, 4),
    ]


def test_connected_components_handles_shuffled_path_star_and_cycles(spark, frame):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
        (-1, 600),
        (600, -1),
    ]
    with Workspace(spark, "test") as workspace:
        actual = dict(
            connected_components(
                workspace, frame(edges, "node long, reaches long")
            ).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, shuffle_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_dfs = [
            with_key_aggregates(skewed_df, "key", "id", value=(F.sum, lit(1))),
            salted_left_join(
                skewed_df,
                spark.range(-1, 5).select(
                    col("id").alias("key"), lit(3000).alias("value")
                ),
                "key",
                "id",
            ),
            with_running_sums(skewed_df, ["key"], ["id"], {"value": lit(1)}),
        ]
        hot_key_results = [
            df.select("key", "value", spark_partition_id()).filter("key = -1").collect()
            for df in result_dfs
        ]
    assert [sorted(row.value for row in rows) for rows in hot_key_results] == [
        [3000] * 3000,
        [3000] * 3000,
        list(range(3000)),
    ]
    assert all(
        max(Counter(row[2] for row in rows).values()) < 600 for rows in hot_key_results
    )


def test_failed_task_is_retried_and_workspace_is_cleaned_up_on_error(spark):
    def fail_once(batch):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")
        return batch.columns

    with pytest.raises(KeyError), Workspace(spark, "test") as workspace:
        materialized_df = workspace.keep(
            map_batches(spark.range(100), fail_once, "id long")
        )
        assert sorted(row.id for row in materialized_df.collect()) == list(range(100))
        scratch_dir = os.path.dirname(materialized_df.inputFiles()[0])
        raise KeyError
    assert not Storage(spark).exists(scratch_dir)
