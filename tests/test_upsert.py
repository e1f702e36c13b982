"""Tests for upsert joins and the row count check."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when, xxhash64

from tablehaul.operators.reconcile import (
    CountCheck,
    find_missing_in_target,
    with_count_check,
)
from tablehaul.operators.upsert import (
    get_latest_versions,
    anti_join_on_keys,
    drop_deleted_at_source,
    compute_upsert_history,
)
from tablehaul.session import session_settings
from tests.expected import to_multiset, get_query_plan

SCHEMA = "value string, id int"


@pytest.fixture
def upsert(warehouse):
    def run_upsert(target_df, delta_df, keys):
        table = warehouse.table("target")
        table.replace(target_df)
        table.upsert(delta_df, keys)
        return table.read()

    return run_upsert


def test_upsert_replaces_all_rows_per_key_and_never_matches_null_keys(frame, upsert):
    target_df = frame([("a", 1), ("b", 2), ("b2", 2), ("n", None)], SCHEMA)
    delta_df = frame([("B", 2), ("c", 3), ("c", 3), ("N", None)], SCHEMA)
    merged_df = upsert(target_df, delta_df, ["ID"])
    assert merged_df.columns == ["value", "id"]
    assert to_multiset(merged_df) == to_multiset([("a", 1), ("n", None)]) + to_multiset(
        delta_df
    )
    assert to_multiset(upsert(target_df, delta_df.limit(0), ["id"])) == to_multiset(
        target_df
    )
    assert to_multiset(
        drop_deleted_at_source(target_df, delta_df, ["id"])
    ) == to_multiset([("b", 2), ("b2", 2), ("n", None)])


@pytest.mark.parametrize("keys", [[], ["unknown"]])
def test_upsert_rejects_empty_or_unknown_keys(frame, upsert, keys):
    with pytest.raises(ValueError):
        upsert(frame([], SCHEMA), frame([], SCHEMA), keys)


def test_single_backlog_upsert_matches_sequential_upserts(frame, upsert):
    rng = random.Random(3)

    def make_random_rows(count, steps):
        choices = [None, 1, 1, 2, 3, 4], [None, 1, 2], steps
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    initial_rows = make_random_rows(25, [0])
    extract_rows = make_random_rows(40, [1, 2, 3, 4])
    expected_rows, expected_history = initial_rows, []
    for step in (1, 2, 3, 4):
        delta = [row for row in extract_rows if row[2] == step]
        keys = {row[:2] for row in delta if None not in row}
        unmatched_rows = [row for row in expected_rows if row[:2] not in keys]
        expected_history.append(
            (
                step,
                step,
                len(delta),
                len(expected_rows) - len(unmatched_rows),
                len(unmatched_rows) + len(delta),
            )
        )
        expected_rows = unmatched_rows + delta

    target_df, backlog_df = (
        frame(rows, "a int, b int, step int") for rows in (initial_rows, extract_rows)
    )
    assert to_multiset(
        upsert(
            target_df, get_latest_versions(backlog_df, ["a", "b"], "step"), ["a", "b"]
        )
    ) == to_multiset(expected_rows)
    assert to_multiset(
        compute_upsert_history(target_df, backlog_df, ["a", "b"], "step")
    ) == to_multiset(expected_history)


def test_anti_join_splits_skewed_target_key_when_delta_is_too_large_to_broadcast(spark):
    id_col = col("id")
    target_df = spark.range(60_000, numPartitions=8).select(
        when(id_col % 3 > 0, id_col).alias("key"), xxhash64(id_col)
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, settings):
        unmatched_df = anti_join_on_keys(
            target_df, spark.range(30_000).toDF("key"), ["key"]
        )
        assert len(unmatched_df.collect()) == 40_000
    assert "skew=true" in get_query_plan(unmatched_df)


def test_find_missing_in_target_splits_skewed_key_in_both_joins(spark):
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    source_df = spark.range(60_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("other")
    )
    target_df = source_df.select("key", nullif("key", lit(0)).alias("value"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, settings):
        missing_df = find_missing_in_target(
            source_df, target_df, ["key"], {"value": F.abs("key")}
        )
        assert to_multiset((row.key, row.reason) for row in missing_df.collect()) == {
            (0, "outdated"): 20_000
        }
    assert (
        get_query_plan(missing_df).partition("== Initial Plan ==")[0].count("skew=true")
        == 2
    )


def test_count_check_fails_only_when_shortfall_exceeds_threshold(frame):
    cases = [
        (100, 99, 0.01, True),
        (100, 98, 0.02, False),
        (100, 150, -0.5, True),
        (0, 0, 0, True),
        (0, 5, -5, True),
    ]
    checks = [CountCheck(*case[:2]) for case in cases]
    assert [(c.src_cnt, c.tgt_cnt, c.pct_diff, c.passed) for c in checks] == cases
    counts_df = frame([case[:2] for case in cases], "src_cnt bigint, tgt_cnt bigint")
    assert to_multiset(with_count_check(counts_df).drop("diff")) == to_multiset(cases)
