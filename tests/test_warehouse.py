"""Tests for publishing changes to Parquet tables."""

import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, struct, xxhash64

from tablehaul import compact_table
from tablehaul.errors import ConcurrentModification, SchemaMismatch
from tablehaul.operators.column_types import get_field_width
from tablehaul.plans.compaction import get_file_statistics
from tablehaul.sinks.catalog_entry import CatalogEntry
from tablehaul.sinks.warehouse import TableDraft
from tests.expected import to_multiset, counted_work, get_query_plan

SCHEMA = "id int, day date"
MONTHLY_PARTITIONING = {"month": "trunc(day, 'month')"}
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 9) for month in (1, 2, 3, 4))


def get_file_paths_by_id(table):
    return dict(table.read().select("id", "_metadata.file_path").collect())


def test_draft_is_invisible_until_published_and_existing_readers_keep_their_snapshot(
    warehouse, frame
):
    table = warehouse.table("days")
    table.replace(frame([(1, JANUARY), (2, JANUARY)], SCHEMA))
    snapshot_df = table.read()
    draft = table.draft_upsert(frame([(2, MARCH), (3, MARCH)], SCHEMA), ["id"])
    assert draft.counts() == (2, 3)
    assert to_multiset(table.read()) == to_multiset([(1, JANUARY), (2, JANUARY)])
    draft.publish()
    assert to_multiset(table.read()) == to_multiset(
        [(1, JANUARY), (2, MARCH), (3, MARCH)]
    )
    assert snapshot_df.count() == 2


def test_failed_write_leaves_table_intact(warehouse, frame):
    table = warehouse.table("days")
    table.replace(frame([(1, JANUARY)], SCHEMA))
    with pytest.raises(Exception, match="bad row"):
        table.replace(table.read().withColumn("id", raise_error("bad row").cast("int")))
    assert to_multiset(table.read()) == to_multiset([(1, JANUARY)])


def test_replace_allows_schema_change_and_preserves_widths_and_properties(
    spark, warehouse, frame
):
    table = warehouse.table("things")
    table.replace(frame([(1, JANUARY)], SCHEMA))
    spark.sql(
        f"ALTER TABLE {table.entry} SET TBLPROPERTIES ('team' = 'billing', 'comment' = 'all things')"
    )
    table.replace(
        frame([("x",)], "`odd name` string").withMetadata("odd name", {"width": 7})
    )
    assert [(field.name, get_field_width(field)) for field in table.schema()] == [
        ("odd name", 7)
    ]
    assert table.entry.layout().properties == {
        "team": "billing",
        "comment": "all things",
    }
    assert [
        table_info.name
        for table_info in spark.catalog.listTables(warehouse.database)
        if not table_info.isTemporary
    ] == ["things"]


def test_publishing_stale_draft_raises_concurrent_modification(warehouse, frame):
    table = warehouse.table("days")
    table.replace(frame([(1, JANUARY)], SCHEMA))
    stale_draft = table.draft_upsert(frame([(2, MARCH)], SCHEMA), ["id"])
    table.upsert(frame([(3, APRIL)], SCHEMA), ["id"])
    with pytest.raises(ConcurrentModification):
        stale_draft.publish()
    assert to_multiset(table.read()) == to_multiset([(1, JANUARY), (3, APRIL)])


def test_interrupted_table_swap_is_rolled_back(spark, warehouse, frame):
    table = warehouse.table("days")
    table.replace(frame([(1, JANUARY)], SCHEMA))
    spark.sql(f"ALTER TABLE {table.entry} RENAME TO {table.entry.sibling('outgoing')}")
    table.upsert(frame([(2, MARCH)], SCHEMA), ["id"])
    assert to_multiset(table.read()) == to_multiset([(1, JANUARY), (2, MARCH)])


def test_upsert_rewrites_only_affected_partitions(warehouse, frame):
    warehouse.table("days", MONTHLY_PARTITIONING).replace(
        frame([(1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, None)], SCHEMA)
    )
    table = warehouse.table("days")
    paths_before = get_file_paths_by_id(table)
    draft = table.draft_upsert(frame([(2, APRIL), (5, MARCH)], SCHEMA), ["id"])
    assert draft.counts() == (2, 5)
    draft.publish()
    paths_after = get_file_paths_by_id(table)
    assert to_multiset(table.read().drop("month")) == to_multiset(
        [(1, JANUARY), (2, APRIL), (3, MARCH), (4, None), (5, MARCH)]
    )
    assert {key for key in paths_before if paths_before[key] == paths_after[key]} == {
        1,
        4,
    }
    assert set(table.entry.partitions()) == {
        ("2024-01-01",),
        ("2024-03-01",),
        ("2024-04-01",),
        (None,),
    }
    assert not any(
        path.startswith(folder)
        for folder in warehouse.unused_folders()
        for path in paths_after.values()
    )


def test_multi_level_partitions_support_special_characters_and_nulls(warehouse, frame):
    schema = "id int, region string, open boolean"
    table = warehouse.table("sites", ["region", "open"])
    table.replace(
        frame(
            [
                (1, "a/b=c 5%", True),
                (2, "it's", None),
                (3, None, False),
                (4, None, False),
            ],
            schema,
        )
    )
    table.delete_matched(frame([(3,)], "id int"), ["id"])
    table.delete_matched(frame([(99,)], "id int"), ["id"])
    table.append(frame([(5, "it's", None)], schema))
    table.purge(frame([(2,), (4,), (5,)], "id int"), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [(2, "it's", None), (4, None, False), (5, "it's", None)]
    )


def test_non_canonical_partition_values_do_not_duplicate_or_lose_rows(
    spark, warehouse, frame, tmp_path
):
    frame([(1, "01"), (2, "01"), (3, "02")], "id int, month string").write.parquet(
        str(tmp_path / "t"), None, "month"
    )
    table = warehouse.table("days")
    spark.sql(
        f"CREATE TABLE {table.entry} (id INT) USING parquet PARTITIONED BY (month INT) LOCATION '{tmp_path}/t'"
    )
    spark.catalog.recoverPartitions(table.name)
    table.upsert(frame([(2, 3)], "id int, month int"), ["id"])
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 3), (3, 2)])


def test_attached_files_are_never_modified(warehouse, frame, tmp_path):
    folder = tmp_path / "landed"
    frame([(1, JANUARY)], SCHEMA).write.parquet(str(folder))
    original_files = sorted(folder.iterdir())
    table = warehouse.table("days").attach(str(folder))
    table.append(frame([(MARCH, 2)], "day date, id int"))
    copied_paths = get_file_paths_by_id(table)
    table.append(frame([(3, APRIL)], SCHEMA))
    assert to_multiset(table.read()) == to_multiset(
        [(1, JANUARY), (2, MARCH), (3, APRIL)]
    )
    assert copied_paths.items() <= get_file_paths_by_id(table).items()
    assert sorted(folder.iterdir()) == original_files
    with pytest.raises(SchemaMismatch):
        table.append(frame([(4,)], "id int"))


def test_partitioned_files_can_be_attached_and_are_not_modified(
    spark, warehouse, frame, tmp_path
):
    folder = str(tmp_path / "secret token")
    df = frame([(1, JANUARY), (2, MARCH)], SCHEMA)
    df.write.parquet(folder, partitionBy="day")
    table = warehouse.table("days").attach(folder)
    table.upsert(frame([(2, APRIL)], SCHEMA), ["id"])
    table.append(frame([(3, JANUARY)], SCHEMA))
    assert to_multiset(table.read()) == to_multiset(
        [(1, JANUARY), (2, APRIL), (3, JANUARY)]
    )
    assert to_multiset(spark.read.parquet(folder)) == to_multiset(df)


def test_replaced_versions_are_listed_as_unused_but_not_deleted(
    spark, warehouse, frame
):
    table = warehouse.table("days")
    table.replace(frame([(1, JANUARY)], SCHEMA))
    original_location = table.entry.layout().location
    table.draft_replace(frame([(2, MARCH)], SCHEMA)).discard()
    table.replace(frame([(3, APRIL)], SCHEMA))
    spark.sql(f"ALTER TABLE {table.entry} RENAME TO {warehouse.table('renamed').entry}")
    assert warehouse.unused_folders() == [original_location]
    assert Path(original_location.removeprefix("file:")).exists()


def test_replace_rejects_non_parquet_table(spark, warehouse, frame):
    spark.sql(f"CREATE TABLE {warehouse.database}.days ({SCHEMA}) USING json")
    with pytest.raises(ValueError, match="not a Parquet table"):
        warehouse.table("days").replace(frame([], SCHEMA))


def test_read_during_table_swap_returns_old_rows_without_side_effects(
    warehouse, frame, monkeypatch
):
    table = warehouse.table("days", MONTHLY_PARTITIONING)
    reader = warehouse.table("days")
    read_results = []
    table.replace(frame([(1, JANUARY)], SCHEMA))
    original_rename = CatalogEntry._rename_to

    def rename_then_read(entry, destination):
        original_rename(entry, destination)
        read_results.append((reader.exists(), reader.count()))

    monkeypatch.setattr(CatalogEntry, "_rename_to", rename_then_read)
    table.upsert(frame([(2, MARCH)], SCHEMA), ["id"])
    assert read_results == [(True, 1), (True, 2)]


def test_small_upsert_avoids_key_shuffle_and_per_partition_statements(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("numbers", {"part": "id % 30"})
    statements = []
    plans = []
    table.replace(spark.range(3000, numPartitions=20))
    assert len(table.read().inputFiles()) == 30
    original_sql = spark.sql
    original_partitions_of = TableDraft._partitions_of
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    monkeypatch.setattr(
        TableDraft,
        "_partitions_of",
        lambda *args: plans.append(get_query_plan(args[1]))
        or original_partitions_of(*args),
    )
    table.upsert(spark.range(7, 8), ["id"])
    assert len(statements) < 12
    assert "BroadcastHashJoin LeftSemi" in plans[-1] and not re.search(
        r"hashpartitioning\(id#\d+L, part", plans[-1]
    )
    assert (table.count(), len(table.read().inputFiles())) == (3000, 31)


def test_append_adds_one_file_per_small_partition_regardless_of_task_count(
    spark, warehouse
):
    table = warehouse.table("numbers", {"part": "id % 6"})
    table.replace(spark.range(6))
    table.append(spark.range(6, 3000, numPartitions=20))
    assert (table.count(), len(table.read().inputFiles())) == (3000, 12)


def test_compaction_merges_small_files_splits_large_files_and_deletes_own_replaced_files(
    spark, warehouse
):
    def make_partition_df(start, end, partition_value):
        return spark.range(start, end, numPartitions=1).select(
            xxhash64("id").alias("id"), lit(partition_value).cast("int").alias("part")
        )

    table = warehouse.table("numbers", ["part"])
    size_limits = (10_000, 40_000)
    table.replace(make_partition_df(0, 20_000, 1).union(make_partition_df(0, 5, 2)))
    for i in range(3):
        table.append(make_partition_df(i, i + 1, None))
    expected_rows = to_multiset(table.read())
    unaffected_files = {path for path in table.read().inputFiles() if "part=2" in path}
    assert compact_table(table, *size_limits) == 2
    file_stats = {
        row.partition.part: (row.files, row.bytes / row.files)
        for row in get_file_statistics(table).collect()
    }
    assert (
        file_stats[None][0] == 1
        and size_limits[0] <= file_stats[1][1] <= size_limits[1]
    )
    active_files = set(table.read().inputFiles())
    assert (
        to_multiset(table.read()) == expected_rows and unaffected_files < active_files
    )
    assert {
        f"file://{path}"
        for path in Path(table.folder.removeprefix("file:")).rglob("*.parquet")
    } == active_files
    assert compact_table(table, *size_limits) == 0


def test_compaction_does_not_delete_files_from_other_runs(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(100, numPartitions=4))
    table = warehouse.table("numbers")
    original_location = table.entry.layout().location
    assert compact_table(table) == 1
    assert (
        table.count(),
        len(table.read().inputFiles()),
        warehouse.unused_folders(),
    ) == (100, 1, [original_location])


def test_compaction_reads_only_rewritten_rows_in_single_pass(spark, warehouse):
    table = warehouse.table("numbers", ["part"])
    hashed_id = xxhash64("id").alias("number")
    table.replace(spark.range(20_000).select(hashed_id, (col("id") % 2).alias("part")))
    table.append(
        spark.range(10_000).select(hashed_id, lit(0).cast("long").alias("part"))
    )
    with counted_work(spark) as metrics:
        assert compact_table(table) == 1
    assert 20_000 <= metrics["rows_read"] < 20_100


def scan_partition_statistics(table, partition_columns):
    partition = struct(*partition_columns or [lit(True)]).alias("partition")
    files_df = (
        table.read()
        .select(partition, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return to_multiset(
        files_df.groupBy("partition").agg(count("*"), F.sum("file_size"))
    )


@pytest.mark.parametrize("names", [[], ["day", "label"]])
def test_file_statistics_count_only_non_empty_data_files_with_special_partition_values(
    spark, warehouse, frame, names
):
    partitions_df = frame(
        [(JANUARY, "a/b=[c]* 100%:"), (JANUARY, None), (None, "")],
        "day date, label string",
    )
    df = spark.range(3000).select(xxhash64("id").alias("id")).crossJoin(partitions_df)
    table = warehouse.table("numbers", names)
    table.create(df.schema)
    assert get_file_statistics(table).isEmpty()
    for batch_df in (df, df, df.limit(1), df.limit(0)):
        table.append(batch_df)
    largest_file = max(
        Path(table.folder.removeprefix("file:")).rglob("*.parquet"),
        key=lambda path: path.stat().st_size,
    )
    pq.write_table(
        pq.read_schema(largest_file).empty_table(),
        largest_file.with_name("empty.parquet"),
    )
    for name in ("_hidden", ".hidden", "unfinished._COPYING_"):
        shutil.copy(largest_file, largest_file.with_name(name))
    assert to_multiset(get_file_statistics(table)) == scan_partition_statistics(
        table, names
    )


def test_file_statistics_exclude_uncommitted_stream_files(spark, warehouse, tmp_path):
    df = spark.range(3000, numPartitions=1).select(xxhash64("id").alias("id"))
    table = warehouse.table("numbers")
    df.write.parquet(str(tmp_path / "source"))
    writer = (
        spark.readStream.schema(df.schema).parquet(str(tmp_path / "source")).writeStream
    )
    writer.trigger(availableNow=True).start(
        table.stream_folder, checkpointLocation=f"{tmp_path}/at"
    ).awaitTermination()
    table.entry.register(table.stream_folder, df.schema)
    (committed_file,) = Path(table.stream_folder.removeprefix("file:")).glob(
        "*.parquet"
    )
    shutil.copy(committed_file, committed_file.with_name("uncommitted.parquet"))
    assert to_multiset(get_file_statistics(table)) == to_multiset(
        [((True,), 1, committed_file.stat().st_size)]
    )
