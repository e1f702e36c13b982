"""Test that streaming loads produce the same tables regardless of arrival order, batching and restarts."""

import os
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tablehaul import TextFormat
from tablehaul.jobs import streams
from tablehaul.streaming.arrivals import (
    StreamOptions,
    read_text_stream,
    read_parquet_stream,
)
from tablehaul.streaming.landing import (
    append_deduplicated_stream,
    append_stream,
    load_line_stream,
)
from tablehaul.streaming.totals import aggregate_hourly_totals, write_totals_stream
from tablehaul.streaming.upserts import upsert_stream
from tests.expected import to_multiset

CHANGE_SCHEMA = "id int, value string, version int"


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return str(tmp_path / "arrivals")


@pytest.fixture
def run_waves(frame, folder, options):
    """Return a helper that writes each input batch, runs the query and deletes the last commit to force a replay."""

    def run(start_query, schema, *batches):
        for batch in batches:
            frame(batch, schema).coalesce(1).write.parquet(folder, mode="append")
            start_query().awaitTermination()
            delete_last_commit(options)

    return run


def delete_last_commit(options):
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the commit."""
    commits_dir = Path(options.checkpoint, "commits")
    last_batch_id = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    for path in [
        commits_dir / last_batch_id,
        *commits_dir.glob(f"*.{last_batch_id}.*"),
        *commits_dir.glob(f"{last_batch_id}.*"),
    ]:
        path.unlink()


def test_append_preserves_input_duplicates_and_adds_none_on_replay(
    spark, warehouse, folder, options, run_waves
):
    target = warehouse.table("log")
    first_batch = [(1, "a", 1), (1, "a", 1)]
    second_batch = [(1, "a", 1), (None, None, 2)]
    run_waves(
        lambda: append_stream(
            read_parquet_stream(spark, folder, CHANGE_SCHEMA), target, options
        ),
        CHANGE_SCHEMA,
        first_batch,
        second_batch,
    )
    assert to_multiset(target.read()) == to_multiset(first_batch + second_batch)
    with pytest.raises(ValueError, match="only the rows that its stream writes"):
        target.append(target.read())


def test_long_running_query_ingests_new_files_regardless_of_age(
    spark, warehouse, folder, options
):
    target = warehouse.table("lines")
    query = append_stream(
        read_text_stream(spark, folder),
        target,
        replace(options, every="100 milliseconds"),
    )
    try:
        for name, age_seconds in [("fresh", 0), ("a year old", 365 * 86400)]:
            temp_file = Path(folder).with_name(name)
            temp_file.write_text(name)
            os.utime(temp_file, (0, temp_file.stat().st_mtime - age_seconds))
            temp_file.rename(Path(folder, name))
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(target.read().select("line_text")) == to_multiset(
        [("fresh",), ("a year old",)]
    )


def test_append_stream_rejects_table_with_batch_written_rows(
    spark, warehouse, frame, folder, options
):
    target = warehouse.table("log")
    target.replace(frame([(1, "a", 1)], CHANGE_SCHEMA))
    with pytest.raises(ValueError, match="not written by a stream"):
        append_stream(
            read_parquet_stream(spark, folder, CHANGE_SCHEMA), target, options
        )


def test_changes_are_deduplicated_across_restarts(
    spark, warehouse, folder, options, run_waves
):
    target = warehouse.table("changes")
    run_waves(
        lambda: append_deduplicated_stream(
            read_parquet_stream(spark, folder, CHANGE_SCHEMA),
            target,
            options,
            ignore=["version"],
        ),
        CHANGE_SCHEMA,
        [(1, "a", 1), (1, "a", 1), (None, None, 1)],
        [(1, "a", 2), (1, "A", 2), (None, None, 2)],
    )
    assert to_multiset(target.read()) == to_multiset([(1, "a"), (1, "A"), (None, None)])


@pytest.mark.parametrize(
    "partition_by", [None, {"half": "id DIV 3"}], ids=["whole", "partitioned"]
)
def test_upsert_stream_handles_late_split_and_replayed_batches(
    spark, warehouse, frame, folder, options, run_waves, partition_by
):
    target = warehouse.table("current", partition_by)
    target.replace(
        frame(
            [(1, "old"), (4, "old"), (4, "old"), (None, "old")], "id int, value string"
        )
    )
    run_waves(
        lambda: upsert_stream(
            read_parquet_stream(spark, folder, CHANGE_SCHEMA),
            target,
            ["id"],
            "version",
            options,
        ),
        CHANGE_SCHEMA,
        [(1, "new", 5), (2, "first half", 5), (3, "outdated", 5), (None, "keyless", 5)],
        [(1, "late", 4), (2, "second half", 5), (3, "newer", 6), (None, "keyless", 4)],
    )
    assert to_multiset(target.read().select("id", "value")) == to_multiset(
        [
            (1, "new"),
            (2, "first half"),
            (2, "second half"),
            (3, "newer"),
            (4, "old"),
            (4, "old"),
        ]
        + [(None, "old"), (None, "keyless"), (None, "keyless")]
    )
    assert target.schema().names == ["id", "value"]
    target.upsert(frame([(4, "by hand")], "id int, value string"), ["id"])
    assert target.count() == 8


def test_micro_batch_rewrites_only_affected_partitions(
    spark, warehouse, frame, folder, options, run_waves
):
    target = warehouse.table("current", {"tens": "id DIV 10"})
    target.replace(frame([(1, "old"), (11, "old")], "id int, value string"))
    unaffected_files = {path for path in target.read().inputFiles() if "tens=1" in path}
    batches = [[(1, f"version {version}", version)] for version in range(3)]
    changes_df = read_parquet_stream(spark, folder, CHANGE_SCHEMA)
    run_waves(
        lambda: upsert_stream(
            changes_df, target, ["id"], "version", options, free_replaced=True
        ),
        CHANGE_SCHEMA,
        *batches,
    )
    assert to_multiset(target.loaded_rows()) == to_multiset(
        [(1, "version 2"), (11, "old")]
    )
    assert unaffected_files < set(target.read().inputFiles())
    assert len(list(Path(target.folder.removeprefix("file:")).rglob("*.parquet"))) == 3


def test_late_rows_are_aggregated_by_event_hour(
    spark, warehouse, folder, options, run_waves
):
    schema = "at timestamp_ntz, arrived timestamp_ntz, fee int"
    target = warehouse.table("totals")
    event_time = datetime(2024, 3, 10, 2, 30)
    an_hour_later = datetime(2024, 3, 10, 3, 30)
    next_year = datetime(2025, 1, 1)
    run_waves(
        lambda: write_totals_stream(
            aggregate_hourly_totals(
                read_parquet_stream(spark, folder, schema), "at", "arrived", "fee"
            ),
            target,
            options,
        ),
        schema,
        [
            (event_time, an_hour_later, 1),
            (next_year, None, None),
            (None, event_time, 9),
        ],
        [(event_time, next_year, 2)],
    )
    assert to_multiset(target.read()) == to_multiset(
        [(event_time.replace(minute=0), 2, 3, 1, next_year), (next_year, 1, 0, 0, None)]
    )


def test_each_line_is_written_to_target_or_quarantine_exactly_once(
    spark, warehouse, folder, options
):
    target = warehouse.table("pairs")
    quarantine = warehouse.table("rejects")
    schema = StructType.fromDDL("id int, name string")
    # The malformed lines are synthetic test data.
    for name, text in {"first": "1|a\n1|a\n\n", "second": "x|b\n2|b\n"}.items():
        Path(folder, name).write_text(text)
        lines_df = read_text_stream(spark, folder)
        load_line_stream(
            lines_df, target, quarantine, schema, TextFormat(), options
        ).awaitTermination()
        delete_last_commit(options)
    assert to_multiset(target.read().select("id", "name")) == to_multiset(
        [(1, "a"), (1, "a"), (2, "b")]
    )
    assert to_multiset(quarantine.read().select("line_text", "reason")) == to_multiset(
        [("", "field_count"), ("x|b", "id")]
    )


def test_visit_streams_clean_and_aggregate_input(warehouse, frame, folder, tmp_path):
    event_time = datetime(2024, 6, 1, 9, 30)
    late_arrival = datetime(2024, 6, 1, 11)
    visits = [
        (1, 7, 1, "app", event_time, 5, Decimal(2), "two\nlines", event_time, None),
        (2, 7, 1, "web", event_time, 5, None, None, late_arrival, None),
    ]
    frame(visits, streams.VISIT_SCHEMA).write.parquet(folder, mode="append")
    for job in (streams.land_visits, streams.total_visits):
        job(
            folder,
            warehouse.table(job.__name__),
            StreamOptions(str(tmp_path / job.__name__)),
        ).awaitTermination()
    landed_df = (
        warehouse.table("land_visits").read().select("visit_id", "remark", "etl_run_id")
    )
    assert to_multiset(landed_df) == to_multiset(
        [(1, "two lines", 1719799200), (2, None, 1719799200)]
    )
    assert to_multiset(warehouse.table("total_visits").read()) == to_multiset(
        [(event_time.replace(minute=0), 2, 2, 1, late_arrival)]
    )


def test_preference_streams_keep_latest_extract_and_deduplicate_changes(
    warehouse, frame, folder, tmp_path
):
    values_by_day = {3: "on", 6: "on", 9: "off"}
    extracts = [
        (datetime(2024, 6, day), 7, 1, value, True, None, None, None)
        for day, value in values_by_day.items()
    ]
    frame(extracts, streams.EXTRACT_SCHEMA).write.parquet(folder, mode="append")
    for job in (streams.follow_preferences, streams.collect_preference_changes):
        job(
            folder,
            warehouse.table(job.__name__),
            StreamOptions(str(tmp_path / job.__name__)),
        ).awaitTermination()
    current_df = (
        warehouse.table("follow_preferences")
        .read()
        .select("preference_value", "is_active", "etl_row_update_dts")
    )
    assert to_multiset(current_df) == to_multiset([("off", 1, datetime(2024, 6, 9))])
    assert to_multiset(
        warehouse.table("collect_preference_changes").read().select("preference_value")
    ) == to_multiset([("on",), ("off",)])


def test_valid_charge_files_leave_quarantine_empty(warehouse, folder, options):
    target = warehouse.table("charges")
    quarantine = warehouse.table("rejects")
    Path(folder, "charges").write_text(
        "1\t7\t2024-06-01\t9.50\t2024-06-01 10:00:00\tNone\n"
    )
    streams.load_charges(folder, target, quarantine, options).awaitTermination()
    assert to_multiset(
        target.read().select("charge_id", "amount", "memo")
    ) == to_multiset([(1, Decimal("9.5"), None)])
    assert quarantine.entry.partitions() == []
