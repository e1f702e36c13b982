from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct, raise_error

from tablehaul import (
    ExtractArea,
    Run,
    SourceTable,
    SparkSource,
    StageOptions,
    TextFormat,
    clone_table,
    stage_table,
    stage_tables,
    sync_table,
)
from tablehaul.errors import (
    CountCheckFailed,
    RunAborted,
    SchemaMismatch,
    SourceNotFound,
)
from tests.expected import to_multiset

SCHEMA = "id int, name string, changed timestamp_ntz"
MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))
UPSERT_OPTIONS = StageOptions(
    incremental=True, key_fields=["id"], date_fields=["changed"]
)


@pytest.fixture
def people(frame):
    return SourceTable.of(
        "people",
        frame([(1, "Ada\nL", MAY), (2, "None", MAY), (3, "", JULY)], SCHEMA),
        {"name": 4},
    )


def names(table):
    return to_multiset(table.read().select("id", "name"))


def make_unreadable_table(table):
    return SourceTable.of(
        table.name,
        table.read().filter(raise_error("the source was read").cast("boolean")),
    )


def test_full_refresh_is_idempotent(warehouse, people):
    target = warehouse.table("people")
    stage_table(people, target, Run(JUNE, "crm"))
    result = stage_table(people, target, Run(JULY, "crm"))
    assert (result.new_rows, result.check.diff) == (3, 0)
    assert names(target) == to_multiset([(1, "Ada "), (2, "None"), (3, "")])
    assert {row[3:] for row in target.read().collect()} == {
        ("crm", JULY, JULY, Run(JULY).run_id)
    }


@pytest.mark.parametrize(
    "text_format", [TextFormat("\t", gzip=True), TextFormat(",", quoted=True)]
)
def test_staging_via_files_matches_direct_load_except_for_null_marker(
    warehouse, people, tmp_path, text_format
):
    target = warehouse.table("people")
    extract_area = ExtractArea(str(tmp_path), "test", text_format)
    stage_table(people, target, Run(JULY), StageOptions(via_files=extract_area))
    assert names(target) == to_multiset([(1, "Ada "), (2, None), (3, "")])
    assert (tmp_path / "test" / f"{warehouse.database}-people").is_dir()


def test_refresh_failing_count_check_is_rejected_and_cleaned_up(warehouse, people):
    target = warehouse.table("people")
    filtered_options = StageOptions(date_fields=["changed"], from_date=JUNE)
    stage_table(people, target, Run(JUNE))
    with pytest.raises(CountCheckFailed, match=r"2 rows short .* 0\.666667"):
        stage_table(people, target, Run(JULY), filtered_options)
    assert target.count() == 3 and warehouse.unused_folders() == []
    stage_table(people, target, Run(JULY), replace(filtered_options, threshold=0.7))
    assert target.count() == 1


@pytest.mark.parametrize(
    ("options", "error"),
    [
        (StageOptions(incremental=True), ValueError),
        (
            replace(UPSERT_OPTIONS, key_fields=["id"], select_fields=[("id", "key")]),
            ValueError,
        ),
        (replace(UPSERT_OPTIONS, date_fields=["unknown"]), ValueError),
        (StageOptions(select_fields=["unknown"]), ValueError),
        (replace(UPSERT_OPTIONS, select_fields=["id", "name"]), SchemaMismatch),
    ],
)
def test_invalid_options_fail_before_source_is_read(warehouse, people, options, error):
    target = warehouse.table("people")
    clone_table(people.columns, target)
    with pytest.raises(error):
        stage_table(make_unreadable_table(people), target, Run(JULY), options)


def test_upsert_truncates_strings_to_target_column_width(warehouse, people, frame):
    target = warehouse.table("people")
    clone_table(people.columns, target)
    widened_source = SourceTable.of(
        "people", frame([(1, "Augusta", MAY)], SCHEMA), {"name": 40}
    )
    stage_table(widened_source, target, Run(JULY), UPSERT_OPTIONS)
    assert names(target) == to_multiset([(1, "Augu")])


def test_incremental_watermark_comes_from_last_published_load(warehouse, people):
    def reject_draft(draft):
        raise PermissionError(f"{draft.added().count()} new rows await approval")

    target = warehouse.table("people")
    options = replace(UPSERT_OPTIONS, overlap=timedelta(days=1))
    assert (
        stage_table(people, target, Run(JUNE.replace(second=30)), options).from_date
        is None
    )
    with pytest.raises(PermissionError, match="1 new rows"):
        stage_table(
            people, target, Run(JULY), replace(options, before_publish=reject_draft)
        )
    result = stage_table(people, target, Run(JULY), options)
    assert (result.from_date, result.new_rows) == (datetime(2024, 5, 31), 1)


def test_sync_reloads_only_mismatched_keys(warehouse, frame):
    def make_source(*rows):
        return SourceTable.of("people", frame(rows, "id int, name string"))

    target = warehouse.table("people")
    initial_rows = (
        (1, "same"),
        (2, None),
        (3, "gone"),
        (4, "twice"),
        (4, "twice"),
        (None, "same"),
    )
    stage_table(make_source(*initial_rows), target, Run(JUNE))
    current_rows = (1, "same"), (2, "filled"), (4, "twice"), (5, "new"), (None, "same")
    for start_time, mismatched_key_count in [(JULY, 4), (JULY + timedelta(days=1), 0)]:
        assert (
            sync_table(make_source(*current_rows), target, Run(start_time), ["id"])
            == mismatched_key_count
        )
        assert names(target) == to_multiset(current_rows)
        assert {
            row.id for row in target.read().collect() if row.etl_row_update_dts == JULY
        } == {2, 4, 5}


@pytest.mark.parametrize("at_once", [1, 3])
def test_multi_table_run_aborts_on_first_failure(spark, warehouse, people, at_once):
    for name in "abc":
        people.read().createOrReplaceTempView(f"people_{name}")
    table_names = ["people_a", "people_b", "people_c"], ["a", "b", "c"]
    failing_overrides = {"people_b": {"date_fields": ["changed"], "from_date": JUNE}}
    with pytest.raises(RunAborted, match="people_b") as exc_info:
        stage_tables(
            SparkSource(spark),
            warehouse,
            *table_names,
            Run(JULY),
            overrides=failing_overrides,
            at_once=at_once,
        )
    assert [result.source for result in exc_info.value.results] == ["people_a"]
    assert [warehouse.table(name).exists() for name in "abc"] == [True, False, False]
    assert warehouse.unused_folders() == []


def test_multi_table_run_validates_all_tables_before_loading(spark, warehouse, people):
    people.read().createOrReplaceTempView("people_a")
    with pytest.raises(ValueError):
        stage_tables(SparkSource(spark), warehouse, ["people_a"], ["a", "b"], Run(JULY))
    with pytest.raises(SourceNotFound):
        stage_tables(
            SparkSource(spark), warehouse, ["people_a", "nobody"], ["a", "b"], Run(JULY)
        )
    assert not warehouse.table("a").exists()


def test_task_retries_do_not_duplicate_rows(spark, warehouse, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    flaky_df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    target = warehouse.table("ids")
    options = StageOptions(via_files=ExtractArea(str(tmp_path)), threshold=0)
    assert (
        stage_table(
            SourceTable.of("ids", flaky_df), target, Run(JULY), options
        ).new_rows
        == 50_000
    )
    assert tuple(target.read().agg(count("*"), count_distinct("id")).first()) == (
        50_000,
        50_000,
    )


def test_failure_cancels_in_progress_table_writes(spark, warehouse, people):
    people.read().createOrReplaceTempView("people_a")
    spark.range(10**13, numPartitions=1).filter(
        "xxhash64(id) = 0"
    ).createOrReplaceTempView("endless")
    table_names = ["people_a", "endless"], ["a", "b"]
    failing_overrides = {"people_a": {"date_fields": ["changed"], "from_date": JUNE}}
    with pytest.raises(RunAborted, match="people_a"):
        stage_tables(
            SparkSource(spark),
            warehouse,
            *table_names,
            Run(JULY),
            overrides=failing_overrides,
            at_once=2,
        )
