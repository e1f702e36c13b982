"""Failure recovery jobs: fail a run between write and publish, retry it, and report the state visible to readers."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tablehaul import Run, StageOptions, stage_tables
from tablehaul.errors import RunAborted
from tablehaul.jobs.membership import (
    PREFERENCE_KEY,
    create_file_source,
    landed,
    create_warehouse,
)
from tablehaul.jobs.staging import PREFERENCE_UPSERT_OPTIONS, stage_or_keep_existing
from tablehaul.operators.reconcile import union_with_label
from tablehaul.operators.upsert import has_non_null_key
from tablehaul.session import report_frame
from tablehaul.sinks.target import Draft

ATTEMPTS = {
    attempt: Run.start(f"2024-07-01 {attempt + 1:02}:00", "crm")
    for attempt in (1, 2, 3)
}


class SimulatedFailure(Exception):
    """Simulates a cluster failure at the riskiest point: after files are written but before they are published."""


def stop(draft: Draft) -> None:
    raise SimulatedFailure(f"stopped before publishing {draft.table.name}")


def interrupted_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report target row counts per attempt and table when a three-table load fails on its second table and is retried."""
    source = create_file_source(spark, data_dir)
    warehouse = create_warehouse(spark)
    table_names = ["user_accounts", "facility_visits", "user_preferences"]

    def summarize_published_tables() -> DataFrame:
        summaries = {}
        for name in table_names:
            table = warehouse.table(name)
            df = (
                table.read()
                if table.exists()
                else report_frame(spark, [], "etl_run_id bigint")
            )
            summaries[name] = df.agg(
                count("*").alias("row_count"),
                F.min("etl_run_id").alias("min_run_id"),
                F.max("etl_run_id").alias("max_run_id"),
            )
        return union_with_label(summaries, "source_table")

    try:
        stage_tables(
            source,
            warehouse,
            table_names,
            table_names,
            ATTEMPTS[1],
            StageOptions(),
            {table_names[1]: {"before_publish": stop}},
        )
    except RunAborted as exc:
        if not isinstance(exc.__cause__, SimulatedFailure):
            raise
    after_failure_df = summarize_published_tables()
    stage_tables(source, warehouse, table_names, table_names, ATTEMPTS[2])
    return union_with_label(
        {1: after_failure_df, 2: summarize_published_tables()}, "attempt"
    )


def interrupted_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report target row counts per attempt and run ID when an upsert fails, is retried and then runs again.

    This also shows why keys should be non-null: rows with a null key never match, so each upsert duplicates them.
    """
    preferences = create_file_source(spark, data_dir).table("user_preferences")
    target = landed(spark, data_dir, "landed_preferences")
    snapshots = {}
    for attempt, run in ATTEMPTS.items():
        with suppress(SimulatedFailure):
            options = replace(
                PREFERENCE_UPSERT_OPTIONS, before_publish=stop if attempt == 1 else None
            )
            stage_or_keep_existing(preferences, target, run, options)
        snapshots[attempt] = target.read()
    return (
        union_with_label(snapshots, "attempt")
        .groupBy("attempt", "etl_run_id")
        .agg(
            count("*").alias("row_count"),
            count_if(~has_non_null_key(PREFERENCE_KEY)).alias("null_key_rows"),
        )
    )
