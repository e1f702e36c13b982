"""Update landed tables by key and compact them. Each job works on a copy and returns that copy or a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, zeroifnull

from tablehaul.jobs.membership import (
    MONEY_TYPE,
    NIGHTLY_RUN,
    PREFERENCE_KEY,
    COLUMN_WIDTHS,
    landed,
    read,
)
from tablehaul.operators.audit import with_audit_columns, with_audit_columns_from
from tablehaul.operators.conform import conform_by_schema
from tablehaul.operators.upsert import (
    get_latest_versions,
    preview_upsert,
    compute_upsert_history,
)
from tablehaul.plans.compaction import compact_table, get_file_statistics
from tablehaul.sinks.warehouse import Table
from tablehaul.storage import computed


def transform_nightly_preferences(preferences: DataFrame) -> DataFrame:
    """Conform raw preferences to the warehouse schema and add the nightly run's audit columns."""
    return with_audit_columns(
        conform_by_schema(
            preferences.drop("extracted_at"), COLUMN_WIDTHS["user_preferences"]
        ),
        NIGHTLY_RUN,
    )


def transform_preference_extracts(extracts: DataFrame) -> DataFrame:
    """Conform raw extracts and add audit columns, treating each extract as a separate run. Supports streaming."""
    conformed = conform_by_schema(extracts, COLUMN_WIDTHS["user_preferences"])
    return with_audit_columns_from(
        conformed, col("extracted_at"), NIGHTLY_RUN.source_system
    )


def refreshed_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, which also removes rows deleted from the source and accumulated null-key rows."""
    target = landed(spark, data_dir, "landed_preferences")
    target.replace(
        transform_nightly_preferences(read(spark, data_dir, "user_preferences"))
    )
    return target.read()


def upserted_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending extracts as a single delta, keeping every version of a key that they contain."""
    target = landed(spark, data_dir, "landed_preferences")
    target.upsert(
        transform_nightly_preferences(read(spark, data_dir, "preference_deltas")),
        PREFERENCE_KEY,
    )
    return target.read()


def appended_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending extracts without matching on keys, keeping both old and new versions."""
    target = landed(spark, data_dir, "landed_preferences")
    target.append(
        transform_nightly_preferences(read(spark, data_dir, "preference_deltas"))
    )
    return target.read()


def preferences_without_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target rows whose key appears in a pending extract, without inserting replacements."""
    target = landed(spark, data_dir, "landed_preferences")
    target.delete_matched(read(spark, data_dir, "preference_deltas"), PREFERENCE_KEY)
    return target.read()


def purged_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target rows whose key no longer exists in the source."""
    target = landed(spark, data_dir, "landed_preferences")
    target.purge(read(spark, data_dir, "user_preferences"), PREFERENCE_KEY)
    return target.read()


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-key effect of upserting the pending extracts, without modifying the target."""
    target = read(spark, data_dir, "landed_preferences")
    delta = read(spark, data_dir, "preference_deltas")
    return preview_upsert(target, delta, PREFERENCE_KEY)


def replayed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a backlog of extracts in a single rewrite of the target, and report each extract's effect."""
    target = landed(spark, data_dir, "landed_preferences")
    extracts = read(spark, data_dir, "preference_deltas")
    history = compute_upsert_history(
        target.read(), extracts, PREFERENCE_KEY, "extracted_at"
    )
    latest_versions = transform_preference_extracts(
        get_latest_versions(extracts, PREFERENCE_KEY, "extracted_at")
    )
    target.upsert(latest_versions.drop("extracted_at"), PREFERENCE_KEY)
    return history


def compact_visits(target: Table) -> DataFrame:
    """Compact a visit table partitioned by month, and report control totals and file statistics per partition."""
    stats_before = computed(
        get_file_statistics(target).select(
            "partition", col("files").alias("files_before")
        )
    )
    compact_table(target)
    by_month = target.read().groupBy(struct("visit_month").alias("partition"))
    totals = by_month.agg(
        count("*").alias("row_count"),
        count_distinct("etl_run_id").alias("run_count"),
        zeroifnull(F.sum("fee")).cast(MONEY_TYPE).alias("fees"),
    )
    stats_after = get_file_statistics(target).toDF(
        "partition", "files_after", "bytes_after"
    )
    return (
        totals.join(stats_before, "partition")
        .join(stats_after, "partition")
        .select("partition.*", "*")
        .drop("partition")
    )
