"""Data quality checks for source tables before staging and for warehouse tables after loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit

from tablehaul.functions.text import clean
from tablehaul.jobs.membership import (
    ACCOUNT_FIELDS,
    ACCOUNT_KEY,
    DATE_FIELDS,
    LAST_RUN_START,
    MONEY_TYPE,
    PREFERENCE_KEY,
    VISIT_KEY,
    COLUMN_WIDTHS,
    read,
)
from tablehaul.operators import profiling, reconcile
from tablehaul.operators.audit import summarise_runs
from tablehaul.operators.changes import filter_unchanged_since
from tablehaul.operators.conform import conform_by_schema
from tablehaul.operators.reconcile import union_with_label
from tablehaul.sources.manifests import audit_manifests

SOURCE_TO_TARGET = {
    "user_accounts": "landed_accounts",
    "user_preferences": "landed_preferences",
}


def count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed table's row count against its source, at shortfall thresholds of 1% and 4%."""
    counts = {
        source: reconcile.count_rows(
            src_cnt=read(spark, data_dir, source), tgt_cnt=read(spark, data_dir, target)
        )
        for source, target in SOURCE_TO_TARGET.items()
    }
    counts_by_threshold = union_with_label(counts, "source_table").select(
        "source_table",
        explode(lit([1, 4])).alias("threshold_pct"),
        "src_cnt",
        "tgt_cnt",
    )
    return reconcile.with_count_check(counts_by_threshold, col("threshold_pct") / 100)


def count_checks_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile account counts and balances by home facility to locate rows missing from the warehouse."""
    source = read(spark, data_dir, "user_accounts")
    target = read(spark, data_dir, "landed_accounts")
    return reconcile.reconcile_groups(
        source, target, ["home_facility_id"], ["balance"]
    ).select(
        "home_facility_id",
        "src_cnt",
        "tgt_cnt",
        "pct_diff",
        "passed",
        col("balance_diff").cast(MONEY_TYPE),
    )


def preference_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse preference checksums by creation date, avoiding a row-level diff."""
    source = conform_by_schema(
        read(spark, data_dir, "user_preferences"), COLUMN_WIDTHS["user_preferences"]
    )
    created_day = col("created_on").cast("date").alias("created_day")
    return reconcile.reconcile_checksums(
        source, read(spark, data_dir, "landed_preferences"), created_day
    )


def mismatched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, deleted, changed or duplicated accounts, which a row count check may not detect."""
    source = conform_by_schema(
        read(spark, data_dir, "user_accounts"), COLUMN_WIDTHS["user_accounts"]
    )
    return reconcile.diff_rows(
        source.select(*ACCOUNT_FIELDS),
        read(spark, data_dir, "landed_accounts"),
        ACCOUNT_KEY,
    )


def missed_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that are missing or stale in the warehouse and fall outside the next incremental window."""
    unchanged = filter_unchanged_since(
        read(spark, data_dir, "user_preferences"), DATE_FIELDS, LAST_RUN_START
    )
    expected_values = {
        "preference_value": clean(
            col("preference_value"),
            COLUMN_WIDTHS["user_preferences"]["preference_value"],
        )
    }
    target = read(spark, data_dir, "landed_preferences")
    candidates = unchanged.select(
        *PREFERENCE_KEY, "preference_value", greatest(*DATE_FIELDS).alias("last_change")
    )
    return reconcile.find_missing_in_target(
        candidates, target, PREFERENCE_KEY, expected_values
    )


def key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the upsert keys of source and target tables for nulls and duplicates."""
    keys_by_table = {
        "facility_visits": VISIT_KEY,
        "user_preferences": PREFERENCE_KEY,
        "landed_accounts": ACCOUNT_KEY,
        "landed_preferences": PREFERENCE_KEY,
    }
    audits = {
        name: profiling.audit_keys(read(spark, data_dir, name), key)
        for name, key in keys_by_table.items()
    }
    return union_with_label(audits, "table_name")


def text_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text values that staging would silently scrub, truncate or convert to null."""
    tables = ["user_accounts", "user_preferences", "facility_visits"]
    losses = {
        name: profiling.profile_text_loss(
            read(spark, data_dir, name), COLUMN_WIDTHS[name]
        )
        for name in tables
    }
    return union_with_label(losses, "table_name")


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew per column of the large sources, to help choose key and date fields."""
    tables = ["facility_visits", "user_preferences"]
    return union_with_label(
        {
            name: profiling.profile_columns(read(spark, data_dir, name))
            for name in tables
        },
        "table_name",
    )


def orphaned_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row. Staged tables do not enforce referential integrity."""
    accounts = read(spark, data_dir, "user_accounts")
    foreign_keys = {
        "facility_visits": {
            "user_id": accounts,
            "facility_id": read(spark, data_dir, "facilities"),
        },
        "user_preferences": {
            "user_id": accounts,
            "preference_type_id": read(spark, data_dir, "preference_types"),
        },
    }

    def find_orphans(table: str) -> DataFrame:
        df = read(spark, data_dir, table)
        orphans = {
            name: profiling.find_orphan_ids(df, name, parent)
            for name, parent in foreign_keys[table].items()
        }
        return union_with_label(orphans, "column_name")

    return union_with_label(
        {table: find_orphans(table) for table in foreign_keys}, "table_name"
    )


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manifests with delivered files, flagging those that are missing, unlisted or would load twice."""
    return audit_manifests(
        read(spark, data_dir, "feed_manifests"), read(spark, data_dir, "feed_lines")
    )


def rows_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row counts and data freshness per run for each landed table."""
    runs = {
        name: summarise_runs(read(spark, data_dir, name), DATE_FIELDS)
        for name in SOURCE_TO_TARGET.values()
    }
    return union_with_label(runs, "table_name")
