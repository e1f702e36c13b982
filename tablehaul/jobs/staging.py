"""Full and incremental loads of source tables into the warehouse. Most jobs return the published target table."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tablehaul import (
    ExtractArea,
    Run,
    SourceTable,
    StageOptions,
    run_sql,
    stage_table,
    stage_tables,
    sync_table,
)
from tablehaul.errors import CountCheckFailed, RunAborted, SchemaMismatch
from tablehaul.functions.times import timestamp_ntz_literal
from tablehaul.jobs.membership import (
    ACCOUNT_FIELDS,
    ACCOUNT_KEY,
    VISIT_MONTH_PARTITIONING,
    DATE_FIELDS,
    LAST_RUN_START,
    NIGHTLY_RUN,
    PREFERENCE_KEY,
    SCRIPTS_DIR,
    SINCE_LAST_RUN,
    VISIT_KEY,
    COLUMN_WIDTHS,
    create_catalog_source,
    create_file_source,
    landed,
    create_warehouse,
    create_seeded_warehouse,
)
from tablehaul.operators.changes import filter_unchanged_since
from tablehaul.operators.reconcile import union_with_label
from tablehaul.plans.staging import StageResult
from tablehaul.session import report_frame
from tablehaul.sinks.target import Target
from tablehaul.storage import new_scratch_path

log = logging.getLogger(__name__)

INCREMENTAL_OPTIONS = replace(SINCE_LAST_RUN, incremental=True)
ACCOUNT_UPSERT_OPTIONS = replace(
    INCREMENTAL_OPTIONS, select_fields=ACCOUNT_FIELDS, key_fields=ACCOUNT_KEY
)
PREFERENCE_UPSERT_OPTIONS = replace(INCREMENTAL_OPTIONS, key_fields=PREFERENCE_KEY)


def stage_or_keep_existing(
    source_table: SourceTable, target: Target, run: Run, options: StageOptions
) -> StageResult:
    """Stage a table. If the row count check fails, log a warning and keep the target's existing rows."""
    try:
        return stage_table(source_table, target, run, options)
    except CountCheckFailed as exc:
        log.warning("%s", exc)
        return exc.result


def accounts_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accounts using the column types and widths declared in the source catalog."""
    target = create_warehouse(spark).table("stg_user_accounts")
    stage_table(
        create_catalog_source(spark, data_dir).table("dbo.user_accounts"),
        target,
        NIGHTLY_RUN,
    )
    return target.read()


def visits_via_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit log via a compressed extract that other loaders can also consume."""
    target = create_warehouse(spark).table("stg_facility_visits")
    options = StageOptions(via_files=ExtractArea(new_scratch_path(spark, "extracts")))
    stage_table(
        create_file_source(spark, data_dir).table("facility_visits"),
        target,
        Run(NIGHTLY_RUN.started_at),
        options,
    )
    return target.read()


def selected_account_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a subset of account columns with aliases, one of which is a reserved word in the warehouse."""
    selectors = [
        ("Notes", "remarks"),
        "email",
        ("TIER", "partition"),
        "no_such_column",
        ("User_Id", "account_id"),
        ("tier", "grade"),
    ]
    target = create_warehouse(spark).table("stg_account_contacts")
    stage_table(
        create_file_source(spark, data_dir).table("user_accounts"),
        target,
        NIGHTLY_RUN,
        StageOptions(selectors),
    )
    return target.read()


def documents_without_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table using the schema of its data files, truncating the only column with a configured width."""
    target = create_warehouse(spark).table("stg_documents")
    stage_table(
        create_file_source(spark, data_dir).table("documents"), target, NIGHTLY_RUN
    )
    return target.read()


def changed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accounts that changed since the last run into ``landed_accounts``."""
    target = landed(spark, data_dir, "landed_accounts")
    options = replace(ACCOUNT_UPSERT_OPTIONS, from_date="2024-06-01 02:00:45")
    stage_or_keep_existing(
        create_catalog_source(spark, data_dir).table("dbo.user_accounts"),
        target,
        NIGHTLY_RUN,
        options,
    )
    return target.read()


def changed_preferences_via_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed preferences on their composite key, via a compressed extract."""
    target = landed(spark, data_dir, "landed_preferences")
    options = replace(
        PREFERENCE_UPSERT_OPTIONS,
        via_files=ExtractArea(new_scratch_path(spark, "extracts")),
    )
    stage_or_keep_existing(
        create_file_source(spark, data_dir).table("user_preferences"),
        target,
        NIGHTLY_RUN,
        options,
    )
    return target.read()


def accounts_since_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert using the target's last load time minus 24 hours as the watermark, so the scheduler need not pass a date."""
    target = landed(spark, data_dir, "landed_accounts")
    options = replace(
        ACCOUNT_UPSERT_OPTIONS, from_date=None, overlap=timedelta(hours=24)
    )
    result = stage_or_keep_existing(
        create_file_source(spark, data_dir).table("user_accounts"),
        target,
        NIGHTLY_RUN,
        options,
    )
    from_date_col = timestamp_ntz_literal(result.from_date).alias("from_date")
    return target.read().select(
        "user_id",
        "balance",
        "modified_on",
        "etl_row_update_dts",
        "etl_run_id",
        from_date_col,
    )


def reconciled_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile changes missed by date-based upserts, reloading only the keys whose rows differ from the source."""
    target = landed(spark, data_dir, "landed_preferences")
    sync_table(
        create_file_source(spark, data_dir).table("user_preferences"),
        target,
        NIGHTLY_RUN,
        PREFERENCE_KEY,
    )
    return target.read()


def bootstrapped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental job twice: the first run creates and populates the target, and the second upserts into it.

    The target is partitioned by year, so the second run does not rewrite the partitions of earlier years.
    """
    orders = create_file_source(spark, data_dir).table("orders")
    target = create_warehouse(spark).table(
        "stg_orders", {"order_year": "year(o_orderdate)"}
    )
    options = StageOptions(
        incremental=True, key_fields=["o_orderkey"], date_fields=["o_orderdate"]
    )
    stage_table(orders, target, Run.start("2024-07-01 02:00", "erp"), options)
    stage_table(
        orders,
        target,
        Run.start("2024-07-02 02:00", "erp"),
        replace(options, from_date="2000-01-01"),
    )
    return target.loaded_rows()


def visits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visits unchanged since the last run into monthly partitions, then upsert the late and corrected ones.

    The second run rewrites only the partitions that gain or lose a row, including when a visit moves to another month.
    """
    visits = create_file_source(spark, data_dir).table("facility_visits")
    target = create_warehouse(spark).table("stg_visits", VISIT_MONTH_PARTITIONING)
    unchanged_df = filter_unchanged_since(visits.read(), DATE_FIELDS, LAST_RUN_START)
    stage_table(
        SourceTable.of(visits.name, unchanged_df, COLUMN_WIDTHS[visits.name]),
        target,
        Run(LAST_RUN_START, "crm"),
    )
    stage_or_keep_existing(
        visits, target, NIGHTLY_RUN, replace(INCREMENTAL_OPTIONS, key_fields=VISIT_KEY)
    )
    return target.read().select(
        "visit_id",
        "user_id",
        "visited_at",
        "fee",
        "modified_on",
        "etl_run_id",
        "visit_month",
    )


def accounts_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to a full refresh when the selected columns no longer match the target schema."""
    accounts = create_file_source(spark, data_dir).table("user_accounts")
    target = landed(spark, data_dir, "landed_accounts")
    options = StageOptions(
        select_fields=["user_id", "tier", "birth_date", "balance", "is_active"]
    )
    try:
        stage_table(
            accounts,
            target,
            NIGHTLY_RUN,
            replace(options, incremental=True, key_fields=ACCOUNT_KEY),
        )
    except SchemaMismatch as exc:
        log.warning("%s", exc)
        stage_table(accounts, target, NIGHTLY_RUN, options)
    return target.read()


def count_check_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count check result and final target row count for each of three filtered full refreshes."""
    accounts = create_file_source(spark, data_dir).table("user_accounts")
    report_rows = []
    scenarios = [(LAST_RUN_START, 0.01), (LAST_RUN_START, 0.9), ("2000-01-01", 0.01)]
    for scenario_no, (from_date, threshold) in enumerate(scenarios, 1):
        target = landed(spark, data_dir, "landed_accounts")
        options = StageOptions(
            ACCOUNT_FIELDS, DATE_FIELDS, from_date, threshold=threshold
        )
        check = stage_or_keep_existing(accounts, target, NIGHTLY_RUN, options).check
        report_rows.append(
            (
                scenario_no,
                check.src_cnt,
                check.tgt_cnt,
                check.diff,
                check.pct_diff,
                check.passed,
                target.count(),
            )
        )
    return report_frame(
        spark,
        report_rows,
        "trial int, src_cnt bigint, new_cnt bigint, diff bigint, pct_diff double, published boolean, final_cnt bigint",
    )


def all_tables_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six source tables in a single run and report load metrics for each."""
    table_mapping = {
        "facilities": "stg_facilities",
        "dbo.[preference_types]": "stg_preference_types",
        "dbo.facility_budgets": "stg_facility_budgets",
        "dbo.user_accounts": "stg_user_accounts",
        "dbo.user_preferences": "stg_user_preferences",
        "dbo.facility_visits": "stg_facility_visits",
    }
    source = create_catalog_source(spark, data_dir)
    warehouse = create_warehouse(spark)
    results = stage_tables(
        source,
        warehouse,
        list(table_mapping),
        list(table_mapping.values()),
        NIGHTLY_RUN,
        at_once=len(table_mapping),
    )
    target_dfs = {name: warehouse.table(name).read() for name in table_mapping.values()}
    report_df = report_frame(
        spark,
        [
            (
                table_no,
                result.source,
                name,
                len(df.columns),
                result.check.src_cnt,
                result.check.tgt_cnt,
                result.check.diff,
            )
            for table_no, (result, (name, df)) in enumerate(
                zip(results, target_dfs.items()), 1
            )
        ],
        "table_no int, source_table string, target_table string, column_count int, "
        "src_cnt bigint, tgt_cnt bigint, diff bigint",
    )
    run_ids_df = union_with_label(
        {name: df.select("etl_run_id") for name, df in target_dfs.items()},
        "target_table",
    ).distinct()
    return report_df.join(run_ids_df, "target_table", "left").select(
        *report_df.columns, "etl_run_id"
    )


def multi_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert four tables from the same watermark and report each one's status. A failed row count check aborts the run."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "landed_accounts", "landed_preferences"
    )
    table_overrides = {
        "user_accounts": {"key_fields": ACCOUNT_KEY, "select_fields": ACCOUNT_FIELDS},
        "user_preferences": {"key_fields": PREFERENCE_KEY},
        "facility_visits": {"key_fields": VISIT_KEY},
        "preference_types": {"key_fields": ["preference_type_id"]},
    }
    sources = list(table_overrides)
    targets = [
        "landed_accounts",
        "landed_preferences",
        "landed_visits",
        "landed_preference_types",
    ]
    initial_counts = [
        table.count() if table.exists() else 0
        for table in map(warehouse.table, targets)
    ]
    try:
        results = stage_tables(
            create_file_source(spark, data_dir),
            warehouse,
            sources,
            targets,
            NIGHTLY_RUN,
            INCREMENTAL_OPTIONS,
            table_overrides,
        )
    except RunAborted as exc:
        if not isinstance(exc.__cause__, CountCheckFailed):
            raise
        results = [*exc.results, exc.__cause__.result]

    def summarize_result(result: StageResult, initial_count: int) -> tuple:
        check = result.check
        status = "loaded" if result.check.passed else "failed"
        deleted_count = initial_count + result.new_rows - check.tgt_cnt
        return (
            status,
            check.src_cnt,
            result.new_rows,
            deleted_count,
            check.tgt_cnt,
            check.pct_diff,
        )

    summaries = list(map(summarize_result, results, initial_counts))
    summaries += [("skipped", None, None, None, None, None)] * (
        len(sources) - len(results)
    )
    return report_frame(
        spark,
        [
            (table_no, source, *summary)
            for table_no, (source, summary) in enumerate(zip(sources, summaries), 1)
        ],
        "table_no int, source_table string, status string, src_cnt bigint, "
        "delta_rows bigint, deleted_rows bigint, tgt_cnt bigint, pct_diff double",
    )


def nightly_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end nightly load: stage visits and facilities, then aggregate them by region and day."""
    source = create_file_source(spark, data_dir)
    warehouse = create_warehouse(spark)
    table_names = ["facility_visits", "facilities"]
    stage_tables(
        source,
        warehouse,
        table_names,
        [f"stg_{name}" for name in table_names],
        NIGHTLY_RUN,
        at_once=len(table_names),
    )
    run_sql(warehouse, SCRIPTS_DIR / "region_days.sql", batch_id=NIGHTLY_RUN.run_id)
    return warehouse.table("region_days").read()
