"""Run SQL with parameters, date windows and batch IDs, as a scheduler would."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablehaul import BatchWindow, backfill, export_sql, monthly_windows, run_sql
from tablehaul.errors import ScriptError
from tablehaul.jobs.membership import (
    LAST_RUN_START,
    MONEY_TYPE,
    NIGHTLY_RUN,
    SCRIPTS_DIR,
    create_seeded_warehouse,
)

log = logging.getLogger(__name__)

ACTIVE_SETTINGS = """
    SELECT preference_type_id, preference_name, setting_rows, user_count, value_count, $[?batch_id] AS batch_id
    FROM (
        SELECT preference_type_id,
               count(*) AS setting_rows,
               count(DISTINCT user_id) AS user_count,
               count(DISTINCT preference_value) AS value_count
        FROM user_preferences
        WHERE is_active
        GROUP BY preference_type_id
    )
    JOIN preference_types USING (preference_type_id)
    WHERE setting_rows >= $[?min_rows]
"""

SPEND_BAND_UDF = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION spend_band(fees {MONEY_TYPE}) RETURNS STRING
    RETURN CASE WHEN fees >= 100 THEN 'high' WHEN fees > 0 THEN 'low' ELSE 'none' END
"""


def visits_of_two_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a multi-statement script that rebuilds a table and then selects from it."""
    warehouse = create_seeded_warehouse(spark, data_dir, "facility_visits")
    script = SCRIPTS_DIR / "channel_visits.sql"
    return run_sql(
        warehouse,
        script,
        params="var1-app, var2-kiosk",
        from_date="2024-06-01 07:00",
        batch_id=4711,
    )


def active_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an inline SQL query that reports usage counts per preference type."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "user_preferences", "preference_types"
    )
    return run_sql(warehouse, sql=ACTIVE_SETTINGS, params="min_rows-2", batch_id=12)


def fees_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL template with a parameterized table, grouping column and filter, including a nested parameter."""
    params = "src-facility_visits, dim-channel, cond-fee > $[?low], low--15, day-2024-03-01, DAY-1999-01-01, spare-x"
    return run_sql(
        create_seeded_warehouse(spark, data_dir, "facility_visits"),
        SCRIPTS_DIR / "fees_by.sql",
        params=params,
    )


def single_batch_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a scheduled job for May, with explicit arguments overriding its configured parameter string."""
    warehouse = create_seeded_warehouse(spark, data_dir, "facility_visits")
    params = "from_date-2024-01-01, to_date-2024-06-01, batch_id-7, batch_no-8"
    return run_sql(
        warehouse,
        SCRIPTS_DIR / "facility_days.sql",
        params=params,
        from_date="2024-05-01",
        batch_id=9,
    )


def all_time_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a windowed job without arguments, so its date window defaults to the full history."""
    return run_sql(
        create_seeded_warehouse(spark, data_dir, "user_accounts"),
        SCRIPTS_DIR / "new_accounts.sql",
    )


def preferences_in_scheduler_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a source-side job whose ISO start timestamp has fractional seconds and is truncated to whole seconds."""
    return run_sql(
        create_seeded_warehouse(spark, data_dir, "user_preferences"),
        SCRIPTS_DIR / "modified_preferences.sql",
        from_date="2024-06-01T02:00:00.750000",
        to_date="2024-06-15T12:30:00.250000",
        whole_seconds=True,
    )


def facility_usage_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script that fails partway on an invalid parameter, then recover by rerunning it with a valid one."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "facility_visits", "facilities"
    )
    script = SCRIPTS_DIR / "facility_use.sql"
    try:
        return run_sql(warehouse, script, params="sites-no_such_table", batch_id=1)
    except ScriptError as exc:
        log.warning("statement %d failed; running the script again", exc.statement_no)
        return run_sql(warehouse, script, params="sites-facilities", batch_id=2)


def cleaned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a maintenance script that deletes and updates rows of a Parquet table."""
    warehouse = create_seeded_warehouse(spark, data_dir, "landed_accounts")
    params = f"now-{NIGHTLY_RUN.started_at}"
    run_sql(
        warehouse,
        SCRIPTS_DIR / "tidy_accounts.sql",
        params=params,
        to_date="2022-01-01",
        batch_id=NIGHTLY_RUN.run_id,
    )
    return warehouse.table("landed_accounts").read()


def merged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single ``MERGE`` that updates changed accounts, inserts new ones and deletes those missing from the source."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "landed_accounts", "user_accounts"
    )
    params = f"now-{NIGHTLY_RUN.started_at}"
    run_sql(
        warehouse,
        SCRIPTS_DIR / "merge_accounts.sql",
        params=params,
        from_date=LAST_RUN_START,
        batch_id=NIGHTLY_RUN.run_id,
    )
    return warehouse.table("landed_accounts").read()


def monthly_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a script's full result as gzip files for the billing system and return the exported lines."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "facility_visits", "user_accounts"
    )
    window = BatchWindow("2024-01-01", "2024-07-01", 31)
    export_result = export_sql(
        warehouse,
        SCRIPTS_DIR / "monthly_statements.sql",
        f"{warehouse.root}/statements",
        **vars(window),
    )
    return spark.read.text(export_result.folder).toDF("line_text")


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a production-style script that combines deletes, merges, updates, assertions and a registered SQL UDF."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "landed_accounts", "landed_preferences", "facility_visits"
    )
    spark.sql(SPEND_BAND_UDF)
    script = SCRIPTS_DIR / "account_activity.sql"
    return run_sql(
        warehouse,
        script,
        from_date="2024-04-01",
        to_date="2024-07-01",
        batch_id=NIGHTLY_RUN.run_id,
    )


def backfilled_facility_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a summary month by month, then reload three weeks, rewriting only the two affected monthly partitions."""
    warehouse = create_seeded_warehouse(spark, data_dir, "facility_visits")
    summary_table = warehouse.table("facility_days", partition_by=["visit_month"])
    schema_ddl = f"visit_date date, facility_id bigint, visit_rows bigint, fees {MONEY_TYPE}, batch_id int, visit_month date"
    summary_table.create(StructType.fromDDL(schema_ddl))
    windows = [
        *monthly_windows(date(2024, 1, 1), date(2024, 7, 1)),
        BatchWindow("2024-03-20", "2024-04-10", 7),
    ]
    backfill(
        warehouse,
        SCRIPTS_DIR / "reload_facility_days.sql",
        windows,
        f"{warehouse.root}/backfill-progress",
    )
    return summary_table.read().drop("visit_month")
