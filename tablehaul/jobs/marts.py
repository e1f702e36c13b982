"""Build analytics marts from staged tables. Each job writes its table and returns it as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablehaul import Run, Warehouse, run_sql
from tablehaul.jobs.membership import (
    VISIT_MONTH_PARTITIONING,
    DATE_FIELDS,
    LAST_RUN_START,
    MONEY_TYPE,
    NIGHTLY_RUN,
    SCRIPTS_DIR,
    VISIT_KEY,
    create_warehouse,
    read,
    create_seeded_warehouse,
)
from tablehaul.operators.changes import filter_changed_since, filter_unchanged_since
from tablehaul.operators.hierarchy import find_roots
from tablehaul.operators.upsert import matching
from tablehaul.storage import scratch_folder

FIRST_HALF_YEAR = {"from_date": "2024-01-01", "to_date": "2024-07-01"}
VISIT_DAYS_SCHEMA = f"visit_date date, facility_id bigint, visit_rows bigint, user_count bigint, fees {MONEY_TYPE}, batch_id bigint"


def current_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the visit log, which contains retries and corrections, to the latest record per visit."""
    return _build_mart(spark, data_dir, "current_visits", ["facility_visits"])


def preference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of preference values, for preference types with history tracking enabled."""
    return _build_mart(
        spark, data_dir, "preference_history", ["preference_deltas", "preference_types"]
    )


def typed_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast preference values, which the source stores as text, into columns of their declared type."""
    return _build_mart(
        spark, data_dir, "typed_preferences", ["user_preferences", "preference_types"]
    )


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per account with its visit metrics, most visited facility and active preference count."""
    return _build_mart(
        spark,
        data_dir,
        "user_summary",
        ["user_accounts", "facility_visits", "user_preferences"],
    )


def visit_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to its account's newsletter preference as of the visit time."""
    input_tables = [
        "facility_visits",
        "landed_preferences",
        "preference_deltas",
        "preference_types",
    ]
    return _build_mart(
        spark,
        data_dir,
        "visit_preferences",
        input_tables,
        params={"preference_name": "NewsletterOptIn"},
    )


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual fees per facility and month, with a running total of the variance."""
    return _build_mart(
        spark,
        data_dir,
        "budget_variance",
        ["facility_budgets", "facility_visits"],
        **FIRST_HALF_YEAR,
    )


def facility_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per facility and calendar day, including days with no visits."""
    return _build_mart(
        spark,
        data_dir,
        "facility_calendar",
        ["facilities", "facility_visits"],
        **FIRST_HALF_YEAR,
    )


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's root referrer and its depth in the referral hierarchy."""
    accounts_df = read(spark, data_dir, "user_accounts")
    target = create_warehouse(spark).table("referral_roots")
    with scratch_folder(spark, "referrals") as scratch_dir:
        target.replace(find_roots(accounts_df, "user_id", "referrer_id", scratch_dir))
    return target.read()


def refreshed_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily summary in two batches: visits unchanged since the last run, then new, late and corrected ones."""
    visits_df = read(spark, data_dir, "facility_visits")
    warehouse = create_warehouse(spark)
    upsert_visits_and_refresh_summary(
        warehouse,
        filter_unchanged_since(visits_df, DATE_FIELDS, LAST_RUN_START),
        Run(LAST_RUN_START).run_id,
    )
    upsert_visits_and_refresh_summary(
        warehouse,
        filter_changed_since(visits_df, DATE_FIELDS, LAST_RUN_START),
        NIGHTLY_RUN.run_id,
    )
    return warehouse.table("visit_days").read()


def upsert_visits_and_refresh_summary(
    warehouse: Warehouse, delta_df: DataFrame, batch_id: int
) -> None:
    """Upsert visits into ``loaded_visits`` and recompute ``visit_days`` for the dates that gain or lose a row.

    Affected dates are persisted before the upsert overwrites the old rows, so a batch can be retried after any failure.
    """
    visits_table = warehouse.table("loaded_visits", VISIT_MONTH_PARTITIONING)
    summary_table = warehouse.table("visit_days")
    affected_visits_df = delta_df.select("visited_at")
    if visits_table.exists():
        affected_visits_df = affected_visits_df.union(
            matching(visits_table.read(), delta_df, VISIT_KEY).select("visited_at")
        )
    affected_dates_df = affected_visits_df.select(
        col("visited_at").cast("date").alias("visit_date")
    ).distinct()
    affected_dates_table = warehouse.table("touched_days")
    affected_dates_table.append(
        affected_dates_df.withColumn("batch_id", lit(batch_id).cast("long"))
    )
    visits_table.upsert(delta_df, VISIT_KEY)
    if not summary_table.exists():
        summary_table.create(StructType.fromDDL(VISIT_DAYS_SCHEMA))
    min_date = (
        affected_dates_table.read()
        .filter(col("batch_id") == batch_id)
        .agg(F.min("visit_date"))
        .first()[0]
    )
    run_sql(
        warehouse,
        SCRIPTS_DIR / "refresh_visit_days.sql",
        from_date=min_date,
        batch_id=batch_id,
    )


def visits_with_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account dimension in two batches, then the visit facts, and return the facts joined to the dimension.

    User IDs found only in visits get a placeholder dimension row, so every fact with a user ID has a match.
    """
    warehouse = create_seeded_warehouse(
        spark, data_dir, "user_accounts", "facility_visits"
    )
    id_queries_by_batch = {
        1: f"SELECT user_id FROM user_accounts WHERE created_on <= TIMESTAMP_NTZ '{LAST_RUN_START}'",
        2: "SELECT user_id FROM user_accounts UNION ALL SELECT user_id FROM facility_visits",
    }
    for batch_id, id_query in id_queries_by_batch.items():
        run_sql(
            warehouse,
            SCRIPTS_DIR / "account_dimension.sql",
            params={"ids": id_query},
            batch_id=batch_id,
        )
    run_sql(warehouse, SCRIPTS_DIR / "visit_facts.sql", batch_id=2)
    joined_df = (
        warehouse.table("fact_visits")
        .read()
        .join(warehouse.table("dim_account").read(), "account_key", "left")
    )
    return joined_df.select(
        "visit_id",
        "visited_at",
        "fee",
        "account_key",
        "user_id",
        "added_batch",
        "is_placeholder",
    )


def _build_mart(
    spark: SparkSession,
    data_dir: str,
    table: str,
    input_tables: Sequence[str],
    **kwargs,
) -> DataFrame:
    """Run the SQL script named after ``table`` and return the table it builds."""
    warehouse = create_seeded_warehouse(spark, data_dir, *input_tables)
    run_sql(warehouse, SCRIPTS_DIR / f"{table}.sql", **kwargs)
    return warehouse.table(table).read()
