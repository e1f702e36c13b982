"""Shared job configuration and helpers: the nightly run, table keys, column widths, and source and warehouse setup."""

from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tablehaul import FolderSource, Run, StageOptions, Warehouse
from tablehaul.sinks.warehouse import Table
from tablehaul.storage import new_scratch_path, generate_unique_name

SCRIPTS_DIR = files("tablehaul.jobs") / "scripts"

NIGHTLY_RUN = Run.start("2024-07-01 02:00", "crm")
LAST_RUN_START = datetime(2024, 6, 1, 2)
DATE_FIELDS = ("created_on", "modified_on")
SINCE_LAST_RUN = StageOptions(date_fields=DATE_FIELDS, from_date=LAST_RUN_START)

ACCOUNT_KEY = ("user_id",)
PREFERENCE_KEY = ("user_id", "preference_type_id")
VISIT_KEY = ("visit_id",)

VISIT_MONTH_PARTITIONING = {"visit_month": "trunc(CAST(visited_at AS DATE), 'month')"}

# Columns of user_accounts that are loaded into landed_accounts.
ACCOUNT_FIELDS = (
    "user_id",
    "display_name",
    "email",
    "home_facility_id",
    "balance",
    "is_active",
    *DATE_FIELDS,
)

# Warehouse text column widths in UTF-8 bytes, for jobs that do not use the source catalog.
COLUMN_WIDTHS = {
    "documents": {"text": 2000},
    "facilities": {
        "site_uuid": 50,
        "facility_name": 30,
        "region_name": 10,
        "profile_text": 2000,
    },
    "facility_visits": {"channel": 20, "remark": 200},
    "preference_types": {
        "preference_name": 100,
        "value_data_type": 50,
        "created_by": 50,
        "modified_by": 50,
    },
    "user_accounts": {"display_name": 40, "email": 80, "notes": 2000},
    "user_preferences": {"preference_value": 100, "modified_by": 50},
}

MONEY_TYPE = "decimal(38,2)"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return FolderSource(spark, data_dir).read(table_name)


def create_file_source(spark: SparkSession, data_dir: str) -> FolderSource:
    """Create a source that takes its schemas from the data files and its text widths from ``COLUMN_WIDTHS``."""
    return FolderSource(spark, data_dir, widths=COLUMN_WIDTHS)


def create_catalog_source(spark: SparkSession, data_dir: str) -> FolderSource:
    """Create a source that takes its schemas from the ``source_columns`` catalog."""
    return FolderSource(
        spark, data_dir, catalog=read(spark, data_dir, "source_columns")
    )


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark,
        f"membership_{generate_unique_name()}",
        new_scratch_path(spark, "warehouse"),
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse seeded with the given tables from ``data_dir``."""
    warehouse = create_warehouse(spark)
    source = FolderSource(spark, data_dir)
    for table_name in table_names:
        warehouse.table(table_name).attach(source.path(table_name))
    return warehouse


def landed(spark: SparkSession, data_dir: str, table_name: str) -> Table:
    """Return a target table seeded with the output of a previous run."""
    return create_seeded_warehouse(spark, data_dir, table_name).table(table_name)
