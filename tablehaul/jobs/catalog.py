"""Source catalog jobs: look up tables, plan and create their targets, and detect schema changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablehaul import StageOptions, clone_table
from tablehaul.jobs.membership import (
    create_catalog_source,
    read,
    create_seeded_warehouse,
)
from tablehaul.operators.column_types import plan_columns
from tablehaul.operators.conform import conform, map_columns
from tablehaul.operators.reconcile import union_with_label
from tablehaul.session import report_frame
from tablehaul.sources.catalog import (
    describe_table,
    scan_columns,
    detect_schema_changes,
)


def resolved_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user-supplied table names to their columns, in ordinal order. Unknown tables return no rows."""
    tables = [
        "dbo.[User_Accounts]",
        "DBO.facility_visits",
        "facilities",
        "user_preferences",
        "dbo.no_such_table",
    ]
    return scan_columns(read(spark, data_dir, "source_columns"), tables).orderBy(
        "requested", "ordinal_position"
    )


def planned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every source column to its warehouse name, type and width."""
    return plan_columns(read(spark, data_dir, "source_columns"))


def upcoming_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column changes in the source's next release, which incremental targets would not pick up."""
    return detect_schema_changes(
        read(spark, data_dir, "source_columns"), "dbo", "dbo_next"
    )


def typed_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the facilities table, defined in a PostgreSQL-style catalog, to warehouse types and widths."""
    facilities = create_catalog_source(spark, data_dir).table("facilities")
    return conform(facilities.read(), map_columns(facilities.columns), scrub=False)


def cloned_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema and row count of three targets after cloning: one recreated, one kept and one created."""
    catalog = read(spark, data_dir, "source_columns")
    warehouse = create_seeded_warehouse(
        spark, data_dir, "landed_preferences", "landed_accounts"
    )
    clone_specs = {
        "recreated": ("dbo.user_preferences", "landed_preferences", False),
        "kept": ("dbo.user_accounts", "landed_accounts", True),
        "created": ("dbo.facility_visits", "landed_visits", True),
    }
    targets = {}
    for name, (source_name, target_name, incremental) in clone_specs.items():
        target = warehouse.table(target_name)
        clone_table(
            describe_table(catalog, source_name),
            target,
            StageOptions(incremental=incremental),
        )
        targets[name] = target.read()
    columns = report_frame(
        spark,
        [
            (name, position, *field)
            for name, df in targets.items()
            for position, field in enumerate(df.dtypes, 1)
        ],
        "target_name string, column_no int, column_name string, column_type string",
    )
    labelled_rows = union_with_label(
        {name: df.select() for name, df in targets.items()}, "target_name"
    )
    counts = labelled_rows.groupBy("target_name").agg(count("*").alias("row_count"))
    return columns.join(counts, "target_name", "left").fillna({"row_count": 0})
