"""Export tables as delimited files for downstream systems. Each job reads its output back and returns it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablehaul import (
    EXTRACT_FORMAT,
    ExtractArea,
    LoadOptions,
    Run,
    StageOptions,
    TextFormat,
    clone_table,
    extract_rows,
    load_files,
    write_manifest,
)
from tablehaul.errors import DelimiterCollision
from tablehaul.jobs.membership import (
    NIGHTLY_RUN,
    SINCE_LAST_RUN,
    COLUMN_WIDTHS,
    create_file_source,
    create_warehouse,
    read,
)
from tablehaul.operators.column_types import describe_schema
from tablehaul.operators.reconcile import union_with_label
from tablehaul.session import report_frame
from tablehaul.sinks.delimited import Manifest
from tablehaul.sinks.target import Target
from tablehaul.sources.delimited import Paths, read_lines
from tablehaul.storage import new_scratch_path

FEE_FIELDS = ["visit_id", "user_id", "facility_id", "visited_at", "fee"]
PREFERENCE_SCHEMA = """
    user_id bigint, preference_type_id bigint, preference_value string, is_active boolean,
    created_on timestamp_ntz, modified_on timestamp_ntz, modified_by string
"""


def preference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all preferences with their audit columns as gzipped, tab-delimited text for bulk loading."""
    area = ExtractArea(new_scratch_path(spark, "extracts"))
    preferences = extract_rows(
        create_file_source(spark, data_dir).table("user_preferences"), NIGHTLY_RUN
    )
    extract = area.export(preferences, "landing.user_preferences")
    return read_lines(spark, extract.folder, area.text_format).select("line_text")


def pipe_delimited_visit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export changed visits' channels and remarks as pipe-delimited text, rejecting any export with a delimiter collision."""
    visits = create_file_source(spark, data_dir).table("facility_visits")
    area = ExtractArea(new_scratch_path(spark, "extracts"), text_format=TextFormat("|"))
    results = {}
    for name, field in {"channels": "channel", "remarks": "remark"}.items():
        options = replace(SINCE_LAST_RUN, select_fields=["visit_id", field])
        try:
            extract = area.export(
                extract_rows(visits, Run(NIGHTLY_RUN.started_at), options), name
            )
        except DelimiterCollision as exc:
            results[name] = report_frame(
                spark, [(None, exc.rows)], "line_text string, clashing_rows bigint"
            )
        else:
            lines = read_lines(spark, extract.folder, area.text_format)
            results[name] = lines.select(
                "line_text", lit(0).cast("bigint").alias("clashing_rows")
            )
    return union_with_label(results, "export_name")


def accounts_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts as quoted CSV and reload them, preserving commas and quotes in free-text columns."""
    fields = ["user_id", "display_name", "balance", "notes", "modified_on"]
    accounts = read(spark, data_dir, "user_accounts").select(fields)
    area = ExtractArea(
        new_scratch_path(spark, "extracts"), text_format=TextFormat(",", quoted=True)
    )
    target = create_warehouse(spark).table("exchanged_accounts")
    load_files(
        area.export(accounts, "accounts").folder,
        target,
        LoadOptions(area.text_format, accounts.schema),
    )
    return target.read()


def publish_visit_fees(visits: DataFrame, area: ExtractArea) -> Manifest:
    """Export ``FEE_FIELDS`` for billing and write a manifest of those files, so that unrelated files are not loaded."""
    extract = area.export(visits.select(FEE_FIELDS), "billing.visit_fees")
    return write_manifest(
        visits.sparkSession, extract.files, f"{extract.folder}-manifests"
    )


def restore_preferences(extract_paths: Paths, target: Target) -> None:
    """Overwrite the landed preferences from archived gzip extracts, which already include the audit columns."""
    columns = describe_schema(
        StructType.fromDDL(PREFERENCE_SCHEMA), COLUMN_WIDTHS["user_preferences"]
    )
    clone_table(columns, target, StageOptions(incremental=True))
    load_files(extract_paths, target, LoadOptions(EXTRACT_FORMAT))
