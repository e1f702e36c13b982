"""Jobs that apply a single load step to a full table, so that its effect can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablehaul import EXTRACT_FORMAT, Run
from tablehaul.functions import fields, text
from tablehaul.jobs.charges import FORMATS, validate_feeds
from tablehaul.jobs.membership import (
    NIGHTLY_RUN,
    COLUMN_WIDTHS,
    create_catalog_source,
    create_file_source,
    read,
)
from tablehaul.operators.audit import with_audit_columns
from tablehaul.operators.changes import filter_changed_since
from tablehaul.operators.conform import conform, map_columns, select_columns
from tablehaul.operators.reconcile import count_rows


def scanned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visits table by its catalog name, with columns in catalog order."""
    visits_table = create_catalog_source(spark, data_dir).table("dbo.[Facility_Visits]")
    return select_columns(visits_table.read(), map_columns(visits_table.columns))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row counts used to validate the large target tables, without reading any columns."""
    table_names = ["user_accounts", "user_preferences", "facility_visits"]
    counts_df = count_rows(
        **{name: read(spark, data_dir, name) for name in table_names}
    )
    return counts_df.unpivot([], table_names, "source_table", "src_cnt")


def visits_changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that occurred or were modified after a scheduler timestamp with a UTC offset.

    The filter is applied before the projection.
    """
    visits_df = read(spark, data_dir, "facility_visits")
    changed_df = filter_changed_since(
        visits_df, ["visited_at", "modified_on"], "2024-06-15T00:00:45+02:00"
    )
    return changed_df.select("visit_id", "user_id", "facility_id", "fee")


def selected_visit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select visit columns, preserving the source order and ignoring names missing from the table."""
    visits_table = create_file_source(spark, data_dir).table("facility_visits")
    return select_columns(
        visits_table.read(),
        map_columns(visits_table.columns, ["fee", "email", "visited_at", "visit_id"]),
    )


def renamed_preference_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename preference columns. Matching is case-insensitive, and the first mapping for a column takes precedence."""
    preferences_table = create_file_source(spark, data_dir).table("user_preferences")
    selectors = [
        ("Preference_Value", "setting"),
        ("USER_ID", "account_id"),
        ("user_id", "member_id"),
    ]
    return select_columns(
        preferences_table.read(), map_columns(preferences_table.columns, selectors)
    )


def visits_with_reserved_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select visit columns, prefixing a target name that is a reserved word."""
    visits_table = create_file_source(spark, data_dir).table("facility_visits")
    return select_columns(
        visits_table.read(),
        map_columns(visits_table.columns, ["visit_id", ("facility_id", "partition")]),
    )


def visits_with_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns for a run with no source system code, which defaults to an empty string rather than null."""
    visits_df = read(spark, data_dir, "facility_visits").select("visit_id", "fee")
    return with_audit_columns(visits_df, Run(NIGHTLY_RUN.started_at))


def preference_flags_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a ``bit`` column to its warehouse representation: 1, 0 or null."""
    preferences_table = create_catalog_source(spark, data_dir).table(
        "dbo.user_preferences"
    )
    return conform(
        preferences_table.read(),
        map_columns(
            preferences_table.columns, ["user_id", "preference_type_id", "is_active"]
        ),
    )


def scrubbed_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each account note to a single line without truncating it."""
    return read(spark, data_dir, "user_accounts").select(
        "user_id", text.scrub(col("notes")).alias("notes")
    )


def truncated_account_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate account text columns to their warehouse byte widths without splitting multibyte characters."""
    truncated_cols = (
        text.truncate_to_bytes(col(name), width).alias(name)
        for name, width in COLUMN_WIDTHS["user_accounts"].items()
    )
    return read(spark, data_dir, "user_accounts").select("user_id", *truncated_cols)


def serialized_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize account columns of each data type to the extract format."""
    column_names = [
        "user_id",
        "display_name",
        "birth_date",
        "monthly_fee",
        "is_active",
        "row_version",
        "modified_on",
    ]
    accounts_df = read(spark, data_dir, "user_accounts").select(column_names)
    return accounts_df.select(
        [
            fields.serialize_field(col(f.name), f.dataType, EXTRACT_FORMAT).alias(
                f.name
            )
            for f in accounts_df.schema
        ]
    )


def preferences_without_null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse preference values as a load does, converting the null marker to null and preserving empty strings."""
    preferences_df = read(spark, data_dir, "user_preferences")
    field = preferences_df.schema["preference_value"]
    parsed_value = fields.parse_null_marker(
        col(field.name), field.dataType, EXTRACT_FORMAT
    )
    return preferences_df.select(
        "user_id", "preference_type_id", parsed_value.alias(field.name)
    )


def parsed_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and timestamp of all valid and invalid lines in every feed format. Invalid values become null."""
    validated_df = validate_feeds(read(spark, data_dir, "feed_lines"), *FORMATS)
    return validated_df.select(
        "file_url", "line_no", "row.charge_date", "row.posted_at"
    )
