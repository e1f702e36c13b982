"""Streaming jobs for the membership warehouse. Each monitors a directory and returns an active streaming query."""

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablehaul.jobs.charges import CHARGE_SCHEMA, FORMATS
from tablehaul.jobs.exports import PREFERENCE_SCHEMA
from tablehaul.jobs.maintenance import transform_preference_extracts
from tablehaul.jobs.membership import (
    MONEY_TYPE,
    NIGHTLY_RUN,
    PREFERENCE_KEY,
    COLUMN_WIDTHS,
)
from tablehaul.operators.audit import with_audit_columns
from tablehaul.operators.conform import conform_by_schema
from tablehaul.sinks.warehouse import Table
from tablehaul.streaming.arrivals import (
    StreamOptions,
    read_text_stream,
    read_parquet_stream,
)
from tablehaul.streaming.landing import (
    append_deduplicated_stream,
    append_stream,
    load_line_stream,
)
from tablehaul.streaming.totals import aggregate_hourly_totals, write_totals_stream
from tablehaul.streaming.upserts import upsert_stream

VISIT_SCHEMA = """
    visit_id bigint, user_id bigint, facility_id bigint, channel string, visited_at timestamp_ntz,
    stay_minutes int, fee decimal(10,2), remark string, created_on timestamp_ntz, modified_on timestamp_ntz
"""
EXTRACT_SCHEMA = f"extracted_at timestamp_ntz, {PREFERENCE_SCHEMA}"


def land_visits(folder: str, target: Table, options: StreamOptions) -> StreamingQuery:
    """Clean incoming visits, add audit columns and append them to the target table."""
    visits_df = conform_by_schema(
        read_parquet_stream(target.spark, folder, VISIT_SCHEMA),
        COLUMN_WIDTHS["facility_visits"],
    )
    return append_stream(with_audit_columns(visits_df, NIGHTLY_RUN), target, options)


def total_visits(folder: str, target: Table, options: StreamOptions) -> StreamingQuery:
    """Maintain hourly control totals for visits, including the number of rows that arrived over an hour late."""
    totals_df = aggregate_hourly_totals(
        read_parquet_stream(target.spark, folder, VISIT_SCHEMA),
        "visited_at",
        "created_on",
        "fee",
    )
    fees = col("amount").cast(MONEY_TYPE).alias("fees")
    return write_totals_stream(
        totals_df.select("hour_start", "row_count", fees, "late_rows", "last_arrival"),
        target,
        options,
    )


def follow_preferences(
    folder: str, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert preference extracts as they arrive, retaining data files for only the last two table versions."""
    extracts_df = transform_preference_extracts(
        read_parquet_stream(target.spark, folder, EXTRACT_SCHEMA)
    )
    return upsert_stream(
        extracts_df, target, PREFERENCE_KEY, "extracted_at", options, free_replaced=True
    )


def collect_preference_changes(
    folder: str, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append preference changes, deduplicating records repeated across overlapping extracts."""
    return append_deduplicated_stream(
        read_parquet_stream(target.spark, folder, EXTRACT_SCHEMA),
        target,
        options,
        ignore=["extracted_at"],
    )


def load_charges(
    folder: str, target: Table, quarantine: Table, options: StreamOptions
) -> StreamingQuery:
    """Load tab-delimited charge files as they arrive."""
    lines_df = read_text_stream(target.spark, folder)
    return load_line_stream(
        lines_df, target, quarantine, CHARGE_SCHEMA, FORMATS["tab"], options
    )
