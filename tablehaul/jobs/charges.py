"""Load charges from three billing systems, each of which delivers delimited text files in its own dialect."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, zeroifnull
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablehaul import LoadOptions, TextFormat
from tablehaul.functions.fields import DATE_PATTERN, TIME_PATTERN
from tablehaul.jobs.membership import MONEY_TYPE, create_warehouse, read
from tablehaul.operators.column_types import text_field
from tablehaul.operators.lines import (
    parse_lines,
    select_valid_rows,
    recover_rejected_lines,
    rejected_lines,
)
from tablehaul.operators.upsert import get_latest_versions
from tablehaul.storage import written

CHARGE_SCHEMA = StructType(
    [
        StructField("charge_id", LongType()),
        StructField("user_id", LongType()),
        StructField("charge_date", DateType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("posted_at", TimestampNTZType()),
        text_field("memo", 80),
    ]
)

# The field formats agreed with the senders are stricter than the column types require.
FIELD_PATTERNS = {
    "charge_id": r"\d{1,18}",
    "user_id": r"\d{1,18}",
    "amount": r"-?\d{1,10}(\.\d{1,2})?",
    "posted_at": f"{DATE_PATTERN} {TIME_PATTERN}",
}

# Corrections arrive soon after the original charge, so upserts do not rewrite older weekly partitions.
CHARGE_WEEK_PARTITIONING = {"charge_week": "trunc(charge_date, 'week')"}

FORMATS = {
    "tab": TextFormat("\t", shapes=FIELD_PATTERNS),
    "pipe": TextFormat(shapes=FIELD_PATTERNS),
    "quoted": TextFormat(",", quoted=True, doubled_quotes=False, shapes=FIELD_PATTERNS),
}


def build_load_options(dialect: str, gzip: bool = False, **overrides) -> LoadOptions:
    """Build load options for a dialect. Invalid lines are skipped without limit unless ``max_errors`` is set."""
    options = LoadOptions(
        replace(FORMATS[dialect], gzip=gzip), CHARGE_SCHEMA, max_errors=None
    )
    return replace(options, **overrides)


def validate_feeds(lines: DataFrame, *dialects: str) -> DataFrame:
    """Run ``parse_lines`` on each dialect's lines with the matching format, and union the results."""
    parsed_dfs = (
        parse_lines(lines.filter(col("dialect") == name), CHARGE_SCHEMA, FORMATS[name])
        for name in dialects
    )
    return reduce(DataFrame.unionByName, parsed_dfs)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines to a quarantine table with their file, line number and reason, for senders to review."""
    rejects = rejected_lines(
        validate_feeds(read(spark, data_dir, "feed_lines"), "tab", "pipe")
    )
    quarantine = create_warehouse(spark).table("charge_quarantine")
    quarantine.replace(
        rejects.select("file_url", "line_no", "line_text", "field_count", "reason")
    )
    return quarantine.read()


def recovered_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined lines that were rejected only because they use a different delimiter."""
    fallback_formats = [
        replace(FORMATS["tab"], delimiter=delimiter) for delimiter in ";|\t"
    ]
    return recover_rejected_lines(
        quarantined_lines(spark, data_dir),
        CHARGE_SCHEMA,
        fallback_formats,
        keep=["file_url", "line_no"],
    )


def multi_source_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a month of deliveries into one table. The key includes the source system because charge IDs overlap.

    Later deliveries overwrite earlier ones, so the backlog is reduced to the latest delivery per key and written once.
    """
    parsed = validate_feeds(read(spark, data_dir, "feed_lines"), "tab", "pipe")
    charges = select_valid_rows(
        parsed, CHARGE_SCHEMA, keep=["dialect", "delivered_at"]
    ).select(
        *CHARGE_SCHEMA.names,
        col("dialect").alias("etl_source_system_cd"),
        col("delivered_at").alias("etl_row_update_dts"),
    )
    keys = ["etl_source_system_cd", "charge_id"]
    target = create_warehouse(spark).table("charges")
    # The rows are read three times, so materialise them to avoid parsing the lines each time.
    with written(charges, "charges") as backlog:
        target.upsert(get_latest_versions(backlog, keys, "etl_row_update_dts"), keys)
    return target.read()


def build_error_budget_report(load_results: DataFrame, loaded: DataFrame) -> DataFrame:
    """Join the results of ``load_each_file`` with each file's actual row count in the target."""
    counts = loaded.groupBy("file_url").agg(count("*").alias("loaded_rows"))
    return load_results.join(counts, "file_url", "left").fillna({"loaded_rows": 0})


def compute_file_totals(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Compute per-file control totals for the sender: loaded rows, quarantined lines and loaded amount."""
    lines = loaded.select("file_url", "amount").unionByName(
        quarantined.select("file_url", "reason"), True
    )
    return lines.groupBy("file_url").agg(
        count_if(isnull("reason")).alias("loaded_rows"),
        count("reason").alias("rejected_lines"),
        zeroifnull(F.sum("amount")).cast(MONEY_TYPE).alias("amount_total"),
    )
