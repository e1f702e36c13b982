"""The four audit columns that record which run loaded a row, when, and from which source system."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, lit
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tablehaul.functions.names import quote
from tablehaul.functions.times import (
    EPOCH,
    DatetimeLike,
    to_datetime,
    epoch_seconds,
    timestamp_ntz_literal,
)
from tablehaul.operators.column_types import text_field, get_field_width

AUDIT_SCHEMA = StructType(
    [
        text_field("etl_source_system_cd", 50),
        StructField("etl_row_create_dts", TimestampNTZType()),
        StructField("etl_row_update_dts", TimestampNTZType()),
        StructField("etl_run_id", LongType()),
    ]
)


@dataclass(frozen=True)
class Run:
    """One execution of a load. Every table it writes gets the same audit values."""

    started_at: datetime
    source_system: str = ""

    @classmethod
    def start(
        cls, at: DatetimeLike | None = None, source_system: str | None = None
    ) -> "Run":
        """Create a run that starts now, or at the given time. Times are in UTC and truncated to the second."""
        start_time = to_datetime(at) if at else datetime.now(UTC)
        if start_time.tzinfo:
            start_time = start_time.astimezone(UTC)
        return cls(start_time.replace(microsecond=0, tzinfo=None), source_system or "")

    @property
    def run_id(self) -> int:
        """The start time in epoch seconds, so that later runs have greater ids."""
        return (self.started_at - EPOCH) // timedelta(seconds=1)


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Append the audit columns for ``run``, replacing any existing ones."""
    return with_audit_columns_from(
        df, timestamp_ntz_literal(run.started_at), run.source_system
    )


def with_audit_columns_from(
    df: DataFrame, started_at: Column, source_system: str
) -> DataFrame:
    """Append audit columns to rows from multiple runs, taking each row's run start time from ``started_at``."""
    source_system_code = source_system.encode()[
        : get_field_width(AUDIT_SCHEMA[0])
    ].decode(errors="ignore")
    values = (
        lit(source_system_code),
        started_at,
        started_at,
        epoch_seconds(started_at),
    )
    data_columns = [
        quote(name) for name in df.columns if name.lower() not in AUDIT_SCHEMA.names
    ]
    audit_columns = [
        value.alias(field.name, metadata=field.metadata)
        for field, value in zip(AUDIT_SCHEMA, values)
    ]
    return df.select(*data_columns, *audit_columns)


def get_last_load_time(table: DataFrame) -> datetime | None:
    """Return the start time of the latest run with rows in ``table``, or ``None`` if it is empty."""
    return table.agg(F.max("etl_row_update_dts")).first()[0]


def summarise_runs(table: DataFrame, date_fields: list[str]) -> DataFrame:
    """Return the row count, share of the table, load time and latest change per source system and run."""
    runs_df = table.groupBy("etl_source_system_cd", "etl_run_id").agg(
        count("*").alias("row_count"),
        F.max("etl_row_update_dts").alias("loaded_at"),
        array_max(array(*(F.max(quote(name)) for name in date_fields))).alias(
            "newest_change"
        ),
    )
    row_share = col("row_count") / table.agg(count("*")).scalar()
    return runs_df.select(
        "etl_source_system_cd",
        "etl_run_id",
        "row_count",
        row_share.alias("row_share"),
        "loaded_at",
        "newest_change",
    )
