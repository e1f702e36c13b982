"""Compute control totals over an event stream for load reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tablehaul.functions.names import column
from tablehaul.functions.times import hour_start
from tablehaul.sinks.warehouse import Table
from tablehaul.streaming.arrivals import StreamOptions


def aggregate_hourly_totals(
    df: DataFrame,
    event_time_col: str,
    arrival_time_col: str,
    amount_col: str,
    late_threshold: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compute the row count, total amount, late row count and latest arrival time per clock hour of event time."""
    event_time = column(event_time_col)
    arrival_time = column(arrival_time_col)
    return (
        df.filter(isnotnull(event_time))
        .groupBy(hour_start(event_time).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum(column(amount_col))).alias("amount"),
            count_if(arrival_time - event_time > lit(late_threshold)).alias(
                "late_rows"
            ),
            F.max(arrival_time).alias("last_arrival"),
        )
    )


def write_totals_stream(
    totals_df: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Overwrite ``target`` with the complete streaming aggregate after each micro-batch, so replays are idempotent.

    There is no watermark, so rows are counted however late they arrive. The state holds one row per group,
    so for hourly totals it grows with the time range rather than the data volume.
    """
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: target.replace(batch_df)
    )
    return options.start(target.spark, writer)
