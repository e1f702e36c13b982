"""Append streaming rows and text lines to warehouse tables with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tablehaul.functions.fields import TextFormat
from tablehaul.operators.conform import align_to_schema
from tablehaul.operators.lines import parse_lines, select_valid_rows, rejected_lines
from tablehaul.sinks.warehouse import Table
from tablehaul.sources.delimited import spread
from tablehaul.storage import UniqueFolder
from tablehaul.streaming.arrivals import StreamOptions, get_batch_label

BATCH_COLUMN = StructField("etl_batch", StringType())


def append_stream(
    df: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append every row to ``target``. The stream creates the table and must be its only writer."""
    return options.start(target.spark, _file_sink(df, target))


def append_deduplicated_stream(
    df: DataFrame, target: Table, options: StreamOptions, ignore: Sequence[str] = ()
) -> StreamingQuery:
    """Drop the columns in ``ignore``, deduplicate the rows and append them to ``target``.

    Duplicates can arrive arbitrarily late, so no watermark can bound the state. It is stored on disk,
    hash-partitioned by all remaining columns.
    """
    return options.start(
        target.spark,
        _file_sink(df.drop(*ignore).dropDuplicates(), target),
        large_state=True,
    )


def load_line_stream(
    lines_df: DataFrame,
    target: Table,
    quarantine: Table,
    schema: StructType,
    text_format: TextFormat,
    options: StreamOptions,
) -> StreamingQuery:
    """Append valid lines to ``target`` as ``file_url`` plus typed columns, and rejected lines to ``quarantine``.

    Lines are read once for both tables. Each micro-batch adds one ``etl_batch`` partition to each table it
    has rows for. A replayed batch finds that partition already registered, so the load is idempotent.
    """
    parsed_df = parse_lines(lines_df, schema, text_format)
    outputs = (
        (target, lambda df: select_valid_rows(df, schema, keep=["file_url"])),
        (quarantine, rejected_lines),
    )
    for table, select_rows in outputs:
        if not table.exists():
            table_schema = StructType([*select_rows(parsed_df).schema, BATCH_COLUMN])
            table.entry.register(
                UniqueFolder(table.spark, table.folder).path,
                table_schema,
                [BATCH_COLUMN.name],
            )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = get_batch_label(batch_df, batch_id)
        batch_df = parse_lines(
            spread(batch_df) if text_format.gzip else batch_df, schema, text_format
        ).persist()
        try:
            for table, select_rows in outputs:
                if select_rows(batch_df).isEmpty():
                    continue
                partition_path = UniqueFolder(
                    table.spark, table.folder, batch_label
                ).path
                select_rows(batch_df).write.parquet(partition_path)
                table.entry.add_partitions(
                    [BATCH_COLUMN.name], {(batch_label,): partition_path}
                )
        finally:
            batch_df.unpersist()

    return options.start(target.spark, lines_df.writeStream.foreachBatch(load_batch))


def _file_sink(df: DataFrame, target: Table) -> DataStreamWriter:
    """Build a Parquet file sink for ``target``, which must be new or previously written by a stream.

    Readers only see files recorded in the sink's metadata log, so rows from other writers would be invisible.
    """
    stream_path = target.stream_folder
    layout = target.entry.layout()
    if layout is None:
        target.entry.register(stream_path, df.schema.toNullable())
    elif layout.location != stream_path:
        raise ValueError(
            f"{target.name} was not written by a stream, so a stream cannot append to it"
        )
    return (
        align_to_schema(df, target.schema(), target.name)
        .writeStream.format("parquet")
        .option("path", stream_path)
    )
