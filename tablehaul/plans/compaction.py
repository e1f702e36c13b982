"""Compact the small files that repeated loads leave in a table, and split oversized files."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablehaul.functions.names import column
from tablehaul.session import report_frame
from tablehaul.sinks.warehouse import Table
from tablehaul.storage import Storage, written

MIN_FILE_BYTES = 16 << 20
MAX_FILE_BYTES = 512 << 20

# Compacted files compress better than their inputs, so the initial file count estimate may be too high.
MAX_ATTEMPTS = 3


def get_file_statistics(table: Table) -> DataFrame:
    """Return the data file count (``files``) and total ``bytes`` per ``partition``, a struct of partition values.

    Files with no rows are excluded. For a table that owns its plain directories, sizes come from a listing and only
    files small enough to be empty are opened. Other tables are scanned: a streaming sink's directory, for example,
    may contain uncommitted files.
    """
    df, layout = table.read(), table.entry.layout()
    if layout.repointable and not Storage(table.spark).exists(
        f"{layout.location}/_spark_metadata"
    ):
        # An empty file contains little more than its schema, which some writers store several times.
        max_empty_bytes = 4096 + 16 * len(df.schema.json())
        small_file_stats_df = _scan_file_stats(
            table, df.filter(col("_metadata.file_size") <= max_empty_bytes)
        )
        stats_df = small_file_stats_df.unionByName(
            _list_file_stats(table, df.schema, max_empty_bytes)
        )
    else:
        stats_df = _scan_file_stats(table, df)
    return stats_df.groupBy("partition").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes")
    )


def compact_table(
    table: Table, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES
) -> int:
    """Rewrite partitions whose average file size is outside the limits, without changing any rows.

    A partition smaller than ``min_bytes`` becomes a single file. Returns the number of partitions rewritten;
    the others are not read. Like any other change, the rewrite is published atomically. ``Table.free_replaced``
    then cleans up the superseded files that this run wrote.
    """
    if not 0 < 2 * min_bytes <= max_bytes:
        raise ValueError(
            "the upper limit must be at least twice the lower one, or some sizes fit no number of files"
        )
    file_count = col("files")
    total_bytes = col("bytes")
    rewritten_count = 0
    needs_rewrite = ((file_count > 1) & (total_bytes < file_count * min_bytes)) | (
        total_bytes > file_count * max_bytes
    )
    ideal_count = F.round(total_bytes / math.sqrt(min_bytes * max_bytes)).cast("long")
    target_count = greatest(
        ceil(total_bytes / max_bytes),
        least(floor(total_bytes / min_bytes), ideal_count),
    )
    for _ in range(MAX_ATTEMPTS):
        pending_df = (
            get_file_statistics(table)
            .filter(needs_rewrite)
            .select(col("partition").alias("_partition"), target_count.alias("_files"))
        )
        file_offset = F.sum("_files").over(
            Window.partitionBy(lit(0)).orderBy("_partition")
        ) - col("_files")
        with written(
            pending_df.withColumn("_first_file", file_offset), "compaction"
        ) as plan_df:
            num_partitions, num_output_files = plan_df.agg(
                count("*"), F.sum("_files")
            ).first()
            if not num_partitions:
                break
            _rewrite_partitions(table, plan_df, num_output_files)
        rewritten_count = max(rewritten_count, num_partitions)
    table.free_replaced()
    return rewritten_count


def _partition(table: Table) -> Column:
    partition_cols = table.entry.layout().partition_by
    return struct(
        *map(column, partition_cols) if partition_cols else [lit(True).alias("whole")]
    ).alias("partition")


def _scan_file_stats(table: Table, df: DataFrame) -> DataFrame:
    """Scan ``df`` and return one row of statistics per source file."""
    files_df = df.select(
        _partition(table), "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.select(
        "partition", lit(1).alias("files"), col("file_size").alias("bytes")
    )


def _list_file_stats(
    table: Table, schema: StructType, threshold_bytes: int
) -> DataFrame:
    """Return per-directory statistics for files larger than ``threshold_bytes``, without opening them."""
    layout = table.entry.layout()
    storage = Storage(table.spark)
    stats = []
    partition_cols = layout.partition_by
    locations = (
        table.entry.partition_locations(partition_cols)
        if partition_cols
        else {(): layout.location}
    )
    for partition_values, location in locations.items():
        if sizes := [
            size for size in storage.data_file_sizes(location) if size > threshold_bytes
        ]:
            stats.append((partition_values, len(sizes), sum(sizes)))
    typed_cols = [
        col("texts")[index].cast(schema[name].dataType).alias(name)
        for index, name in enumerate(partition_cols)
    ]
    partition = (
        struct(*typed_cols).alias("partition") if partition_cols else _partition(table)
    )
    stats_df = report_frame(
        table.spark, stats, "texts array<string>, files bigint, bytes bigint"
    )
    return stats_df.select(partition, "files", "bytes")


def _rewrite_partitions(
    table: Table, plan_df: DataFrame, num_output_files: int
) -> None:
    """Rewrite the planned partitions with one task per output file, so large partitions are written in parallel."""
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    if not table.entry.layout().partition_by:
        table.rewrite(
            lambda df: df,
            lambda df: df.withColumn("_place", row_hash).repartition(
                num_output_files, "_place"
            ),
        )
        return
    join_condition = _partition(table) == col("_partition")

    def repartition_by_file(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("_place", row_hash).join(plan_df, join_condition)
        return joined_df.repartitionById(
            num_output_files,
            (col("_first_file") + pmod("_place", "_files")).cast("int"),
        )

    table.rewrite(
        lambda _: plan_df.select("_partition.*"), repartition_by_file, arranged=True
    )
