"""Intermediate tables in the shared scratch folder. They truncate lineage, so executor loss reruns only its tasks."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tablehaul.session import session_settings
from tablehaul.storage import (
    UniqueFolder,
    Storage,
    new_scratch_path,
    get_scratch_root,
    generate_unique_name,
)

_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process slices of a few megabytes, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}

# Concurrent file writers let a task skip sorting its rows by bucket.
_BUCKET_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# A single row can be several megabytes, so keep row groups small and check their size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def save(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    bucket_by: tuple[int, str] | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads from it.

    ``bucket_by`` is a bucket count and a column, and lets joins on that column avoid shuffling this table. Each task
    writes one file per bucket it has rows for, so each input partition should hold few distinct values of the column.
    """
    spark = rows.sparkSession
    with session_settings(spark, _SETTINGS):
        writer = rows.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by)
        if bucket_by:
            return _save_bucketed_table(spark, writer.bucketBy(*bucket_by), path)
        writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _save_bucketed_table(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> DataFrame:
    """Write via the catalog, as bucketing requires. The table is external, so files and DataFrame survive the drop."""
    table_name = f"tablehaul_scratch_{generate_unique_name()}"
    try:
        with session_settings(spark, _BUCKET_SETTINGS):
            writer.saveAsTable(
                table_name, format="parquet", path=Storage(spark).qualify(path)
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialise_durable(
    rows: DataFrame, label: str, *partition_by: str, **save_options
) -> DataFrame:
    """Materialise ``rows`` as a scratch table that outlives the call, for results or models that read from it."""
    return save(
        rows, new_scratch_path(rows.sparkSession, label), *partition_by, **save_options
    )


class Workspace:
    """Context manager for scratch tables that are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._tables: list[tuple[DataFrame, UniqueFolder]] = []
        self._folders: list[UniqueFolder] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        for folder in self._folders:
            folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a scratch table to avoid recomputation."""
        folder = UniqueFolder(self._spark, get_scratch_root(self._spark), self._label)
        self._folders.append(folder)
        table = save(rows, folder.path)
        self._tables.append((table, folder))
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table returned by ``keep`` before the workspace exits."""
        for tracked_table, folder in self._tables:
            if tracked_table is table:
                folder.remove()
