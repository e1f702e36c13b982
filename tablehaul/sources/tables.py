"""Source tables backed by files or by the Spark catalog."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tablehaul.errors import SourceNotFound
from tablehaul.functions.names import quote
from tablehaul.functions.times import DatetimeLike
from tablehaul.operators.changes import filter_changed_since
from tablehaul.operators.column_types import (
    SourceColumn,
    describe_schema,
    fill_missing_decimal_sizes,
)
from tablehaul.sources.catalog import describe_table, split_table_name
from tablehaul.storage import Storage


@dataclass(frozen=True)
class SourceTable(ABC):
    """A table to be staged. Column metadata is available up front; only ``read`` and ``count`` access the data."""

    name: str
    columns: Sequence[SourceColumn]

    @staticmethod
    def of(
        name: str, df: DataFrame, widths: Mapping[str, int] | None = None
    ) -> "SourceTable":
        """Wrap a DataFrame, deriving column metadata from its schema and the given string column widths."""
        return _DataFrameTable(name, describe_schema(df.schema, widths), df)

    @abstractmethod
    def read(
        self, date_fields: Sequence[str] = (), from_date: DatetimeLike | None = None
    ) -> DataFrame:
        """Return all rows or, if both arguments are given, the rows selected by ``filter_changed_since``."""

    @abstractmethod
    def count(self) -> int:
        """Return the total row count."""


@dataclass(frozen=True)
class _DataFrameTable(SourceTable):
    rows: DataFrame

    def read(
        self, date_fields: Sequence[str] = (), from_date: DatetimeLike | None = None
    ) -> DataFrame:
        return filter_changed_since(self.rows, date_fields, from_date)

    def count(self) -> int:
        return self.rows.count()


class Source(Protocol):
    """A data source that provides tables by name."""

    def table(self, name: str) -> SourceTable:
        """Return the named table. Raises ``SourceNotFound`` if it does not exist."""


@dataclass(frozen=True)
class FolderSource:
    """Tables stored as ``<folder>/<table>.<file_format>``, each a single file or a directory of files.

    Column types come from ``catalog`` if one is given, such as a dump of the source database's catalog.
    Otherwise they are inferred from the files, and ``widths`` gives string widths by table and column.
    """

    spark: SparkSession
    folder: str
    catalog: DataFrame | None = None
    widths: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        table_name = split_table_name(name if self.catalog is None else name.lower())[1]
        return f"{self.folder.rstrip('/')}/{table_name}.{self.file_format}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(self.path(name), format=self.file_format)

    def table(self, name: str) -> SourceTable:
        catalog_columns = (
            describe_table(self.catalog, name) if self.catalog is not None else None
        )
        if not Storage(self.spark).exists(self.path(name)):
            raise SourceNotFound(f"{name} has no files at {self.path(name)}")
        table = SourceTable.of(
            name, self.read(name), self.widths.get(split_table_name(name)[1])
        )
        return (
            replace(
                table,
                columns=fill_missing_decimal_sizes(catalog_columns, table.columns),
            )
            if catalog_columns
            else table
        )


@dataclass(frozen=True)
class SparkSource:
    """Tables and views in the Spark session's catalog. ``widths`` gives string widths by table and column."""

    spark: SparkSession
    widths: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    def table(self, name: str) -> SourceTable:
        if not self.spark.catalog.tableExists(name):
            raise SourceNotFound(f"Spark has no table or view {name}")
        return SourceTable.of(name, self.spark.table(name), self.widths.get(name))


def register_temp_views(source: Source, table_names: Sequence[str]) -> None:
    """Register source tables as temporary views under their unqualified names, for use in SQL scripts."""
    for name in table_names:
        source.table(name).read().createOrReplaceTempView(
            quote(split_table_name(name)[1])
        )
