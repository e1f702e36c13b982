"""The target table interface for staging and loading, based on the write-audit-publish pattern."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablehaul.session import report_frame


class RowCounts(NamedTuple):
    """The number of rows a draft adds, and the table's total row count once the draft is published."""

    added: int
    total: int


class Draft(ABC):
    """A table change that is fully written but not yet visible to readers."""

    table: "Target"

    @abstractmethod
    def added(self) -> DataFrame:
        """Return the new rows as they were written."""

    @abstractmethod
    def counts(self) -> RowCounts:
        """Return row counts based on the data actually written."""

    @abstractmethod
    def publish(self) -> None:
        """Atomically make the change visible to readers."""

    @abstractmethod
    def discard(self) -> None:
        """Delete the draft's data, leaving the table unchanged."""


class Target(ABC):
    """A table that is modified through drafts. It need not exist yet."""

    spark: SparkSession
    name: str

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the published rows."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the schema that a load must supply, including string column widths."""

    @abstractmethod
    def draft_replace(self, df: DataFrame) -> Draft:
        """Write a draft that overwrites the table's data and schema with ``df``."""

    @abstractmethod
    def draft_upsert(self, delta_df: DataFrame, keys: Sequence[str]) -> Draft:
        """Write a draft that deletes the rows whose key is in ``delta_df`` and inserts all of ``delta_df``."""

    def count(self) -> int:
        return self.read().count()

    def create(self, schema: StructType) -> None:
        """Create an empty table with ``schema``, replacing any existing table."""
        self.replace(report_frame(self.spark, [], schema))

    def replace(self, df: DataFrame) -> None:
        self.draft_replace(df).publish()

    def upsert(self, delta_df: DataFrame, keys: Sequence[str]) -> None:
        self.draft_upsert(delta_df, keys).publish()
