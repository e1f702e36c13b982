"""Catalog DDL for warehouse tables: inspect table metadata and update storage locations."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablehaul.functions.names import quote, to_sql_literal
from tablehaul.jvm import items
from tablehaul.session import report_frame
from tablehaul.storage import UniqueFolder, Storage, generate_unique_name

log = logging.getLogger(__name__)

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's storage metadata from the catalog. An ``attached`` table does not own its files."""

    location: str
    provider: str
    external: bool
    attached: bool
    bucketed: bool
    partition_by: Sequence[str]
    properties: Mapping[str, str] = field(compare=False)

    @property
    def repointable(self) -> bool:
        """Whether the table owns its files, is unbucketed Parquet, and is external, so DDL does not move its data."""
        return (
            self.provider == "parquet"
            and self.external
            and not self.attached
            and not self.bucketed
        )


@dataclass(frozen=True)
class CatalogEntry:
    """A table identifier in the Spark catalog. Tables created here are external, so dropping one deletes no files."""

    spark: SparkSession
    database: str
    table: str

    def __str__(self) -> str:
        return f"{quote(self.database)}.{quote(self.table)}"

    def exists(self) -> bool:
        return self.visible() is not None

    def visible(self) -> "CatalogEntry | None":
        """Return the entry to read: this one, or the outgoing one during a swap. Does not modify the catalog."""
        # Check this entry again last, because the swap may complete between lookups.
        candidates = (self, self.sibling("outgoing"), self)
        return next(
            (
                entry
                for entry in candidates
                if self.spark.catalog.tableExists(str(entry))
            ),
            None,
        )

    def recover(self) -> None:
        """Restore the previous entry after an interrupted swap. Only the table's writer may call this."""
        if (visible_entry := self.visible()) not in (None, self):
            visible_entry._rename_to(self)

    def layout(self) -> TableLayout | None:
        if not (visible_entry := self.visible()):
            return None
        metadata = visible_entry._describe()
        comment = {"comment": metadata["comment"]} if "comment" in metadata else {}
        return TableLayout(
            location=metadata.get("location", ""),
            provider=metadata.get("provider", "view").lower(),
            external=metadata["type"] == "EXTERNAL",
            attached="attached" in metadata.get("storage_properties", {}),
            bucketed="num_buckets" in metadata,
            partition_by=metadata.get("partition_columns", []),
            properties=metadata.get("table_properties", {}) | comment,
        )

    def partitions(self) -> list[Partition]:
        return [
            parse_partition(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self}").collect()
        ]

    def partition_locations(self, columns: Sequence[str]) -> dict[Partition, str]:
        """Fetch all partition locations in one catalog request. SQL would need one query per partition."""
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        locations = {}
        table_info = self.spark.catalog.getTable(str(self.visible()))
        no_filter = self.spark._jvm.scala.Option.empty()
        for partition in items(
            catalog.listPartitions(table_info.database, table_info.name, no_filter)
        ):
            values = map(partition.spec().apply, columns)
            locations[tuple(None if v == NULL_PARTITION else v for v in values)] = (
                hadoop_path(partition.location()).toString()
            )
        return locations

    def locations(self) -> list[str]:
        """Return the table location followed by all partition locations."""
        layout = self.layout()
        partitions = (
            self.partition_locations(layout.partition_by) if layout.partition_by else {}
        )
        return [layout.location, *partitions.values()]

    def attach(self, path: str) -> None:
        self.spark.catalog.createTable(str(self), path, "parquet", attached="true")
        if "partition_columns" in self._describe():
            self.spark.catalog.recoverPartitions(str(self))

    def register(
        self, location: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register an external table at ``location``, which must be empty for a partitioned table."""
        if partition_by:
            # Unlike CREATE TABLE, saveAsTable preserves column metadata when declaring partition columns.
            writer = report_frame(self.spark, [], schema).write.partitionBy(
                *partition_by
            )
            writer.saveAsTable(str(self), format="parquet", path=location)
        else:
            self.spark.catalog.createTable(str(self), location, "parquet", schema)

    def add_partitions(
        self, columns: Sequence[str], locations: Mapping[Partition, str]
    ) -> None:
        """Register partitions at existing locations, skipping any that the table already has."""
        clauses = [
            f"{_build_partition_clause(columns, p)} LOCATION {to_sql_literal(path)}"
            for p, path in locations.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {self} ADD IF NOT EXISTS {' '.join(clauses)}")

    def point_at(self, location: str) -> None:
        """Atomically switch an unpartitioned table to another location with the same schema."""
        self.spark.sql(f"ALTER TABLE {self} SET LOCATION {to_sql_literal(location)}")

    def swap_in(
        self,
        incoming: "CatalogEntry",
        old_layout: TableLayout | None,
        versions_dir: str,
    ) -> None:
        """Replace this table by renaming ``incoming``. Readers see the old table or the new one, never a mix.

        ``versions_dir`` is the directory that holds the table's versions.
        """
        if old_layout is None:
            incoming._rename_to(self)
            return
        if old_layout.properties:
            properties_sql = ", ".join(
                f"{to_sql_literal(key)} = {to_sql_literal(value)}"
                for key, value in old_layout.properties.items()
            )
            self.spark.sql(
                f"ALTER TABLE {incoming} SET TBLPROPERTIES ({properties_sql})"
            )
        outgoing = self.sibling("outgoing")
        if self.spark.catalog.tableExists(str(outgoing)):
            outgoing._retire(outgoing.layout(), versions_dir)
        self._rename_to(outgoing)
        incoming._rename_to(self)
        outgoing._retire(old_layout, versions_dir)

    def sibling(self, suffix: str) -> "CatalogEntry":
        return replace(self, table=f"{self.table}__{suffix}")

    def _retire(self, layout: TableLayout, versions_dir: str) -> None:
        """Drop the table but keep its files. Spark would delete a managed table's files, so archive them first."""
        if not layout.external:
            storage, (table_path, *partition_paths) = (
                Storage(self.spark),
                self.locations(),
            )
            if not all(path.startswith(f"{table_path}/") for path in partition_paths):
                backup_entry = self.sibling(generate_unique_name())
                self._rename_to(backup_entry)
                log.warning(
                    "some old partitions lie outside their table's folder, so the table remains as %s",
                    backup_entry,
                )
                return
            if storage.exists(table_path):
                storage.move(table_path, UniqueFolder(self.spark, versions_dir).path)
        self.spark.sql(f"DROP TABLE {self}")

    def _rename_to(self, other: "CatalogEntry") -> None:
        self.spark.sql(f"ALTER TABLE {self} RENAME TO {other}")

    def _describe(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self} AS JSON").collect()[0][0]
        )


def parse_partition(path: str) -> Partition:
    """Parse the partition values from a relative path such as ``year=2024/month=6``."""
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )


def _build_partition_clause(columns: Sequence[str], partition: Partition) -> str:
    values = (
        f"{quote(name)} = {to_sql_literal(value)}"
        for name, value in zip(columns, partition, strict=True)
    )
    return f"PARTITION ({', '.join(values)})"
