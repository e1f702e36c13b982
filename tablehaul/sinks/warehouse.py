"""Warehouse tables: Parquet directories registered in the Spark catalog.

Parquet files are immutable, so each change is written to a new directory and published by updating
the table location. A failed run leaves the table unchanged, and in-flight queries keep reading the
files they were planned against. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, expr, from_json, lit
from pyspark.sql.types import StructType

from tablehaul.errors import ConcurrentModification
from tablehaul.functions.names import column, quote, to_sql_literal
from tablehaul.operators.conform import align_to_schema
from tablehaul.operators.reconcile import count_rows
from tablehaul.operators.upsert import (
    has_non_null_key,
    matching,
    anti_join_on_keys,
    resolve_key_columns,
    drop_deleted_at_source,
)
from tablehaul.session import report_frame
from tablehaul.sinks.catalog_entry import (
    CatalogEntry,
    TableLayout,
    Partition,
    parse_partition,
)
from tablehaul.sinks.target import Draft, RowCounts, Target
from tablehaul.storage import UniqueFolder, Storage, generate_unique_name

Transform = Callable[[DataFrame], DataFrame]

# Field metadata key that stores the SQL expression of a derived partition column.
DERIVED_AS_KEY = "derived_as"


class Warehouse:
    """A Spark catalog database, created if missing. Files go under ``root``, which defaults to its location."""

    def __init__(
        self, spark: SparkSession, database: str = "default", root: str | None = None
    ):
        location_clause = (
            f"LOCATION {to_sql_literal(Storage(spark).qualify(root))}" if root else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} {location_clause}")
        self.spark = spark
        self.database = database
        self.root = Storage(spark).qualify(
            root or spark.catalog.getDatabase(database).locationUri
        )

    def table(
        self, name: str, partition_by: Sequence[str] | Mapping[str, str] | None = None
    ) -> "Table":
        """Return a handle to the table ``name`` or ``database.name``, which need not exist.

        ``partition_by`` takes effect when the table is created or replaced. It is either a mapping of derived
        columns to SQL expressions, or a list of existing columns, which Spark moves to the end of the schema.
        If it is omitted, the table keeps its current partitioning.
        """
        database, _, table = name.rpartition(".")
        if database and not self.spark.catalog.databaseExists(quote(database)):
            raise ValueError(f"there is no database {database} for the table {name}")
        entry = CatalogEntry(self.spark, database or self.database, table)
        if partition_by is not None and not isinstance(partition_by, Mapping):
            partition_by = dict.fromkeys(partition_by)
        return Table(
            entry, f"{self.root}/{entry.database.lower()}.{table.lower()}", partition_by
        )

    def unused_folders(self) -> list[str]:
        """List orphaned directories from old versions and aborted runs. Expire them once no reader or writer is left.

        All tables are checked, because a renamed table still uses a directory under its old name.
        """
        tables = (
            self.spark.sql(f"SHOW TABLES IN {quote(self.database)}")
            .filter("NOT isTemporary")
            .collect()
        )
        active_paths = [
            path
            for row in tables
            for path in self.table(row.tableName).entry.locations()
        ]
        storage = Storage(self.spark)
        prefix = f"{self.database.lower()}."
        table_dirs = [
            f"{self.root}/{name}"
            for name in storage.names(self.root)
            if name.startswith(prefix)
        ]
        folders = (
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in storage.names(table_dir)
        )
        return sorted(
            folder
            for folder in folders
            if not any(path.startswith(folder) for path in active_paths)
        )

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Temporarily make this the current database, so unqualified table names in SQL resolve to it."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)


class Table(Target):
    """A Parquet table. If it is partitioned, a change rewrites only the affected partitions."""

    def __init__(
        self,
        entry: CatalogEntry,
        folder: str,
        partition_by: Mapping[str, str | None] | None,
    ):
        self.spark = entry.spark
        self.name = f"{entry.database}.{entry.table}"
        self.entry = entry
        self.folder = folder
        self.stream_folder = f"{folder}/stream"
        self._partition_by = partition_by
        self._published_folders: list[UniqueFolder] = []

    def exists(self) -> bool:
        return self.entry.exists()

    def read(self) -> DataFrame:
        name = str(self.entry.visible() or self.entry)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def loaded_rows(self) -> DataFrame:
        """Return the published rows without derived partition columns."""
        return self.read().select(*map(quote, self.schema().names))

    def beside(self, suffix: str) -> "Table":
        """Return the auxiliary metadata table named after this table and ``suffix``."""
        return Table(self.entry.sibling(suffix), f"{self.folder}__{suffix}", None)

    def schema(self) -> StructType:
        return StructType(
            [field for field in self._columns() if DERIVED_AS_KEY not in field.metadata]
        )

    def attach(self, path: str) -> "Table":
        """Create the table over existing Parquet files as a shallow clone. No data is copied until it is modified."""
        self.entry.attach(Storage(self.spark).qualify(path))
        return self

    def detach(self) -> None:
        """Copy an attached table's data to its own location, so that Spark can write to it."""
        if self._layout().attached:
            self.rewrite(lambda df: df, lambda df: df)

    def draft_replace(self, df: DataFrame) -> "TableDraft":
        layout = self._layout()
        partitioning = (
            self._partitioning(layout)
            if self._partition_by is None
            else self._partition_by
        )
        draft = TableDraft(self, layout, partitioning)
        draft.add(df)
        return draft

    def draft_upsert(self, delta_df: DataFrame, keys: Sequence[str]) -> "TableDraft":
        """See ``Target.draft_upsert``.

        The delta is written first and its keys are read back from those files. This scans the source only
        once and gives Spark accurate size statistics for choosing between a broadcast and a shuffle join.
        """
        keys = resolve_key_columns(keys, delta_df.columns)
        layout = self._layout()
        if layout is None:
            draft = TableDraft(self, None, self._partition_by or {})
            draft.add(delta_df)
            return draft
        draft = TableDraft(self, layout, self._partitioning(layout))
        draft.add(align_to_schema(delta_df, self.schema(), self.name))
        added_df = draft.added()
        draft.carry_over(
            lambda df: matching(df, added_df, keys),
            lambda df: anti_join_on_keys(df, added_df, keys),
        )
        return draft

    def append(self, df: DataFrame) -> None:
        """Append rows, resolving columns by name. Existing data is copied only on an attached table's first write."""
        layout = self._layout()
        if layout is None:
            self.replace(df)
            return
        schema = self.schema()
        df = align_to_schema(df, schema, self.name)
        if layout.location == self.stream_folder:
            raise ValueError(
                f"readers of {self.name} see only the rows that its stream writes"
            )
        if layout.attached:
            self.replace(self.read().to(schema).unionByName(df))
        else:
            output_df = _with_derived_columns(df, self._partitioning(layout)).to(
                self._columns()
            )
            _cluster_by_partition(output_df, layout.partition_by).write.insertInto(
                str(self.entry)
            )

    def delete_matched(self, keys_df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows whose key occurs in ``keys_df``."""
        self.rewrite(
            lambda df: matching(df, keys_df, keys),
            lambda df: anti_join_on_keys(df, keys_df, keys),
        )

    def purge(self, source_df: DataFrame, keys: Sequence[str]) -> None:
        """Delete rows with non-null keys that are missing from ``source_df``. Upserts do not propagate deletes."""
        self.rewrite(
            lambda df: anti_join_on_keys(
                df.filter(has_non_null_key(keys)), source_df, keys
            ),
            lambda df: drop_deleted_at_source(df, source_df, keys),
        )

    def rewrite(
        self,
        select_affected: Transform,
        transform: Transform,
        added_df: DataFrame | None = None,
        label: str = "",
        arranged: bool = False,
    ) -> None:
        """Atomically apply ``transform`` to the table's rows and insert ``added_df``.

        ``select_affected`` returns the rows that ``transform`` updates or deletes; partitions without any are skipped.
        Only their partition columns are used, so a caller that knows the partitions may return just those.
        ``label`` is published with the data and can be checked with ``has_label``. Set ``arranged`` if
        ``transform`` already determines the file layout, to write its output without rebalancing.
        """
        layout = self._layout()
        draft = TableDraft(self, layout, self._partitioning(layout), label, arranged)
        if added_df is not None:
            draft.add(align_to_schema(added_df, self.schema(), self.name))
        draft.carry_over(select_affected, transform)
        draft.publish()

    def has_label(self, label: str) -> bool:
        """Return whether the most recently published change was tagged with ``label``."""
        layout = self.entry.layout()
        return layout is not None and layout.location.endswith(f"-{label}")

    def free_replaced(self) -> None:
        """Delete files published through this instance that the table no longer references.

        Queries planned against them will fail. Files from other runs are kept; see ``Warehouse.unused_folders``.
        """
        active_paths = self.entry.locations()
        for folder in self._published_folders:
            folder.remove(keep=active_paths)
        self._published_folders = [
            folder for folder in self._published_folders if folder.exists(folder.path)
        ]

    def _columns(self) -> StructType:
        return self.spark.table(str(self.entry.visible() or self.entry)).schema

    def _layout(self) -> TableLayout | None:
        """Recover from any interrupted swap and return the base layout for a write."""
        self.entry.recover()
        layout = self.entry.layout()
        if layout and layout.provider != "parquet":
            raise ValueError(f"{self.name} is not a Parquet table")
        return layout

    def _partitioning(self, layout: TableLayout | None) -> dict[str, str | None]:
        if layout is None or not layout.partition_by:
            return {}
        schema = self._columns()
        return {
            name: schema[name].metadata.get(DERIVED_AS_KEY)
            for name in layout.partition_by
        }


class TableDraft(Draft):
    """The next version of a table: a new directory plus the existing partitions that are unchanged."""

    def __init__(
        self,
        table: Table,
        base_layout: TableLayout | None,
        partitioning: Mapping[str, str | None],
        label: str = "",
        arranged: bool = False,
    ):
        self.table = table
        self._base = base_layout
        self._partitioning = partitioning
        self._label = label
        self._arranged = arranged
        self._folder = UniqueFolder(table.spark, table.folder, label)
        self._schema: StructType | None = None
        self._added: DataFrame | None = None
        self._carried = False
        self._untouched: set[Partition] = set()

    def add(self, df: DataFrame) -> None:
        """Write the new rows."""
        self._write(df)
        self._added = self._written()

    def carry_over(self, select_affected: Transform, transform: Transform) -> None:
        """Merge existing rows into the draft, applying ``transform`` to partitions with affected or new rows."""
        current_df = self.table.read()
        schema = self.table.schema()
        self._carried = True
        existing_partitions = self._reusable_partitions(current_df.schema)
        if existing_partitions is None:
            self._write(transform(current_df).to(schema))
            return
        affected_partitions_df = (
            select_affected(current_df)
            .select(*map(column, self._partitioning))
            .distinct()
        )
        changed_partitions = self._partitions_of(affected_partitions_df) | (
            existing_partitions & self._new_partitions().keys()
        )
        if changed_partitions:
            self._write(
                transform(
                    current_df.filter(self._in_partitions(changed_partitions))
                ).to(schema)
            )
        # A partition has a single location, so if the transform moved rows into one, copy its existing rows too.
        if (
            destination_partitions := (existing_partitions - changed_partitions)
            & self._new_partitions().keys()
        ):
            self._write(
                current_df.filter(self._in_partitions(destination_partitions)).to(
                    schema
                )
            )
        self._untouched = (
            existing_partitions - changed_partitions - destination_partitions
        )

    def added(self) -> DataFrame:
        return self._added

    def counts(self) -> RowCounts:
        if not self._carried:
            total = self._added.count()
            return RowCounts(total, total)
        df = self._written()
        if self._untouched:
            df = df.unionByName(
                self.table.read().filter(self._in_partitions(self._untouched))
            )
        return RowCounts(*count_rows(added=self._added, total=df).collect()[0])

    def publish(self) -> None:
        if self._schema is None:
            return
        entry = self.table.entry
        if entry.layout() != self._base:
            raise ConcurrentModification(
                f"{self.table.name} was changed by another writer; nothing was published"
            )
        if self._partitioning:
            self._publish_partitions()
        elif self._base is None:
            entry.register(self._folder.path, self._schema)
        elif (
            self._base.repointable
            and not self._base.partition_by
            and self.table.schema() == self._schema
        ):
            entry.point_at(self._folder.path)
        else:
            incoming = entry.sibling(f"incoming_{generate_unique_name()}")
            incoming.register(self._folder.path, self._schema)
            entry.swap_in(incoming, self._base, self.table.folder)
        self.table._published_folders.append(self._folder)

    def discard(self) -> None:
        self._folder.remove()

    def _publish_partitions(self) -> None:
        """Swap in a complete catalog entry, because updating partition locations one by one is not atomic."""
        entry = self.table.entry
        partition_columns = list(self._partitioning)
        old_locations = (
            entry.partition_locations(partition_columns) if self._untouched else {}
        )
        incoming = entry.sibling(f"incoming_{generate_unique_name()}")
        root = UniqueFolder(entry.spark, self.table.folder, self._label)
        incoming.register(root.path, self._schema, partition_columns)
        incoming.add_partitions(
            partition_columns,
            {p: old_locations[p] for p in self._untouched} | self._new_partitions(),
        )
        entry.swap_in(incoming, self._base, self.table.folder)
        self.table._published_folders.append(root)

    def _write(self, df: DataFrame) -> None:
        df = _with_derived_columns(df, self._partitioning)
        self._schema = self._schema or df.schema.toNullable()
        if not self._arranged:
            df = _cluster_by_partition(df, self._partitioning)
        try:
            df.write.parquet(
                self._folder.path,
                mode="append",
                partitionBy=list(self._partitioning) or None,
            )
        except Exception:
            self.discard()
            raise

    def _written(self) -> DataFrame:
        """Read a snapshot of the draft's current files. Later writes are not visible in the result."""
        # Without a unique option, Spark treats two reads of the same path as the same relation.
        reader = self.table.spark.read.option("snapshot", generate_unique_name())
        return reader.schema(self._schema).parquet(self._folder.path)

    def _reusable_partitions(self, schema: StructType) -> set[Partition] | None:
        """Return the partitions, or None if a full rewrite is needed, e.g. for non-canonical ``month=01``."""
        if not (self._partitioning and self._base.repointable):
            return None
        partitions = set(self.table.entry.partitions())
        string_schema = ", ".join(
            f"{quote(name)} string" for name in self._partitioning
        )
        raw_df = report_frame(self.table.spark, partitions, string_schema)
        typed_df = raw_df.withColumns(
            {
                name: column(name).cast(schema[name].dataType)
                for name in self._partitioning
            }
        )
        return partitions if self._partitions_of(typed_df) == partitions else None

    def _new_partitions(self) -> dict[Partition, str]:
        root, paths = self._folder.path, [""]
        for _ in self._partitioning:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self._folder.names(root + path)
                if "=" in name
            ]
        return {parse_partition(path[1:]): root + path for path in paths}

    def _partition_values(self) -> Column:
        return array(*(column(name).cast("string") for name in self._partitioning))

    def _partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect partition values as strings. ``df`` is expected to have one row per partition."""
        return {tuple(row[0]) for row in df.select(self._partition_values()).collect()}

    def _in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate on the partition columns only, so that Spark can apply partition pruning."""
        partition_array = from_json(
            lit(json.dumps(list(partitions))), "array<array<string>>"
        )
        return array_contains(partition_array, self._partition_values())


def _cluster_by_partition(df: DataFrame, partition_by: Collection[str]) -> DataFrame:
    """Rebalance by partition columns to avoid one file per task per partition. Large partitions are still split."""
    return df.hint("rebalance", *map(column, partition_by)) if partition_by else df


def _with_derived_columns(
    df: DataFrame, partitioning: Mapping[str, str | None]
) -> DataFrame:
    derived_exprs = {name: sql for name, sql in partitioning.items() if sql}
    if not derived_exprs:
        return df
    derived_columns = (
        expr(sql).alias(name, metadata={DERIVED_AS_KEY: sql})
        for name, sql in derived_exprs.items()
    )
    return df.drop(*derived_exprs).select("*", *derived_columns)
