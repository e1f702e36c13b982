"""Read a source's catalog: any DataFrame shaped like ``information_schema.columns``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tablehaul.errors import SourceNotFound
from tablehaul.operators.column_types import SourceColumn
from tablehaul.operators.reconcile import union_with_label

DEFAULT_SCHEMA = "public"
SIZE_COLUMNS = ("character_maximum_length", "numeric_precision", "numeric_scale")


def split_table_name(
    name: str, default_schema: str = DEFAULT_SCHEMA
) -> tuple[str, str]:
    """Split ``table``, ``schema.table`` or ``schema.[table]`` into schema and table, stripping brackets."""
    is_bracketed = name.endswith("]") and "[" in name
    table_start = name.rindex("[") if is_bracketed else name.rfind(".") + 1
    return name[:table_start].rstrip(".").strip("[]") or default_schema, name[
        table_start:
    ].strip("[]")


def scan_columns(
    catalog: DataFrame, table_names: Sequence[str], default_schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the catalog rows for the given tables, with the ``requested`` table name as the first column.

    Table names are lowercased before the lookup.
    """

    def select_table_columns(name: str) -> DataFrame:
        schema, table = split_table_name(name.lower(), default_schema)
        columns_df = catalog.filter(
            (col("table_schema") == schema) & (col("table_name") == table)
        )
        return columns_df.select(
            "ordinal_position", "column_name", "data_type", *SIZE_COLUMNS
        )

    return union_with_label(
        {name: select_table_columns(name) for name in table_names}, "requested"
    )


def describe_table(
    catalog: DataFrame, name: str, default_schema: str = DEFAULT_SCHEMA
) -> list[SourceColumn]:
    """Return a table's columns in ordinal order. Raises ``SourceNotFound`` if the table is not in the catalog."""
    rows = sorted(
        scan_columns(catalog, [name], default_schema).collect(),
        key=lambda row: row.ordinal_position,
    )
    if not rows:
        raise SourceNotFound(f"the source's catalog does not list {name}")
    return [
        SourceColumn(
            row.column_name,
            row.data_type,
            *(row[size_col] for size_col in SIZE_COLUMNS),
        )
        for row in rows
    ]


def detect_schema_changes(
    catalog: DataFrame, old_schema: str, new_schema: str
) -> DataFrame:
    """Return the columns that were ``added``, ``dropped``, ``retyped``, ``resized`` or ``moved`` between schemas."""

    def select_schema_columns(schema: str, prefix: str) -> DataFrame:
        return catalog.filter(col("table_schema") == schema).select(
            "table_name",
            "column_name",
            col("data_type").alias(f"{prefix}_type"),
            col("ordinal_position").alias(f"{prefix}_position"),
            struct(*SIZE_COLUMNS).alias(f"{prefix}_size"),
        )

    change_kind = (
        when(isnull("old_type"), "added")
        .when(isnull("new_type"), "dropped")
        .when(col("old_type") != col("new_type"), "retyped")
        .when(col("old_size") != col("new_size"), "resized")
        .when(col("old_position") != col("new_position"), "moved")
    )
    return (
        select_schema_columns(old_schema, "old")
        .join(
            select_schema_columns(new_schema, "new"),
            ["table_name", "column_name"],
            "full",
        )
        .withColumn("change_kind", change_kind)
        .filter(isnotnull("change_kind"))
        .select(
            "table_name",
            "column_name",
            "change_kind",
            "old_type",
            "new_type",
            "old_position",
            "new_position",
        )
    )
