"""Conform source rows to the warehouse schema: select and rename columns, cast types and clean strings."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.errors import SchemaMismatch
from tablehaul.functions import text
from tablehaul.functions.fields import cast_to_string
from tablehaul.functions.names import column
from tablehaul.functions.times import time_of_day, to_utc_timestamp_ntz
from tablehaul.operators.column_types import (
    RESERVED_NAMES,
    TIME_OF_DAY,
    SourceColumn,
    describe_schema,
    to_target_field,
    get_field_width,
)

ColumnSelector = str | tuple[str, str]


@dataclass(frozen=True)
class ColumnMapping:
    """A mapping from a source column to its warehouse field."""

    source: SourceColumn
    target: StructField


def map_columns(
    columns: Sequence[SourceColumn],
    selectors: Sequence[ColumnSelector] = (),
    reserved: Collection[str] = RESERVED_NAMES,
) -> list[ColumnMapping]:
    """Build the source-to-target column mappings, in source order.

    A selector is a column name or a ``(name, new_name)`` pair; without selectors, all columns are selected.
    Matching is on the full name and case-insensitive, and the first selector for a column takes precedence.
    Unknown names are ignored, so that one list can be reused across tables.
    """
    new_names: dict[str, str] = {}
    for selector in selectors:
        name, new_name = (selector, selector) if isinstance(selector, str) else selector
        new_names.setdefault(name.lower(), new_name)
    mappings = [
        ColumnMapping(
            source,
            to_target_field(source, new_names.get(source.name.lower()), reserved),
        )
        for source in columns
        if not selectors or source.name.lower() in new_names
    ]
    if not mappings:
        raise ValueError(f"the selection {list(selectors)} matches no column")
    name_counts = Counter(mapping.target.name.lower() for mapping in mappings)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"more than one column would be named {duplicates}")
    return mappings


def select_columns(df: DataFrame, mappings: Sequence[ColumnMapping]) -> DataFrame:
    """Select the mapped columns and rename them to their target names, without changing values."""
    return df.select(
        [column(mapping.source.name).alias(mapping.target.name) for mapping in mappings]
    )


def conform(
    df: DataFrame,
    mappings: Sequence[ColumnMapping],
    *,
    scrub: bool = True,
    cut: bool = True,
) -> DataFrame:
    """Project ``df`` to the target schema in a single narrow transformation. Supports streaming DataFrames."""
    schema = df.schema
    stored_types = {field.name.lower(): field.dataType for field in schema}
    if missing := [
        m.source.name for m in mappings if m.source.name.lower() not in stored_types
    ]:
        raise SchemaMismatch(
            f"the catalog lists {missing}, but the rows have only {schema.names}"
        )
    columns = []
    for mapping in mappings:
        value = _cast_to_target_type(mapping, stored_types[mapping.source.name.lower()])
        if isinstance(mapping.target.dataType, StringType):
            width = get_field_width(mapping.target) if cut else None
            value = (
                text.clean(value, width)
                if scrub
                else text.truncate_to_bytes(value, width)
            )
        columns.append(
            value.alias(mapping.target.name, metadata=mapping.target.metadata)
        )
    return df.select(columns)


def conform_by_schema(
    df: DataFrame, widths: Mapping[str, int] | None = None
) -> DataFrame:
    """Apply ``conform`` without a catalog, using the types in ``df.schema`` and the given ``widths``."""
    return conform(df, map_columns(describe_schema(df.schema, widths)))


def validate_column_names(names: Sequence[str], schema: StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless ``names`` match the columns of ``schema``, ignoring order and case."""
    actual = {name.lower() for name in names}
    expected = {name.lower() for name in schema.names}
    if actual != expected:
        raise SchemaMismatch(
            f"the new rows do not fit {table}: they add {sorted(actual - expected)} "
            f"and lack {sorted(expected - actual)}; a full refresh rebuilds the table"
        )


def align_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Reorder and cast the columns of ``df`` to an existing table's schema. Columns are matched by name."""
    validate_column_names(df.columns, schema, table)
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaMismatch(
            f"the new rows do not fit {table}: {error.getMessage()}"
        ) from error


def _cast_to_target_type(mapping: ColumnMapping, stored_type: DataType) -> Column:
    value = column(mapping.source.name)
    target_type = mapping.target.dataType
    match stored_type, target_type:
        case _ if stored_type == target_type:
            return value
        case _, StringType():
            return cast_to_string(value, stored_type)
        case TimestampType(), TimestampNTZType():
            return to_utc_timestamp_ntz(value)
        case StringType(), TimestampNTZType() if (
            mapping.source.data_type == TIME_OF_DAY
        ):
            return time_of_day(value)
        case _:
            return value.cast(target_type.simpleString())
