"""Map source columns to their warehouse name, data type and width.

T-SQL and PostgreSQL type names are supported; any other type is stored as a string.
A string column's width is measured in UTF-8 bytes and stored in its field metadata.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    least,
    lit,
    lower,
    nvl2,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.functions.names import resolve_names

TIME_OF_DAY = "time without time zone"

# Source type names, grouped by the warehouse type they map to.
SOURCE_TYPES = {
    BooleanType(): ("bool", "boolean"),
    ShortType(): ("bit", "tinyint", "smallint", "int2"),
    IntegerType(): ("int", "integer", "int4"),
    LongType(): ("bigint", "int8"),
    FloatType(): ("real", "float4"),
    DoubleType(): ("float", "float8", "double precision"),
    TimestampNTZType(): (
        "date",
        "smalldatetime",
        "datetime",
        "datetime2",
        "timestamp with time zone",
        "timestamp without time zone",
        TIME_OF_DAY,
    ),
}
# Decimal types keep their declared precision and scale; text types keep their declared length.
DECIMAL_TYPES = ("decimal", "numeric")
TEXT_TYPES = (
    "char",
    "nchar",
    "bpchar",
    "character",
    "varchar",
    "nvarchar",
    "character varying",
    "text",
)
# Types stored as fixed-width strings. T-SQL's ``timestamp`` is an eight-byte row version, stored as hex.
FIXED_WIDTHS = {"timestamp": 16, "uniqueidentifier": 36, "uuid": 50}
DEFAULT_WIDTH = 2000
MAX_WIDTH = 65535
DEFAULT_DECIMAL = DecimalType(38, 18)
# Column names reserved by the warehouse, and the prefix added to avoid a conflict.
RESERVED_NAMES = ("partition",)
RESERVED_PREFIX = "v_"

WAREHOUSE_TYPES = {
    name: data_type for data_type, names in SOURCE_TYPES.items() for name in names
}


@dataclass(frozen=True)
class SourceColumn:
    """A source column definition. ``unbounded`` marks string columns that are never truncated."""

    name: str
    data_type: str
    length: int | None = None
    precision: int | None = None
    scale: int | None = None
    unbounded: bool = False


def text_field(name: str, width: int | None) -> StructField:
    """Return a string field with a maximum width of ``width`` UTF-8 bytes."""
    return StructField(
        name, StringType(), metadata={} if width is None else {"width": width}
    )


def get_field_width(field: StructField) -> int | None:
    """Return the width of a field created by ``text_field`` or declared as ``CHAR(n)`` or ``VARCHAR(n)``."""
    type_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
    )
    return field.metadata.get("width", int(type_match[1]) if type_match else None)


def is_integer_column(source: SourceColumn) -> bool:
    return (
        isinstance(WAREHOUSE_TYPES.get(source.data_type), IntegralType)
        and source.data_type != "bit"
    )


def to_target_field(
    source: SourceColumn,
    name: str | None = None,
    reserved_names: Collection[str] = RESERVED_NAMES,
) -> StructField:
    """Return the warehouse field for ``source``, renamed to ``name`` if given."""
    name = name or source.name
    if name.lower() in reserved_names:
        name = RESERVED_PREFIX + name
    if source.data_type in WAREHOUSE_TYPES:
        return StructField(name, WAREHOUSE_TYPES[source.data_type])
    if source.data_type in DECIMAL_TYPES:
        if source.precision is None:
            return StructField(name, DEFAULT_DECIMAL)
        return StructField(name, DecimalType(source.precision, source.scale or 0))
    if source.unbounded:
        return text_field(name, None)
    if (
        source.data_type in TEXT_TYPES
        and source.length is not None
        and source.length >= 0
    ):
        return text_field(name, min(source.length, MAX_WIDTH))
    return text_field(name, FIXED_WIDTHS.get(source.data_type, DEFAULT_WIDTH))


def plan_columns(catalog_df: DataFrame) -> DataFrame:
    """Apply the ``to_target_field`` rules to a catalog with the schema of ``information_schema.columns``."""
    name = col("column_name")
    data_type = col("data_type")
    length = col("character_maximum_length")
    simple_type = _map_lookup(
        data_type, {key: value.simpleString() for key, value in WAREHOUSE_TYPES.items()}
    )
    declared_decimal = format_string(
        "decimal(%d,%d)", "numeric_precision", zeroifnull("numeric_scale")
    )
    decimal_type = when(
        data_type.isin(*DECIMAL_TYPES),
        nvl2(
            "numeric_precision", declared_decimal, lit(DEFAULT_DECIMAL.simpleString())
        ),
    )
    mapped_type = coalesce(simple_type, decimal_type)
    declared_width = when(
        data_type.isin(*TEXT_TYPES) & (length >= 0), least(length, lit(MAX_WIDTH))
    )
    width = coalesce(
        declared_width, _map_lookup(data_type, FIXED_WIDTHS), lit(DEFAULT_WIDTH)
    )
    prefix = when(lower(name).isin(*RESERVED_NAMES), RESERVED_PREFIX).otherwise("")
    return catalog_df.select(
        "table_schema",
        "table_name",
        "column_name",
        "ordinal_position",
        concat(prefix, name).alias("target_column"),
        coalesce(mapped_type, lit("string")).alias("target_type"),
        when(mapped_type.isNull(), width).alias("width"),
    )


def describe_schema(
    schema: StructType, widths: Mapping[str, int] | None = None
) -> list[SourceColumn]:
    """Infer source columns without a catalog. Strings are unbounded unless ``schema`` or ``widths`` sets a width."""
    widths = widths or {}
    overrides = dict(
        zip(
            resolve_names(widths, schema.names, "columns with a width"), widths.values()
        )
    )
    return [
        _describe_field(field, overrides.get(field.name, get_field_width(field)))
        for field in schema
    ]


def fill_missing_decimal_sizes(
    declared: Sequence[SourceColumn], stored: Sequence[SourceColumn]
) -> list[SourceColumn]:
    """Use the stored decimal type when the catalog declares only precision or only scale, to avoid losing digits."""
    stored_decimals = {
        column.name.lower(): column
        for column in stored
        if column.data_type in DECIMAL_TYPES
    }

    def fill_column(column: SourceColumn) -> SourceColumn:
        is_incomplete = column.data_type in DECIMAL_TYPES and (
            column.precision is None
        ) != (column.scale is None)
        return (
            replace(stored_decimals.get(column.name.lower(), column), name=column.name)
            if is_incomplete
            else column
        )

    return [fill_column(column) for column in declared]


def _describe_field(field: StructField, width: int | None) -> SourceColumn:
    match field.dataType:
        case DecimalType(precision=precision, scale=scale):
            return SourceColumn(field.name, "decimal", precision=precision, scale=scale)
        case DateType() | TimestampType() | TimestampNTZType():
            return SourceColumn(field.name, "datetime2")
        case BooleanType() | ByteType() | ShortType():
            return SourceColumn(field.name, "smallint")
        case NumericType():
            return SourceColumn(field.name, SOURCE_TYPES[field.dataType][0])
        case _:
            return SourceColumn(
                field.name, "varchar", length=width, unbounded=width is None
            )


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )
