"""Serialise rows to delimited lines, and parse delimited lines into typed rows and rejects."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablehaul.functions import fields
from tablehaul.functions.fields import TextFormat
from tablehaul.functions.names import quote
from tablehaul.functions.text import truncate_to_bytes
from tablehaul.operators.column_types import get_field_width


def serialise_rows(df: DataFrame, text_format: TextFormat) -> DataFrame:
    """Serialise each row to a delimited ``line_text``, in column order. Values are scrubbed but not truncated."""
    serialised = (
        fields.serialize_field(col(quote(f.name)), f.dataType, text_format)
        for f in df.schema
    )
    return df.select(concat_ws(text_format.delimiter, *serialised).alias("line_text"))


def parse_lines(
    lines_df: DataFrame, schema: StructType, text_format: TextFormat
) -> DataFrame:
    """Parse each ``line_text`` into ``schema`` by position. Supports streaming DataFrames.

    Adds three columns: ``field_count``, the typed ``row`` with strings truncated to their widths, and
    ``reason``. The reason is null for a valid line, and otherwise ``quotes``, ``field_count`` or the name
    of the first field that fails to parse.
    """
    # Use a separate projection per step, so that each line is split once and each field is parsed once.
    parts = col("_parts")
    df = lines_df.withColumn("_parts", fields.split_line(col("line_text"), text_format))
    df, unquoted = _add_temp_columns(
        df,
        "_bare",
        [fields.unquote(get(parts, i), text_format) for i in range(len(schema))],
    )
    texts = [
        fields.parse_null_marker(text, field.dataType, text_format)
        for text, field in zip(unquoted, schema)
    ]
    df, texts = _add_temp_columns(df, "_text", texts)
    df, values = _add_temp_columns(
        df,
        "_value",
        [fields.parse_field(t, f, text_format) for t, f in zip(texts, schema)],
    )

    errors = (
        [when(fields.has_malformed_quotes(parts, text_format), "quotes")]
        if text_format.quoted
        else []
    )
    errors.append(when(size(parts) != len(schema), "field_count"))
    errors += [
        when(isnull(v) & isnotnull(t), f.name) for f, t, v in zip(schema, texts, values)
    ]
    row = struct(
        *(
            truncate_to_bytes(v, get_field_width(f)).alias(f.name)
            for f, v in zip(schema, values)
        )
    )
    # The explode blocks predicate pushdown: a filter on a regular column would re-evaluate the projections above.
    reason = explode(array(coalesce(*errors)))
    return df.select(
        *map(quote, lines_df.columns),
        size(parts).alias("field_count"),
        row.alias("row"),
        reason.alias("reason"),
    )


def select_valid_rows(
    checked: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows from ``parse_lines`` as typed columns, preceded by the ``keep`` columns."""
    typed_columns = (
        col(f"row.{quote(f.name)}").alias(f.name, metadata=f.metadata) for f in schema
    )
    return checked.filter(isnull("reason")).select(*keep, *typed_columns)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_lines`` unchanged, with their ``field_count`` and ``reason``."""
    return checked.filter(isnotnull("reason")).drop("row")


def recover_rejected_lines(
    rejected_df: DataFrame,
    schema: StructType,
    formats: Sequence[TextFormat],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Reparse rejected lines with ``formats``, returning typed rows and the first valid format's ``delimiter``."""
    recovered_dfs = []
    for text_format in formats:
        parsed_df = parse_lines(
            rejected_df.select(*keep, "line_text"), schema, text_format
        )
        recovered_dfs.append(
            select_valid_rows(parsed_df, schema, keep).withColumn(
                "delimiter", lit(text_format.delimiter)
            )
        )
        rejected_df = rejected_lines(parsed_df)
    return reduce(DataFrame.unionByName, recovered_dfs)


def _add_temp_columns(
    df: DataFrame, prefix: str, values: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Add ``values`` as temporary columns, and return the DataFrame and references to the new columns."""
    temp_columns = {
        f"{prefix}{position}": value for position, value in enumerate(values)
    }
    return df.withColumns(temp_columns), [col(name) for name in temp_columns]
