"""Compute exact table statistics for choosing keys, date fields and column widths before staging.

Every metric is an aggregate of partial aggregates, so a heavily skewed value is reduced to one row
per task before the shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tablehaul.functions.fields import EXTRACT_FORMAT
from tablehaul.functions.names import column, quote
from tablehaul.functions.text import truncate_to_bytes, needs_scrub
from tablehaul.operators.upsert import has_non_null_key, resolve_key_columns
from tablehaul.session import report_frame


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct count and the count of its most frequent value."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(quote(field.name))
    # Unpivot columns of the same type together to avoid casts and a separate stage per column.
    value_count_dfs = [
        df.unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("value_rows"))
        .select("column_name", isnotnull("value").alias("filled"), "value_rows")
        for names in columns_by_type.values()
    ]
    zero_counts = [(name, False, 0) for name in df.columns]
    zero_counts_df = report_frame(
        df.sparkSession,
        zero_counts,
        "column_name string, filled boolean, value_rows bigint",
    )
    is_non_null = col("filled")
    value_rows = col("value_rows")
    return (
        reduce(DataFrame.unionByName, value_count_dfs, zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(value_rows).alias("row_count"),
            F.sum(when(~is_non_null, value_rows)).alias("null_rows"),
            count_if(is_non_null).alias("distinct_values"),
            F.max(when(is_non_null, value_rows).otherwise(0)).alias("top_value_rows"),
        )
    )


def audit_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of null and uniqueness metrics for ``keys``. A key conflicts if its rows are not identical."""
    keys = resolve_key_columns(keys, df.columns)
    versions_df = df.groupBy(*map(column, df.columns)).agg(count("*").alias("_copies"))
    per_key_df = versions_df.groupBy(*map(column, keys)).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_versions")
    )
    has_key = has_non_null_key(keys)
    key_rows = col("_rows")
    return per_key_df.agg(
        zeroifnull(F.sum(key_rows)).alias("row_count"),
        zeroifnull(F.sum(when(~has_key, key_rows))).alias("null_key_rows"),
        count_if(has_key).alias("key_count"),
        count_if(has_key & (key_rows > 1)).alias("repeated_keys"),
        count_if(has_key & (col("_versions") > 1)).alias("conflicting_keys"),
        zeroifnull(F.max(when(has_key, key_rows))).alias("max_rows_per_key"),
    )


def profile_text_loss(
    df: DataFrame,
    widths: Mapping[str, int],
    null_marker: str = EXTRACT_FORMAT.null_marker,
) -> DataFrame:
    """Count the values per string column that staging would scrub or truncate, or an extract would convert to null."""

    def build_metrics(name: str, width: int) -> Column:
        text = column(name)
        byte_length = octet_length(text)
        return struct(
            lit(name).alias("column_name"),
            lit(width).alias("width"),
            count(text).alias("filled_rows"),
            count_if(needs_scrub(text)).alias("scrubbed_rows"),
            count_if(text == null_marker).alias("sentinel_rows"),
            count_if(byte_length > width).alias("cut_rows"),
            zeroifnull(
                F.sum(byte_length - octet_length(truncate_to_bytes(text, width)))
            ).alias("bytes_lost"),
            zeroifnull(F.max(byte_length)).cast("bigint").alias("max_bytes"),
        )

    metrics_df = df.agg(
        array(*(build_metrics(name, width) for name, width in widths.items())).alias(
            "columns"
        )
    )
    return metrics_df.select(inline("columns"))


def find_orphan_ids(
    df: DataFrame,
    foreign_key: str,
    referenced_df: DataFrame,
    referenced_key: str | None = None,
) -> DataFrame:
    """Return each ``foreign_key`` value absent from ``referenced_df`` as ``missing_id``, with its row count."""
    grouped = df.filter(isnotnull(column(foreign_key))).groupBy(
        column(foreign_key).alias("missing_id")
    )
    referenced_ids_df = referenced_df.select(
        column(referenced_key or foreign_key).alias("missing_id")
    )
    return grouped.agg(count("*").alias("row_count")).join(
        referenced_ids_df, "missing_id", "left_anti"
    )
