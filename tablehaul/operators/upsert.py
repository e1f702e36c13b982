"""Key-based joins used by deletes, purges and upserts.

Key comparison is not null-safe, so a row with a null in any key column never matches. Either side
may contain duplicate keys; none of these joins causes row fan-out.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    isnull,
    lag,
    struct,
    when,
    zeroifnull,
)

from tablehaul.functions.names import column, quote, resolve_names
from tablehaul.session import report_frame


def resolve_key_columns(keys: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Resolve ``keys`` to their exact names in ``columns``. At least one key is required."""
    if not keys:
        raise ValueError("matching rows needs at least one key field")
    return resolve_names(keys, columns, "key fields")


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return reduce(and_, (isnotnull(column(key)) for key in keys))


def key_struct(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct, which makes their comparison null-safe."""
    return struct(*map(column, keys))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys of ``df``, for use as the small side of a join.

    Keys are partially deduplicated before the shuffle. They are grouped as a single struct because adaptive
    execution cannot split a skewed key on the other side of a join that reuses the aggregation's partitioning.
    """
    keys_df = df.filter(has_non_null_key(keys)).select(key_struct(keys).alias("key"))
    return keys_df.distinct().select("key.*")


def matching(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df`` (left semi join)."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``, including rows with a null key column."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def drop_deleted_at_source(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep target rows whose key still exists in the source, plus null-key rows, which cannot be matched."""
    return matching(target_df, source_df, keys).unionByName(
        target_df.filter(~has_non_null_key(keys))
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows of each key's latest version, plus all rows with a null key column.

    This gives the same result in one step as upserting ``df`` one version at a time, ordered by ``version_col``.
    """
    non_null_df = df.filter(has_non_null_key(keys))
    max_versions_df = non_null_df.groupBy(*map(column, keys)).agg(
        F.max(column(version_col)).alias(version_col)
    )
    latest_df = non_null_df.join(max_versions_df, [*keys, version_col], "left_semi")
    return df.filter(~has_non_null_key(keys)).unionByName(latest_df)


def preview_upsert(
    target_df: DataFrame, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the number of rows an upsert would insert and delete for each key in ``delta_df``."""
    key_cols = [quote(key) for key in resolve_key_columns(keys, delta_df.columns)]
    insert_counts_df = delta_df.groupBy(key_cols).agg(count("*").alias("inserted_rows"))
    delete_counts_df = target_df.groupBy(key_cols).agg(count("*").alias("deleted_rows"))
    action = (
        when(~has_non_null_key(keys), "null_key")
        .when(isnull("deleted_rows"), "insert")
        .otherwise("replace")
    )
    return insert_counts_df.join(delete_counts_df, list(keys), "left").select(
        *key_cols,
        action.alias("action"),
        "inserted_rows",
        zeroifnull("deleted_rows").alias("deleted_rows"),
    )


def compute_upsert_history(
    target_df: DataFrame, extracts_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the inserted, deleted and resulting target row counts for upserting each extract, oldest first.

    For each key, an extract deletes exactly the rows from that key's previous extract, or from the target.
    One pass over the counts per key and extract therefore covers all steps; only the step totals are collected.
    """
    key_cols = [quote(key) for key in resolve_key_columns(keys, extracts_df.columns)]
    version = column(version_col)
    key_row_count = count("*").alias("key_rows")
    target_counts_df = matching(
        target_df.groupBy(key_cols).agg(key_row_count), extracts_df, keys
    )
    counts_df = (
        extracts_df.groupBy(*key_cols, version)
        .agg(key_row_count)
        .unionByName(target_counts_df, allowMissingColumns=True)
    )
    previous_count = lag("key_rows", 1, 0).over(
        Window.partitionBy(key_cols).orderBy(version.asc_nulls_first())
    )
    steps_df = (
        counts_df.withColumn(
            "replaced", when(has_non_null_key(keys), previous_count).otherwise(0)
        )
        .filter(version.isNotNull())
        .groupBy(version)
        .agg(
            F.sum("key_rows").alias("inserted_rows"),
            F.sum("replaced").alias("deleted_rows"),
        )
    )
    history, target_count = [], target_df.count()
    for step_no, (version_value, inserted, deleted) in enumerate(
        sorted(steps_df.collect()), 1
    ):
        target_count += inserted - deleted
        history.append((step_no, version_value, inserted, deleted, target_count))
    return report_frame(
        target_df.sparkSession,
        history,
        f"step_no int, {steps_df.schema.toDDL()}, target_rows bigint",
    )


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys = resolve_key_columns(keys, df.columns)
    # Joining on column names moves the join keys to the front, so restore the original column order.
    return df.join(distinct_keys(other_df, keys), keys, how).select(
        *map(quote, df.columns)
    )
