"""Reconcile a source with its warehouse target: by row count, by group and row by row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tablehaul.functions.names import column, quote
from tablehaul.operators.upsert import (
    distinct_keys,
    has_non_null_key,
    key_struct,
    resolve_key_columns,
)

# Fraction of source rows that may be missing from the target, since the source keeps changing during a load.
DEFAULT_THRESHOLD = 0.01


@dataclass(frozen=True)
class CountCheck:
    """A one-sided row count check. A shortfall up to and including the threshold passes, as does any surplus."""

    src_cnt: int
    tgt_cnt: int
    threshold: float = DEFAULT_THRESHOLD

    @property
    def diff(self) -> int:
        return self.src_cnt - self.tgt_cnt

    @property
    def pct_diff(self) -> float:
        return self.diff / max(self.src_cnt, 1)

    @property
    def passed(self) -> bool:
        return self.pct_diff <= self.threshold


def with_count_check(
    counts_df: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``diff``, ``pct_diff`` and ``passed`` to rows with ``src_cnt`` and ``tgt_cnt``; see ``CountCheck``."""
    diff = col("src_cnt") - col("tgt_cnt")
    pct_diff = diff / greatest("src_cnt", lit(1))
    return counts_df.withColumns(
        {"diff": diff, "pct_diff": pct_diff, "passed": pct_diff <= threshold}
    )


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return one row with the row count of each DataFrame, using a single query that reads no columns."""
    counts_df = union_with_label(
        {name: df.groupBy().count() for name, df in dfs.items()}, "_side"
    )
    return counts_df.agg(
        *(F.sum(when(col("_side") == name, col("count"))).alias(name) for name in dfs)
    )


def reconcile_groups(
    source_df: DataFrame,
    target_df: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Check row counts per group, adding the source sum minus the target sum as ``<name>_diff`` for ``sum_cols``."""
    is_source = col("_side") == "source"
    counts_df = (
        _union_source_and_target(source_df, target_df, [*group_cols, *sum_cols])
        .groupBy(*map(column, group_cols))
        .agg(
            count_if(is_source).alias("src_cnt"),
            count_if(~is_source).alias("tgt_cnt"),
            *(
                zeroifnull(
                    F.sum(when(is_source, column(name)).otherwise(-column(name)))
                ).alias(f"{name}_diff")
                for name in sum_cols
            ),
        )
    )
    return with_count_check(counts_df, threshold)


def reconcile_checksums(
    source_df: DataFrame, target_df: DataFrame, group_col: Column
) -> DataFrame:
    """Return the row counts and whether the checksums match (``in_sync``) for each value of ``group_col``.

    ``source_df`` must already be conformed to the warehouse schema. Each side's 64-bit row hashes are
    summed, so contents are verified with two scans that shuffle only a few aggregates per group.
    """
    values = [column(name) for name in source_df.columns]
    # xxhash64 skips nulls, so include null flags to detect a value shifting to an adjacent column.
    row_hash = xxhash64(*values, *map(isnull, values)).cast("decimal(28,0)")
    is_source = col("_side") == "source"
    return (
        _union_source_and_target(source_df, target_df, source_df.columns)
        .groupBy(group_col)
        .agg(
            count_if(is_source).alias("src_cnt"),
            count_if(~is_source).alias("tgt_cnt"),
            (F.sum(when(is_source, row_hash).otherwise(-row_hash)) == 0).alias(
                "in_sync"
            ),
        )
    )


def find_mismatched_keys(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each ``key_struct``, as ``_key``, whose rows or duplicate counts differ between source and target."""
    count_diff = F.sum(when(col("_side") == "source", 1).otherwise(-1)).alias(
        "_surplus"
    )
    versions_df = (
        _union_source_and_target(source_df, target_df, source_df.columns)
        .groupBy(*map(column, source_df.columns))
        .agg(count_diff)
    )
    return (
        versions_df.filter(col("_surplus") != 0)
        .select(key_struct(keys).alias("_key"))
        .distinct()
    )


def diff_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that is ``missing`` in the target, ``deleted`` at the source, ``changed`` or ``repeated``.

    ``source_df`` must already be conformed to the warehouse schema. A column has changed if its value is
    not the same in all of the key's rows on both sides. This uses aggregation instead of a full outer
    join, so the rows of a heavily duplicated key are combined before the shuffle.
    """
    keys = resolve_key_columns(keys, source_df.columns)
    value_cols = [name for name in source_df.columns if name not in keys]
    row_count = count("*")

    def has_mismatch(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | count(value).between(1, row_count - 1)

    per_key_df = (
        _union_source_and_target(source_df, target_df, [*keys, *value_cols])
        .groupBy(*map(column, keys))
        .agg(
            count_if(col("_side") == "source").alias("source_rows"),
            count_if(col("_side") == "target").alias("target_rows"),
            concat_ws(
                ",", *(when(has_mismatch(column(name)), name) for name in value_cols)
            ).alias("changed"),
        )
    )
    status = (
        when(col("target_rows") == 0, "missing")
        .when(col("source_rows") == 0, "deleted")
        .when(col("changed") != "", "changed")
        .when(col("target_rows") > col("source_rows"), "repeated")
    )
    changed_columns = when(status == "changed", col("changed")).otherwise("")
    report_df = per_key_df.select(
        *map(column, keys),
        status.alias("status"),
        "target_rows",
        changed_columns.alias("changed_columns"),
    )
    return report_df.filter(isnotnull("status"))


def find_missing_in_target(
    df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    load_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return the rows of ``df`` with non-null keys that have no matching row in ``target_df``, with a ``reason``.

    ``load_exprs`` maps each compared target column to the expression that a load would write to it.
    The reason is ``never_loaded`` if the key is absent from the target and ``outdated`` if its values differ.
    """
    expected = {
        f"_loaded_{position}": value
        for position, value in enumerate([*map(column, keys), *load_exprs.values()])
    }
    # Deduplicate as a single struct for the same reason as ``distinct_keys``, which would drop null values here.
    versions_df = (
        target_df.filter(has_non_null_key(keys))
        .select(key_struct([*keys, *load_exprs]).alias("_version"))
        .distinct()
    )
    # Compute the expected values in the join condition to avoid shuffling a second copy of them.
    join_conditions = [value.eqNullSafe(col(name)) for name, value in expected.items()]
    unmatched_df = df.filter(has_non_null_key(keys)).join(
        versions_df.select("_version.*").toDF(*expected), join_conditions, "left_anti"
    )
    target_keys_df = distinct_keys(target_df, keys).withColumn(
        "reason", lit("outdated")
    )
    reason = coalesce("reason", lit("never_loaded")).alias("reason")
    return unmatched_df.join(target_keys_df, list(keys), "left").select(
        *map(quote, df.columns), reason
    )


def _union_source_and_target(
    source_df: DataFrame, target_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    columns = [quote(name) for name in names]
    return union_with_label(
        {"source": source_df.select(columns), "target": target_df.select(columns)},
        "_side",
    )
