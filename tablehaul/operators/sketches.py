"""Compute approximate statistics in a single pass. Only fixed-size sketches are shuffled, never keys or rows."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    zeroifnull,
)

from tablehaul.functions.names import column

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Rank error is below 0.07% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
# Frequency error is at most 0.025% of the total row count.
MAX_TRACKED_ITEMS = 10_000
# Number of tasks that merge the partial sketches from the scan tasks.
MERGE_GROUPS = 256


def estimate_distinct(
    df: DataFrame, group_col: str, distinct_cols: Mapping[str, str], overall: str
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per value of the string column ``group_col``,
    plus a grand total row labelled ``overall``. ``distinct_cols`` maps output names to the columns to count.
    """
    sketches = {
        name: hll_sketch_agg(column(source), HLL_PRECISION_BITS)
        for name, source in distinct_cols.items()
    }
    per_group_df = _aggregate_sketches(df, [group_col], sketches, hll_union_agg)
    return (
        per_group_df.withColumn(
            group_col, explode(array(column(group_col), lit(overall)))
        )
        .unionByName(
            _create_empty_group(df, group_col, overall), allowMissingColumns=True
        )
        .groupBy(column(group_col))
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in distinct_cols
            ),
        )
    )


def estimate_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, fractions: Sequence[float]
) -> DataFrame:
    """Return the approximate percentile ``value`` of an integer column per group and ``position`` in ``fractions``.

    ``row_count`` is the group's number of non-null values. The KLL sketch preserves 64-bit integers exactly,
    whereas ``percentile_approx`` would lose precision on large ids by converting them to doubles.
    """
    non_null_df = df.filter(isnotnull(column(value_col)))
    sketch = {"sketch": kll_sketch_agg_bigint(column(value_col), QUANTILE_SKETCH_SIZE)}
    merged_df = _aggregate_sketches(
        non_null_df,
        group_cols,
        sketch,
        lambda partials: kll_merge_agg_bigint(partials, QUANTILE_SKETCH_SIZE),
    )
    ranks = array(*(lit(float(fraction)) for fraction in fractions))
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    return merged_df.select(
        *map(column, group_cols),
        posexplode(quantiles).alias("position", "value"),
        "row_count",
    )


def estimate_range_boundaries(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Return the inclusive upper bounds that split ``df`` by ``key`` into ``ranges`` partitions of similar size."""
    boundaries_df = estimate_percentiles(
        df, [], key, [i / ranges for i in range(1, ranges)]
    )
    return boundaries_df.select(
        (col("position") + 1).alias("cut_no"),
        col("value").alias("upper_id"),
        col("row_count").alias("row_total"),
    )


def find_hot_keys(df: DataFrame, names: Sequence[str], share: float) -> DataFrame:
    """Return the values that occur in at least ``share`` of the rows. The given columns must have the same type.

    The threshold is lowered to 75% of ``share``, so that estimation error cannot cause false negatives.
    """
    max_tracked = lit(max(MAX_TRACKED_ITEMS, ceil(20 / share)))
    sketches = {
        name: call_function("approx_top_k_accumulate", column(name), max_tracked)
        for name in names
    }
    merged_df = _aggregate_sketches(
        df,
        [],
        sketches,
        lambda partials: call_function("approx_top_k_combine", partials, max_tracked),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(ceil(2 / share)))
    return (
        merged_df.unpivot(
            ["row_count"], [column(name) for name in names], "column_name", "sketch"
        )
        .select("column_name", inline(top_k), "row_count")
        .filter(isnotnull("item") & (col("count") >= 0.75 * share * col("row_count")))
        .toDF("column_name", "key_value", "row_estimate", "row_total")
    )


def _aggregate_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    sketches: Mapping[str, Column],
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate sketches in two stages, so that no single task has to merge a sketch from every scan task."""
    keys = [column(name) for name in group_cols]
    partial_df = (
        df.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(*keys, "_merge_group")
        .agg(
            count("*").alias("row_count"),
            *(sketch.alias(name) for name, sketch in sketches.items()),
        )
    )
    # Grouping by a constant makes empty input return no rows instead of an unreadable empty sketch.
    return partial_df.groupBy(keys or [lit("all")]).agg(
        F.sum("row_count").alias("row_count"),
        *(merge_fn(column(name)).alias(name) for name in sketches),
    )


def _create_empty_group(df: DataFrame, group_col: str, value: str) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(lit(value).alias(group_col))
