"""Skew-safe joins, aggregates and running sums.

Each function salts the key with a hash of another column, so a task processes either one salt bucket of a key or one
row per bucket. They use only DataFrame functions and scan ``df`` twice, so pass a materialised DataFrame. Keys must
not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

_SALT_COLUMN = "key_slice"

# Running sums depend on the number of salt buckets, so it is fixed to give the same results on every cluster.
_ORDERED_SALT_BUCKETS = 512


def _with_salt(
    df: DataFrame, salt_by: str, num_buckets: int | None = None
) -> DataFrame:
    num_buckets = num_buckets or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(_SALT_COLUMN, pmod(xxhash64(salt_by), lit(num_buckets)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which should have few rows per key."""
    salted_df = _with_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(key, _SALT_COLUMN).distinct().join(lookup_df, key)
    )
    return salted_df.join(salted_lookup_df, [key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def with_key_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-key aggregate columns to ``df``. Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with an input."""
    salted_df = _with_salt(df, salt_by)
    partial_df = salted_df.groupBy(key, _SALT_COLUMN).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    merged_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    weights: Mapping[str, Column],
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add each weight's sum over the preceding rows with the same key. A weight of 1 gives zero-based row numbers.

    Rows are ordered by ``first_by`` and then in a deterministic pseudo-random order of ``id_cols``, which must
    uniquely identify them.
    """
    salted_df = _with_salt(df, id_cols[0], _ORDERED_SALT_BUCKETS)
    bucket_cols = [*keys, *first_by, _SALT_COLUMN]

    def sum_preceding(
        weight: Column | str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols or [lit(0)])
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(weight).over(window), lit(0))

    bucket_totals_df = salted_df.groupBy(*bucket_cols).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offset_cols = {name: f"{name}_before_slice" for name in weights}
    offsets_df = bucket_totals_df.select(
        *bucket_cols,
        *(
            sum_preceding(name, keys, [*first_by, _SALT_COLUMN]).alias(
                offset_cols[name]
            )
            for name in weights
        ),
    )
    # Apply the window first so the join reuses its sort order; joining first would make each task sort twice.
    local_sums_df = salted_df.withColumns(
        {
            name: sum_preceding(weight, bucket_cols, id_cols)
            for name, weight in weights.items()
        }
    )
    running_sums = {name: col(offset_cols[name]) + col(name) for name in weights}
    return (
        local_sums_df.join(offsets_df, bucket_cols)
        .withColumns(running_sums)
        .drop(_SALT_COLUMN, *offset_cols.values())
    )
