"""Flatten a parent-child hierarchy into each row's root and depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tablehaul.functions.names import column
from tablehaul.operators.upsert import matching

# Pointer jumps per pass. Each pass multiplies the covered path length by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def find_roots(
    df: DataFrame, key: str, parent_col: str, checkpoint_dir: str
) -> DataFrame:
    """Return the ``status``, ``root_id`` and ``depth`` of each row's ancestor chain. ``key`` must be unique.

    The status is ``rooted`` if the chain ends at a row with a null parent, ``broken`` if it ends at a row
    whose parent does not exist, and ``cycle``, with a null root and depth, if it never ends.

    Uses pointer jumping: each node's pointer is replaced by that of the node it points to, so the number of
    passes is logarithmic in the maximum depth. Only non-leaf nodes are iterated; leaves need one final jump.
    Each pass is written to ``checkpoint_dir``, which must be on shared storage and which the result reads from.
    """
    pointers_df = df.select(
        column(key).alias("node"),
        column(key).alias("reached"),
        column(parent_col).alias("next"),
        lit(0).cast("bigint").alias("steps"),
        when(isnull(column(parent_col)), "rooted").alias("status"),
    )
    parents_df = matching(
        pointers_df, pointers_df.select(col("next").alias("node")), ["node"]
    )
    is_resolved = isnotnull("status")
    return _jump_pointers(
        pointers_df, _resolve_chains(parents_df, checkpoint_dir)
    ).select(
        col("node").alias(key),
        coalesce("status", lit("cycle")).alias("status"),
        when(is_resolved, col("reached")).alias("root_id"),
        when(is_resolved, col("steps")).cast("int").alias("depth"),
    )


def _resolve_chains(pointers_df: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Jump pointers until all acyclic chains are resolved. Each pass writes only the rows it processed."""
    reader = pointers_df.sparkSession.read.schema(pointers_df.schema)
    pass_paths = []
    is_unresolved = isnull("status")
    while True:
        observation = Observation()
        pass_paths.append(f"{checkpoint_dir}/pass-{len(pass_paths)}")
        observed_df = pointers_df.observe(
            observation,
            count_if(is_unresolved).alias("open"),
            count("status").alias("ended"),
        )
        observed_df.write.parquet(pass_paths[-1])
        pointers_df = reader.parquet(pass_paths[-1]).filter(is_unresolved)
        latest_df = (
            reader.parquet(*pass_paths).filter(~is_unresolved).unionByName(pointers_df)
        )
        # Each pass of jumps resolves at least one node while an acyclic chain remains, so no progress means only cycles.
        if observation.get["open"] == 0 or (
            observation.get["ended"] == 0 and len(pass_paths) > 1
        ):
            return latest_df
        for _ in range(JUMPS_PER_PASS):
            pointers_df = _jump_pointers(pointers_df, latest_df)


def _jump_pointers(pointers_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain of its ``next`` node in ``latest_df``."""
    is_unresolved = isnull("status")
    # Resolved rows join on their own node id to avoid skew on a null join key.
    keyed_df = pointers_df.withColumn(
        "wanted", when(is_unresolved, col("next")).otherwise(col("node"))
    )
    chain = struct("reached", "next", "steps", "status")
    lookup_df = latest_df.select(col("node").alias("wanted"), chain.alias("onward"))
    can_jump = is_unresolved & isnotnull("onward")
    return keyed_df.join(lookup_df, "wanted", "left").select(
        "node",
        when(can_jump, col("onward.reached"))
        .otherwise(col("reached"))
        .alias("reached"),
        when(can_jump, col("onward.next")).alias("next"),
        (col("steps") + when(can_jump, col("onward.steps") + 1).otherwise(0)).alias(
            "steps"
        ),
        when(can_jump, col("onward.status"))
        .otherwise(coalesce("status", lit("broken")))
        .alias("status"),
    )
