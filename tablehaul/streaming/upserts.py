"""Upsert a stream of change extracts into a warehouse table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from tablehaul.functions.names import column, quote
from tablehaul.operators.conform import validate_column_names
from tablehaul.operators.upsert import (
    has_non_null_key,
    get_latest_versions,
    matching,
    anti_join_on_keys,
    resolve_key_columns,
)
from tablehaul.sinks.warehouse import Table
from tablehaul.storage import written
from tablehaul.streaming.arrivals import StreamOptions, get_batch_label


def upsert_stream(
    changes_df: DataFrame,
    target: Table,
    key_cols: Sequence[str],
    version_col: str,
    options: StreamOptions,
    free_replaced: bool = False,
) -> StreamingQuery:
    """Upsert changes into ``target``, keeping all rows with the highest ``version_col`` seen so far for each key.

    The result does not depend on arrival order or batching: a late, older extract is ignored, and the rows
    of an extract split across micro-batches accumulate. To support this, each key's versions are appended
    to a narrow ``<target>__versions`` table. The target keeps its schema, which need not include
    ``version_col``, and each batch rewrites only the affected partitions.

    A batch's label is committed together with its rows, so replays do not create duplicates. With
    ``free_replaced``, each batch first deletes the files that this query wrote and has since replaced.
    """
    key_cols, versions_table = resolve_key_columns(
        key_cols, changes_df.columns
    ), target.beside("versions")
    key_version_cols = [*map(quote, key_cols), quote(version_col)]
    if not (target.exists() and versions_table.exists()):
        versions_table.create(changes_df.select(key_version_cols).schema)
    if not target.exists():
        target.create(changes_df.schema)
    cols_to_drop = [] if version_col in target.schema().names else [version_col]
    validate_column_names(
        changes_df.drop(*cols_to_drop).columns, target.schema(), target.name
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = get_batch_label(batch_df, batch_id)
        if free_replaced:
            target.free_replaced()
        stored_versions = matching(versions_table.read(), batch_df, key_cols).groupBy(
            *map(column, key_cols)
        )
        stored_versions = stored_versions.agg(
            F.max(column(version_col)).alias("_known")
        )
        joined_df = get_latest_versions(batch_df, key_cols, version_col).join(
            stored_versions, key_cols, "left"
        )
        with written(
            joined_df.filter(isnull("_known") | (column(version_col) >= col("_known"))),
            "batch",
        ) as accepted_df:
            newer_df = accepted_df.filter(
                has_non_null_key(key_cols)
                & ~column(version_col).eqNullSafe(col("_known"))
            )
            if not target.has_label(batch_label):
                target.rewrite(
                    lambda existing_df: matching(existing_df, newer_df, key_cols),
                    lambda existing_df: anti_join_on_keys(
                        existing_df, newer_df, key_cols
                    ),
                    accepted_df.drop("_known", *cols_to_drop),
                    batch_label,
                )
            versions_table.append(newer_df.select(key_version_cols).distinct())

    return options.start(
        target.spark, changes_df.writeStream.foreachBatch(upsert_batch)
    )
