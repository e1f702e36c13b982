"""Implement SQL ``MERGE`` with joins: conditionally update, delete and insert target rows from a source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tablehaul.functions.names import column, quote, resolve_names
from tablehaul.operators.column_types import get_field_width


@dataclass(frozen=True)
class MergeAction:
    """Assign ``values`` by column name to rows matching ``condition``, or delete them if ``values`` is None."""

    values: Mapping[str, Column] | None = None
    condition: Column = field(default_factory=lambda: lit(True))


def apply_actions(
    df: DataFrame, alias: str | None, actions: Sequence[MergeAction], schema: StructType
) -> DataFrame:
    """Apply the first matching action to each row, and return the columns of ``schema``.

    Unassigned columns are taken from the table aliased as ``alias``. Without an alias, rows are treated as
    inserts: unassigned columns are null, and rows that match no condition are dropped. Assigning a string
    that exceeds its column width raises an error.
    """
    selected_action = col("_action")
    action_ids = (
        when(action.condition, action_id) for action_id, action in enumerate(actions, 1)
    )
    drop_ids = [
        action_id
        for action_id, action in enumerate(actions, 1)
        if action.values is None
    ] + ([] if alias else [0])
    values = {
        target.name: (
            col(f"{quote(alias)}.{quote(target.name)}")
            if alias
            else lit(None).cast(target.dataType)
        )
        for target in schema
    }
    for action_id, action in enumerate(actions, 1):
        for raw_name, value in (action.values or {}).items():
            (name,) = resolve_names([raw_name], schema.names, "column")
            values[name] = when(
                selected_action == action_id, _enforce_column_width(value, schema[name])
            ).otherwise(values[name])
    retained_df = df.withColumn("_action", coalesce(*action_ids, lit(0))).filter(
        ~selected_action.isin(drop_ids)
    )
    return retained_df.select([value.alias(name) for name, value in values.items()])


def _enforce_column_width(value: Column, target: StructField) -> Column:
    value = value.cast(target.dataType)
    width = get_field_width(target)
    if width is None:
        return value
    # Widths are measured in bytes for staged columns, and in characters for columns declared in SQL.
    length = octet_length(value) if "width" in target.metadata else F.length(value)
    return when(
        length > width,
        raise_error(f"a value exceeds the width {width} of {target.name}"),
    ).otherwise(value)


@dataclass(frozen=True)
class Merge:
    """A merge from ``source``, which is read multiple times and must not change between reads.

    Conditions and values reference each side by its alias. ``matched_by`` lists the source columns used in ``on``.
    """

    target_alias: str
    source_alias: str
    source: DataFrame
    on: Column
    matched_by: Sequence[str]
    matched: Sequence[MergeAction] = ()
    only_in_source: Sequence[MergeAction] = ()
    only_in_target: Sequence[MergeAction] = ()

    def refuse_double_matches(self, target_df: DataFrame) -> None:
        """Raise if a target row matches multiple source rows, which makes the ``matched`` actions ambiguous.

        The source is pre-aggregated by join key, so that duplicate keys on both sides do not cause a join explosion.
        """
        if not self.matched:
            return
        grouped = self.source.groupBy(
            struct(*map(column, self.matched_by)).alias("_key")
        )
        key_counts_df = grouped.agg(count("*").alias("_copies")).select(
            "_key.*", "_copies"
        )
        matches_df = self._join(
            target_df.withColumn("_row", monotonically_increasing_id()),
            "inner",
            key_counts_df,
        )
        if (
            not matches_df.groupBy("_row")
            .agg(F.sum("_copies").alias("matches"))
            .filter("matches > 1")
            .isEmpty()
        ):
            raise ValueError("a target row matches several source rows")

    def affected(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows that the merge updates or deletes."""
        condition = reduce(
            or_, (action.condition for action in self._changes()), lit(False)
        )
        return (
            self._marked(target_df)
            .filter(condition)
            .select(f"{quote(self.target_alias)}.*")
            .drop("_matched")
        )

    def changed(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows after applying the updates and deletes."""
        if not self._changes():
            return target_df
        return apply_actions(
            self._marked(target_df),
            self.target_alias,
            self._changes(),
            target_df.schema,
        )

    def inserted(self, target_df: DataFrame, schema: StructType) -> DataFrame:
        """Return the rows to insert."""
        unmatched_df = self.source.alias(self.source_alias).join(
            target_df.alias(self.target_alias), self.on, "anti"
        )
        return apply_actions(unmatched_df, None, self.only_in_source, schema)

    def _join(self, target_df: DataFrame, how: str, source_df: DataFrame) -> DataFrame:
        return target_df.alias(self.target_alias).join(
            source_df.alias(self.source_alias), self.on, how
        )

    def _marked(self, target_df: DataFrame) -> DataFrame:
        """Return each target row once with a ``_matched`` flag, plus the source columns if an action needs them."""
        if self.matched:
            return self._join(
                target_df, "left", self.source.withColumn("_matched", lit(True))
            )
        matched_df = self._join(target_df, "semi", self.source).withColumn(
            "_matched", lit(True)
        )
        return matched_df.unionByName(
            self._join(target_df, "anti", self.source), True
        ).alias(self.target_alias)

    def _changes(self) -> list[MergeAction]:
        clauses = (
            (isnotnull("_matched"), self.matched),
            (isnull("_matched"), self.only_in_target),
        )
        return [
            MergeAction(action.values, predicate & action.condition)
            for predicate, actions in clauses
            for action in actions
        ]
