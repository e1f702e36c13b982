"""Filter rows against a watermark for incremental loads."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tablehaul.functions.names import column, resolve_names
from tablehaul.functions.times import DatetimeLike, to_datetime, timestamp_ntz_literal


def to_watermark(from_date: DatetimeLike) -> datetime:
    """Truncate ``from_date`` to the minute. Sources store wall-clock times, so a zone is dropped, not converted."""
    return to_datetime(from_date).replace(second=0, microsecond=0, tzinfo=None)


def filter_changed_since(
    df: DataFrame, date_fields: Sequence[str], from_date: DatetimeLike | None
) -> DataFrame:
    """Return the rows in which any date field is strictly after ``from_date`` truncated to the minute.

    All rows are returned if there are no date fields or no date. Each field is compared with a literal, so
    the predicate can be pushed down to the file scan or the source database.
    """
    if not date_fields or not from_date:
        return df
    return df.filter(_build_change_predicate(df, date_fields, from_date))


def filter_unchanged_since(
    df: DataFrame, date_fields: Sequence[str], from_date: DatetimeLike
) -> DataFrame:
    """Return the rows that ``filter_changed_since`` excludes, including those whose date fields are all null."""
    return df.filter(
        ~coalesce(_build_change_predicate(df, date_fields, from_date), lit(False))
    )


def _build_change_predicate(
    df: DataFrame, date_fields: Sequence[str], from_date: DatetimeLike
) -> Column:
    watermark = to_watermark(from_date)
    dtypes = dict(df.dtypes)

    def is_after_watermark(name: str) -> Column:
        is_tz_aware = dtypes[name] == "timestamp"
        return column(name) > (
            lit(f"{watermark}Z").cast("timestamp")
            if is_tz_aware
            else timestamp_ntz_literal(watermark)
        )

    return reduce(
        or_,
        map(is_after_watermark, resolve_names(date_fields, df.columns, "date fields")),
    )
