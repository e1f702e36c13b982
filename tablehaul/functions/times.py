"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid those functions.
"""

from datetime import date, datetime

from dateutil import parser
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    hour,
    lit,
    rlike,
    timestamp_add,
    unix_micros,
    when,
)

DatetimeLike = datetime | date | str

EPOCH = datetime(1970, 1, 1)


def to_datetime(value: DatetimeLike) -> datetime:
    """Convert a date or time argument to a ``datetime``, preserving any UTC offset."""
    return value if isinstance(value, datetime) else parser.parse(str(value))


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``value``."""
    if value is None:
        return expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a zoned ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )


def time_of_day(text: Column) -> Column:
    """Parse ``HH:mm:ss`` as a timestamp on 1970-01-01, returning null for any other input."""
    timestamp = concat(lit("1970-01-01 "), text).try_cast("timestamp_ntz")
    return when(rlike(text, lit(r"\A\d\d:\d\d:\d\d\z")), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return floor(seconds_between(timestamp_ntz_literal(EPOCH), timestamp)).cast(
        "bigint"
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
