"""Timezone-naive timestamp helpers, independent of the session time zone and daylight saving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.casts import as_column

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 24 * 60 * 60

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(column: Column | str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    text = as_column(column).cast("string")
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(column: Column | str, time_format: str = TIME_FORMAT) -> Column:
    """Parse the date from a timestamp string in ``time_format``, returning null if invalid."""
    if time_format == TIME_FORMAT:
        return parse_timestamp(column).cast("date")
    return F.try_to_date(as_column(column), time_format)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(column: Column | str) -> Column:
    """Convert a timezone-naive timestamp to whole seconds since the Unix epoch."""
    return seconds_between(F.expr(_EPOCH), column)


def as_utc_instant(column: Column | str) -> Column:
    """Interpret a naive timestamp as UTC, for features such as watermarks that need an instant."""
    return F.timestamp_seconds(epoch_seconds(column))


def as_timestamp_ntz(column: Column | str) -> Column:
    """Convert an instant to a naive UTC timestamp. Inverse of :func:`as_utc_instant`."""
    return F.expr(_EPOCH) + F.unix_micros(column) * F.expr("INTERVAL 1 MICROSECOND")
