"""Helpers for the log's dates and times, which are wall-clock strings with no time zone.

Arithmetic is done on whole seconds and days, never on timestamps, so that results do not depend
on the session's time zone and every day has 86,400 seconds.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    unix_date,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


@cache
def parse_date(name: str = "action_date") -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null for invalid input."""
    return when(col(name).rlike(rf"\A{_DATE_PATTERN}\z"), col(name).try_cast("date"))


@cache
def is_valid_time(name: str = "action_time") -> Column:
    """Return true for a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return (
        col(name).rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")
        & day_of(name).isNotNull()
    )


@cache
def day_of(name: str = "action_time") -> Column:
    """Extract the date from a valid timestamp string."""
    return substring(name, 1, 10).try_cast("date")


@cache
def minute_of(name: str = "action_time") -> Column:
    """Truncate a valid timestamp string to the minute, preserving its format."""
    return concat(substring(name, 1, 17), lit("00"))


@cache
def to_seconds(name: str = "action_time") -> Column:
    """Convert a valid timestamp string to seconds since 1970-01-01."""
    hours, minutes, seconds = (
        substring(name, start, 2).try_cast("int") for start in (12, 15, 18)
    )
    return (
        unix_date(day_of(name)).cast("bigint") * DAY
        + hours * HOUR
        + minutes * MINUTE
        + seconds
    )


def to_timestamp_string(seconds: Column) -> Column:
    """Format epoch seconds as a timestamp string; the inverse of :func:`to_seconds`."""
    day = date_from_unix_date(period_index(seconds, DAY).cast("int"))
    return format_string(
        "%s %02d:%02d:%02d",
        day.cast("string"),
        period_index(pmod(seconds, lit(DAY)), HOUR),
        period_index(pmod(seconds, lit(HOUR)), MINUTE),
        pmod(seconds, lit(MINUTE)),
    )


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Bucket epoch seconds into periods of ``period_seconds`` and return the bucket index."""
    return floor(seconds / period_seconds)


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))
