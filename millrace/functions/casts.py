"""Safe casts for raw strings: unparseable values become null instead of failing the job.

Results do not depend on the session time zone or ANSI mode. Timestamps are ``timestamp_ntz``
values in UTC.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lower,
    minute,
    regexp_replace,
    timestamp_add,
    unix_date,
    unix_micros,
    when,
)

from millrace.functions.binding import bind_once

WHOLE_NUMBER_PATTERN = r"^\s*[-+]?\d+\s*$"
NUMBER_PATTERN = r"^\s*[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?\s*$"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_NAIVE_TIMESTAMP_PATTERN = rf"^\s*{_DATE_PATTERN}(?:{_TIME_PATTERN})?\s*$"
_ZONED_TIMESTAMP_PATTERN = (
    rf"^\s*{_DATE_PATTERN}{_TIME_PATTERN}(?:Z|[-+]\d\d(?::?\d\d)?)\s*$"
)
_MINUTES_BEFORE_ZONE = r"([ T]\d\d:\d\d)(?=[-+Z])"


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, e.g. ``'0170698'`` becomes 170698."""
    return when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse a decimal number as a double. The strings ``NaN`` and ``Infinity`` become null."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def flag(text: Column) -> Column:
    """Parse t, true, y, yes and 1 as true, and f, false, n, no and 0 as false, ignoring case."""
    return text.try_cast("boolean")


def cast_lossless(text: Column, data_type: str) -> Column:
    """Cast ``text`` to string, boolean, bigint or double, returning null if the cast is lossy."""

    def to_bigint(value: Column) -> Column:
        as_decimal = when(value.rlike(NUMBER_PATTERN), value.try_cast("decimal(38,19)"))
        return when(as_decimal % 1 == 0, as_decimal.try_cast("bigint"))

    def to_double(value: Column) -> Column:
        as_int = whole_number(value)
        return when(
            as_int.eqNullSafe(as_int.cast("double").try_cast("bigint")), number(value)
        )

    def to_boolean(value: Column) -> Column:
        return when(lower(value).isin("true", "false"), flag(value))

    if data_type == "string":
        return text
    return bind_once(
        text,
        {"bigint": to_bigint, "double": to_double, "boolean": to_boolean}[data_type],
    )


def utc_time(text: Column) -> Column:
    """Parse an ISO date or timestamp into UTC. Values without an offset are assumed to be UTC."""
    # Spark only parses an offset that follows a seconds field.
    instant = regexp_replace(text, _MINUTES_BEFORE_ZONE, "$1:00").try_cast("timestamp")
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    ).when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN),
        timestamp_add("MICROSECOND", unix_micros(instant), epoch),
    )


def utc_date(text: Column) -> Column:
    """Parse an ISO date or timestamp and return its UTC date."""
    return utc_time(text).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return timestamp_add("HOUR", hour(ts), ts.cast("date").cast("timestamp_ntz"))


def minute_index(ts: Column) -> Column:
    """Return the number of minutes since the Unix epoch, for time bucketing."""
    return unix_date(ts.cast("date")).cast("bigint") * 1440 + hour(ts) * 60 + minute(ts)
