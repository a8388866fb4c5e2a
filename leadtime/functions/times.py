"""Date and TIMESTAMP_NTZ expressions. All are independent of the session time zone and assume 24-hour days."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    get,
    instr,
    lit,
    octet_length,
    weekday,
    when,
)

from leadtime.functions.columns import ColumnOrName, column

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:MM:SS``; null for any other string.

    Nearly every job calls this, so it uses Spark's fast but lenient cast instead of a format pattern. Appending a
    fractional second makes the cast accept only strings that end in a seconds field, and the length check then
    guarantees that every field is fully padded.
    """
    text = column(text)
    matches_format = (
        (octet_length(text) == 19)
        & (instr(text, "-") == 5)
        & (instr(text, " ") == 11)
        & (text >= "0001")
    )
    return when(matches_format, concat(text, lit(".0")).try_cast("timestamp_ntz"))


def is_malformed_timestamp(text: ColumnOrName) -> Column:
    """Check whether a string fails timestamp parsing. Null and empty strings count as missing, not malformed."""
    return (
        column(text).isNotNull() & (column(text) != "") & parse_timestamp(text).isNull()
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    # timestamp_diff converts through the session time zone, so it would be off by an hour across DST transitions.
    return (column(end) - column(start)).cast("long")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    return elapsed_seconds(start, end) / 3600


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed days, rounded down: two hours spanning midnight is 0, and minus one hour is -1."""
    return floor(elapsed_seconds(start, end) / 86400)


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    return elapsed_seconds(expr(EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp, rounding down to a whole second."""
    return expr(EPOCH) + floor(seconds).cast("long") * expr("INTERVAL 1 SECOND")


def to_date(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days between two timestamps, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def weekday_name(timestamp: ColumnOrName) -> Column:
    return get(lit(list(WEEKDAYS)), weekday(to_date(timestamp)))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return date_sub(to_date(timestamp), weekday(to_date(timestamp)))


def week_end(monday: ColumnOrName) -> Column:
    return date_add(monday, 6)


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
