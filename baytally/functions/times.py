"""Timestamp parsers and UTC date and time helpers.

Spark's date functions use the session time zone. These helpers use epoch arithmetic instead, so a payment gets
the same business date whether the cluster is set to local time or UTC.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def iso_time(text: Column) -> Column:
    """Parse a timestamp in the exact form ``2025-03-01T14:22:05Z``. Other formats and invalid dates become null."""
    regex = "^" + _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
    # Casting parses this format about three times as fast as a datetime pattern.
    return F.when(text.rlike(regex), text.try_cast("timestamp"))


def make_timestamp_parser(pattern: str, regex: str) -> Callable[[Column], Column]:
    """Build a parser that checks zoneless text against ``regex`` and reads it as UTC with a Spark ``pattern``."""

    def parse(text: Column) -> Column:
        parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
        return F.when(text.rlike(rf"^{regex}\z"), parsed)

    return parse


day_first_time = make_timestamp_parser(
    "dd/MM/yyyy HH:mm", "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN + " [0-9]{2}:[0-9]{2}"
)


def processing_timestamp(now: datetime | None = None) -> Column:
    """Return the timestamp for written rows: ``now`` if given (for backfills and tests), else the current time."""
    return F.current_timestamp() if now is None else F.lit(now)


def midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def day_of_week(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return (seconds_between(start, end) / MINUTE).try_cast("int")


def add_minutes(timestamp: Column, minutes: Column) -> Column:
    """Add a number of minutes to a timestamp."""
    return F.timestamp_seconds(
        F.unix_seconds(timestamp) + minutes.cast("long") * MINUTE
    )
