"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert these values through the session time
zone and give wrong results around daylight-saving transitions, so this module uses intervals instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return seconds(count * DAY)


def start_of_day(day: date | Column) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds from ``start_col`` to ``end_col``, including the fractional part."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)").cast("double")


def interval_since_calendar_start(timestamp: Column) -> Column:
    """Convert a timestamp to an interval since 0000-01-01, so that it can be negated and divided."""
    return timestamp - F.expr("TIMESTAMP_NTZ '0000-01-01'")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from 0000-01-01."""
    return F.floor(
        interval_since_calendar_start(timestamp).cast("bigint") / bucket_seconds
    )


def parse_time(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_CLOCK_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
