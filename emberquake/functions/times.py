"""Date and timestamp conversions for the feed formats. The session time zone must be UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are lenient ("2024" parses as a timestamp), so validate the format first.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_HHMM_PATTERN = r"^(\d|([01]?\d|2[0-3])?[0-5]\d)\z"

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_ms_to_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp.

    Returns null for out-of-range values and for 0, the feed's sentinel for an unknown time.
    """
    is_valid = (epoch_ms != 0) & epoch_ms.between(_FIRST_MS, _LAST_MS)
    return F.timestamp_millis(F.when(is_valid, epoch_ms))


def epoch_ms_to_iso(epoch_ms: Column) -> Column:
    """Epoch milliseconds as ``2024-01-30T10:00:00.120000+00:00``; no fraction on whole seconds."""
    timestamp = epoch_ms_to_time(epoch_ms)
    iso_seconds = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssxxx")
    iso_micros = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(
        timestamp == F.date_trunc("second", timestamp), iso_seconds
    ).otherwise(iso_micros)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset and optional seconds; return null if invalid."""
    lacks_seconds = F.substring(text, 17, 1) != ":"
    normalized = F.when(lacks_seconds, F.overlay(text, F.lit(":00"), 17, 0)).otherwise(
        text
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date as a timestamp at midnight; return null if invalid."""
    return F.timestamp_seconds(_midnight_seconds(text))


def _midnight_seconds(text: Column) -> Column:
    return (
        F.unix_date(
            F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))
        ).cast("long")
        * 86_400
    )


def acquisition_time(date_col: str = "acq_date", time_col: str = "acq_time") -> Column:
    """Build a fire detection's acquisition timestamp from its date and HHMM time.

    ``time_col`` holds one to four digits as a string or integer, so 5 is 00:05. Returns null for
    an invalid date or an invalid time such as 2400, 1275 or 12345.
    """
    hhmm = F.col(time_col).try_cast("int")
    minutes = F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))
    seconds = F.when(F.col(time_col).cast("string").rlike(_HHMM_PATTERN), minutes * 60)
    return F.timestamp_seconds(_midnight_seconds(F.col(date_col)) + seconds)


def floor_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.date_trunc("minute", timestamp)


def time_slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def month_number(year: Column | int, month: Column | int = 1) -> Column | int:
    """Encode a year and month as one integer, so that consecutive months differ by one."""
    return year * 12 + month - 1


def month_of(timestamp: Column | str) -> Column:
    """Return the :func:`month_number` of a timestamp."""
    return month_number(F.year(timestamp), F.month(timestamp))


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), month_index)
