"""UTC timestamp, date and month helpers. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Reject year 0000, which is not a valid calendar year although Spark's casts accept it.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def parse_timestamp(text: Column) -> Column:
    """A time written like ``2025-01-06T09:00:00Z``; null for other forms and impossible times."""
    return F.when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a date like ``2025-01-06``; null for other formats or invalid values."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as the ISO 8601 UTC string that ``parse_timestamp`` accepts."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds; negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, e.g. ``2025-01``."""
    return F.substring(date.cast("string"), 1, len("yyyy-MM"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp, e.g. ``2025-01``."""
    return format_month(utc_date(timestamp))
