"""Date and time expressions whose results do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

US_DATE = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        _epoch_period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def format_us_date(date: Column | str) -> Column:
    """Format a date as MM/DD/YYYY, the format the sites use."""
    return F.date_format(date, "MM/dd/yyyy")


def parse_date(text: Column) -> Column:
    """Parse a date in strict MM/DD/YYYY or YYYY-MM-DD format, returning null if invalid."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.regexp_substr(iso, F.lit(rf"\A(?!0000){ISO_DATE}\z")).try_cast("date")


def format_epoch(timestamp: Column | str) -> Column:
    """Format a timestamp as epoch seconds, trimming trailing zeros after the first decimal."""
    seconds = (F.unix_micros(timestamp).cast("decimal(20,0)") / MICROS_PER_SECOND).cast(
        "decimal(20,6)"
    )
    return F.regexp_replace(seconds.cast("string"), r"0{1,5}\z", "")


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds into a timestamp with exact microsecond precision."""
    return F.timestamp_micros(
        (text.try_cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")
    )


def is_weekend(date: Column | str) -> Column:
    return F.weekday(date) >= 5
