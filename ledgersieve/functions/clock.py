"""UTC date and time helpers that use epoch arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

import numpy as np

from ledgersieve.functions.sql import literal

# For Spark's CSV and JSON writers, which by default drop the microseconds.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return duration_micros(aware_dt - datetime(1970, 1, 1, tzinfo=UTC))


def format_utc_date(micros: int) -> str:
    """Format epoch microseconds as a UTC date. Supports any year."""
    return str(np.datetime64(micros, "us").astype("datetime64[D]"))


def day_order(day: str) -> tuple[int, ...]:
    """Return a sort key for a date string, valid for years of any sign and length."""
    return tuple(map(int, day.rsplit("-", 2)))


def timestamp_literal(micros: int | None) -> str:
    """Build a SQL timestamp constant from epoch microseconds."""
    return f"timestamp_micros(bigint({literal(micros)}))"


def utc_date(timestamp: str) -> str:
    """Extract the UTC calendar date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour of the day, 0 to 23."""
    return f"int(pmod(unix_seconds({timestamp}), 86400) DIV 3600)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def format_utc_time(timestamp: str) -> str:
    """Format the UTC time of day as ``HH:MM``."""
    minute = f"pmod(unix_seconds({timestamp}), 3600) DIV 60"
    return f"format_string('%02d:%02d', {utc_hour(timestamp)}, {minute})"


def format_iso_timestamp(timestamp: str) -> str:
    """The instant to the second, as in ``2025-03-07T14:30:05Z``."""
    second = f"pmod(unix_seconds({timestamp}), 60)"
    date = f"string({utc_date(timestamp)})"
    return (
        f"format_string('%sT%s:%02dZ', {date}, {format_utc_time(timestamp)}, {second})"
    )
