"""Expressions for local meter times and UTC timestamps, all independent of the session time zone."""

SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_timestamp_ntz(text: str) -> str:
    """Parse the first 19 characters as a ``TIMESTAMP_NTZ``, or return null if they are invalid.

    Meters may append fractional seconds and zone suffixes, but always record local time, so the rest is ignored.
    """
    return f"CASE WHEN {text} RLIKE '{_TIMESTAMP_PATTERN}' THEN try_cast(substr({text}, 1, 19) AS TIMESTAMP_NTZ) END"


def parse_epoch_seconds(text: str) -> str:
    """Parse a timestamp string to integer epoch seconds without time zone conversion."""
    # timestampdiff would interpret both timestamps in the session time zone and lose the hour skipped by DST.
    return f"bigint({parse_timestamp_ntz(text)} - {_EPOCH})"


def epoch_seconds_to_date(seconds: str) -> str:
    """Convert epoch seconds to a date."""
    return f"date_from_unix_date(int(floor(({seconds}) / {SECONDS_PER_DAY})))"


def format_epoch_seconds(seconds: str) -> str:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return f"string({_EPOCH} + ({seconds}) * INTERVAL '1' SECOND)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return epoch_seconds_to_date(f"unix_seconds({timestamp})")


def utc_midnight(date: str) -> str:
    """Return the timestamp at the start of a UTC date."""
    return f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L)"


def day_of_week(date: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({date}) - 1)"


def format_year_month(date: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"substr(string({date}), 1, 7)"
