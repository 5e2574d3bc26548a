"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    regexp_replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\dZ\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are rejected because they depend on the host's time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt.isoformat()} needs a time zone.")
    return dt.astimezone(UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return lit(to_utc(dt))


def epoch_seconds_lit(dt: datetime) -> Column:
    """Return ``dt`` as whole seconds since the Unix epoch."""
    return unix_seconds(timestamp_lit(dt))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed ``duration`` to ``timestamp``, unaffected by daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def format_local_minute(timestamp: Column | str, utc_offset: timedelta) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm`` in local time at the given UTC offset."""
    seconds = unix_seconds(add_duration(timestamp, utc_offset))
    local_time = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return substring_index(local_time.cast("string"), ":", 2)


def parse_utc_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp in the exact format ``2024-01-31T23:59:59Z`` to epoch seconds, or null if invalid."""
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), unix_seconds(text.try_cast("timestamp"))
    )


def parse_offset_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or a UTC offset. Returns null for anything else."""
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
