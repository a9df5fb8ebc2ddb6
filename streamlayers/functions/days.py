"""Helpers for ``yyyyMMdd`` date strings, independent of the system and session time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    from_utc_timestamp,
    lit,
    replace,
    timestamp_millis,
    to_date,
    unix_date,
    unix_micros,
    unix_millis,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MINUTE_US = 1000 * MINUTE_MS
HOUR_US = 1000 * HOUR_MS
DAY_US = 1000 * DAY_MS


def to_local_date(epoch_ms: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in the given IANA time zone."""
    if zone != "UTC":
        epoch_ms = unix_millis(from_utc_timestamp(timestamp_millis(epoch_ms), zone))
    return date_from_unix_date(floor(epoch_ms / DAY_MS).cast("int"))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of ``date``."""
    return timestamp_millis(unix_date(date).cast("bigint") * DAY_MS)


def format_day(date: Column) -> Column:
    return replace(date.cast("string"), lit("-"))


def parse_day(day: Column | str) -> Column:
    return to_date(day, "yyyyMMdd")


def to_local_day(epoch_ms: Column, zone: str = "UTC") -> Column:
    return format_day(to_local_date(epoch_ms, zone))


def days_between(start_day: Column | str, end_day: Column | str) -> Column:
    return datediff(parse_day(end_day), parse_day(start_day))


def arrival_ms() -> Column:
    """Return the time the broker received a message, in epoch milliseconds."""
    return unix_millis("arrived_at")


def arrival_us() -> Column:
    return unix_micros("arrived_at").alias("arrival_us")


def arrival_day() -> Column:
    """Return the UTC day on which the broker received a message."""
    return to_local_day(arrival_ms())
