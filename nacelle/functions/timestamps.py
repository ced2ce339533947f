"""Event-time parsing and wall-clock stamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The accepted shape of a reading's timestamp text: ISO 8601 date, 'T' or one
# space, time to the second, an optional 1-6 digit fraction and an optional
# zone 'Z' or +-HH:MM. Anything else (white space, epoch digits, other date
# orders) is not an event time.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def parse_utc(text: Column, shape: str) -> Column:
    """Timestamp of text of the given ``shape``; text without a zone is UTC.

    The shape check keeps Spark's lenient cast from accepting partial dates
    or padded text; the cast rejects impossible dates and applies the zone.
    Appending 'Z' to zone-less text makes the result independent of the
    session time zone.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(shape), zoned.try_cast("timestamp"))


def parse_event_time(text: Column | str) -> Column:
    """UTC event time of ISO 8601 text; NULL for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    return parse_utc(text, ISO_DATETIME_PATTERN)


def wall_clock_ms() -> Column:
    """Processing time truncated to milliseconds, as the sinks store it."""
    return F.date_trunc("millisecond", F.current_timestamp())


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding the instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(us)) * F.lit(us)).cast("long"))
