"""Time arithmetic.

A *step* is a point on a fixed-interval time grid, indexed from the Unix epoch. Steps are processed
as integers and only converted back to timestamps for output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from loantide.functions.numbers import clamp_non_negative, floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to the current time. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def year_month(timestamp: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202606."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def null_if_epoch(timestamp: Column) -> Column:
    """Null out timestamps at or before the Unix epoch, which is the placeholder for a missing value."""
    return F.when(F.unix_micros(timestamp) > 0, timestamp)


def staleness_seconds(latest_timestamp: Column, now: Column) -> Column:
    """Return the age of the latest data in seconds: null if there is no data yet, zero if clock skew makes it negative."""
    return clamp_non_negative(seconds_between(null_if_epoch(latest_timestamp), now))


def step_floor(timestamp: Column | str, step_seconds: int = MINUTE) -> Column:
    """Return the last step at or before ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), step_seconds * MICROS_PER_SECOND)


def step_ceil(timestamp: Column | str, step_seconds: int = MINUTE) -> Column:
    """Return the first step at or after ``timestamp``."""
    return -floor_div(-F.unix_micros(timestamp), step_seconds * MICROS_PER_SECOND)


def step_to_timestamp(step: Column, step_seconds: int = MINUTE) -> Column:
    """Convert a step index to a timestamp."""
    return F.timestamp_seconds(step * step_seconds)


def trailing_window_steps(
    timestamp: Column | str, window_seconds: Column | int, step_seconds: int = MINUTE
) -> Column:
    """Return the steps whose trailing window (step - window, step] contains ``timestamp``, or null if there are none."""
    first_step = step_ceil(timestamp, step_seconds)
    max_offset_micros = F.lit(window_seconds).cast("long") * MICROS_PER_SECOND - 1
    last_step = floor_div(
        F.unix_micros(timestamp) + max_offset_micros, step_seconds * MICROS_PER_SECOND
    )
    return F.when(first_step <= last_step, F.sequence(first_step, last_step))


# ISO-8601 calendar dates with an optional time of day, in extended and basic format. A time zone
# is only allowed after a time of day.
_ISO_ZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?"
_ISO_EXTENDED_PATTERN = rf"\A(?!0000)(\d{{4}}-\d\d-\d\d(?:\z|[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)){_ISO_ZONE_PATTERN}\z"
_ISO_BASIC_PATTERN = (
    rf"\A(?!0000)(\d{{8}}(?:\z|T\d{{4}}(?:\d\d(?:\.\d{{1,6}})?)?)){_ISO_ZONE_PATTERN}\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as wall-clock time, ignoring its time zone. Return null if it is invalid."""
    text = F.replace(text, F.lit(","), F.lit("."))
    return F.coalesce(
        F.regexp_extract(text, _ISO_EXTENDED_PATTERN, 1).try_cast("timestamp"),
        F.try_to_timestamp(
            F.regexp_extract(text, _ISO_BASIC_PATTERN, 1),
            F.lit("yyyyMMdd['T'HHmm[ss[.SSSSSS]]]"),
        ),
    )
