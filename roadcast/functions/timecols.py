"""Time expressions that work on the UTC epoch, independent of the session time zone.

Buckets, days and hours are all UTC. Flooring on epoch microseconds keeps every
expression inside whole-stage code generation and gives the same answer whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``seconds`` (UTC)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def minute_index(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 UTC, rounded down."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(60 * MICROS_PER_SECOND)).cast("long")


def minute_ts(index: Column) -> Column:
    """Inverse of :func:`minute_index`."""
    return F.timestamp_seconds(index * F.lit(60))


def add_minutes(ts: Column | str, minutes: int | Column) -> Column:
    """Shift a timestamp by whole minutes with exact epoch arithmetic."""
    col = F.col(ts) if isinstance(ts, str) else ts
    shift = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(F.unix_micros(col) + shift.cast("long") * F.lit(60 * MICROS_PER_SECOND))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(col), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_minute_of_day(ts: Column | str) -> Column:
    """UTC minute of day, 0 to 1439."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(col), F.lit(SECONDS_PER_DAY)) / F.lit(60)).cast("int")


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and ``yyyy-MM-dd HH:mm[:ss]`` text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def to_minute_index(value: dt.datetime | str) -> int:
    """Minute index of a Python time, read as UTC when naive."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp()) // 60


def parse_utc_text(text: Column, pattern: str) -> Column:
    """Parse text with a strict datetime pattern as a UTC time; null when it does not parse.

    The fixed ``+0000`` offset makes the result independent of the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
