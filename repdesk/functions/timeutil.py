"""Time helpers: local business calendars and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_wall_clock(ts: str | Column, tz: str | Column) -> Column:
    """The wall-clock time of a UTC instant in an IANA zone (session zone UTC)."""
    return F.from_utc_timestamp(_c(ts), _c(tz))


def local_date(ts: str | Column, tz: str | Column) -> Column:
    return F.to_date(local_wall_clock(ts, tz))


def month_start(day: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(day)), "month")


def utc_month(ts: str | Column) -> Column:
    return month_start(_c(ts))


def iso_weekday(day: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(day) + 1


def ts_literal(value: str) -> Column:
    """A UTC instant literal such as '2026-07-01 00:00:00'."""
    return F.lit(value).cast("timestamp")


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (dates)."""
    return F.floor(F.months_between(later, earlier)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds between two instants, as a double with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
