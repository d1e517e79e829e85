"""Time-zone independent helpers over the trip timestamps (UTC wall-clock by construction)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column) -> Column:
    """The 0-23 hour of a timestamp in UTC, whatever the session time zone."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(86400)) / 3600).cast("int")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return ((F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / 60).cast("bigint")


def trip_duration_minutes(departure: str | Column, arrival: str | Column) -> Column:
    """Trip duration in minutes; an arrival earlier than departure is on the next day."""
    raw = minutes_between(departure, arrival)
    return F.when(_col(arrival) < _col(departure), raw + 1440).otherwise(raw)


def month_start(day: str | Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(day), "month")


def iso_weekday(day: str | Column) -> Column:
    """Weekday of a date, 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
