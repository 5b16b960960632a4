"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc

MICROS_PER_DAY = 86_400_000_000


def epoch_day(timestamp: str) -> Column:
    """Return the number of days from 1970-01-01 UTC to the timestamp, rounded down."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY})"
    )


def utc_day(timestamp: str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(epoch_day(timestamp))


def utc_week(timestamp: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
