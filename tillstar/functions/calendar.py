"""Calendar parts of a sale, independent of the session time zone.

Dates are ``date`` values and times are ``HH:mm:ss`` text, so no conversion
through a zoned timestamp happens anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(time: Column) -> Column:
    """Hour from an ``HH:mm:ss`` string (NULL stays NULL)."""
    return F.substring(time, 1, 2).cast("int")


def weekday_of(date: Column) -> Column:
    """Day of week with Sunday = 0 up to Saturday = 6."""
    return F.dayofweek(date) - 1


def is_weekend(date: Column) -> Column:
    return F.dayofweek(date).isin(1, 7)


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def in_hours(time: Column, first: int, last: int) -> Column:
    """True when the hour of ``time`` lies in [first, last]; NULL time is false."""
    h = hour_of(time)
    return h.isNotNull() & h.between(first, last)
