"""Per-value parsing of raw export text into typed columns.

Each value is parsed on its own, so one bad value only turns that field of
that row into NULL. All parsing is built from JVM-side expressions (regular
expressions, casts, ``try_`` functions); nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the exports (compared exactly).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"]
MISSING_TEXT = rf"\A(?:{'|'.join(MISSING_TOKENS)})\z"

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
US_DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
DATE_TEXT = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\z"
TIME_TEXT = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
# Hour 0-23 (one or two digits), minute and optional second 00-59.
VALID_TIME_TEXT = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"


def missing_to_null(c: Column) -> Column:
    """NULL for empty text and the missing-value tokens; other text unchanged."""
    return F.when(~c.rlike(MISSING_TEXT), c)


def parse_decimal(text: Column) -> Column:
    """Plain decimal text to double, else NULL (no exponents, no words).

    Amounts are summed with 14 digits before the point, so longer ones are NULL.
    """
    return F.when(text.rlike(DECIMAL_TEXT) & text.try_cast("decimal(18,4)").isNotNull(), text.try_cast("double"))


def parse_quantity(text: Column) -> Column:
    """Whole numbers, also written with a zero fraction (``3.0``), else NULL."""
    return F.when(text.rlike(WHOLE_TEXT), text.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """``M/d/yyyy`` or ``yyyy-MM-dd`` naming a real calendar day, else NULL.

    The shape is checked first; the cast then rejects days that do not exist
    (``2/30/2024``) or months past 12.
    """
    return F.when(text.rlike(DATE_TEXT), F.regexp_replace(text, US_DATE_TEXT, "$3-$1-$2").try_cast("date"))


def parse_time(text: Column) -> Column:
    """``H:mm`` or ``H:mm:ss`` with a valid clock reading, as ``HH:mm:ss``."""
    padded = F.regexp_replace(text, r"^([0-9]):", "0$1:")
    full = F.when(F.length(padded) == 5, F.concat(padded, F.lit(":00"))).otherwise(padded)
    return F.when(text.rlike(VALID_TIME_TEXT), full)


def combine_datetime(date: Column, time: Column) -> Column:
    """Zone-less timestamp of a date and an ``HH:mm:ss`` time; NULL if either is."""
    # Both parts are already validated, so the constructor cannot fail.
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.substring(time, 1, 2).cast("int"),
        F.substring(time, 4, 2).cast("int"),
        F.substring(time, 7, 2).cast("int"))
