"""Exact money arithmetic.

Measures are stored as doubles, but every sum and mean is taken on
``decimal(18,4)`` values, so results do not depend on partitioning or on the
order in which partial sums meet. Reports round half away from zero; the
product dimension rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def money(c: Column) -> Column:
    """A stored double as its exact 4-place decimal."""
    return c.cast(MONEY)


def exact_sum(c: Column) -> Column:
    return F.sum(money(c))


def exact_mean(c: Column) -> Column:
    """Mean of the non-NULL values; NULL when there are none."""
    m = money(c)
    return exact_quotient(F.sum(m), F.count(m))


def exact_quotient(total: Column, count: Column) -> Column:
    """An exact sum over a count, to 15 places; NULL when the count is 0.

    These types keep Spark from cutting the quotient to 6 places, so that
    rounding it to cents rounds only once.
    """
    return F.try_divide(total.cast("decimal(27,4)"), count.cast("decimal(15,0)"))


def ratio(part: Column, whole: Column) -> Column:
    """Two exact amounts divided as doubles; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def round_half_up(c: Column, places: int = 2) -> Column:
    return F.round(c, places).cast("double")


def round_half_even(c: Column, places: int = 2) -> Column:
    return F.bround(c, places).cast("double")


def as_double(c: Column) -> Column:
    return c.cast("double")
