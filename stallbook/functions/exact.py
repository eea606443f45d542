"""Exact arithmetic helpers shared by the reports.

Averages in the reports are exact means rounded half away from zero to two
places.  Averaging doubles and then rounding disagrees between engines at
ties, so every mean here is computed from an exact integer sum and a count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_TYPE = "decimal(10,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_mean(total, count, scale: int = 0) -> Column:
    """Mean ``total / count`` rounded half away from zero to two places.

    ``total`` is an exact sum of values measured in units of ``10**-scale``
    (so ``scale=0`` for day counts and ratings, ``scale=4`` for money passed
    as ``sum(price) * 10000``).  NULL when ``count`` is 0 or NULL.
    """
    t = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    unit = 10**scale
    # hundredths = floor(a / b) with a = 200*|t| + n*unit and b = 2*n*unit.
    # a - a % b is an exact multiple of b, so the division below is exact.
    a = (F.abs(t) * 200 + n * unit).cast("decimal(38,0)")
    b = (n * (2 * unit)).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    hundredths = F.when(t < 0, -q).otherwise(q)
    return F.when(n > 0, (hundredths / 100).cast(MEAN_TYPE))


def money_units(c) -> Column:
    """A ``decimal(19,4)`` amount as an exact integer count of 1/10000."""
    return (_col(c) * 10000).cast("decimal(38,0)")


def mean_2dp(values, scale: int = 0) -> Column:
    """Aggregate: exact mean of an integer-valued (or money) column, rounded.

    NULL values are skipped; an all-NULL group gives NULL.
    """
    v = _col(values)
    total = F.sum(money_units(v) if scale else v.cast("long"))
    return rounded_mean(total, F.count(v), scale)


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def key_text(*cols) -> Column:
    """A key as an array of text: integers as digits, dates as yyyy-MM-dd."""
    return F.array(*[_col(c).cast("string") for c in cols])
