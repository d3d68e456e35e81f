"""Exact rounding of averages.

``round(avg(x))`` in Spark first rounds the average to the average's own scale, so a
mean just below a half can be rounded twice and land on the wrong side. These helpers
work from the exact sum and count instead: the quotient is split into its integer part
and remainder with ``pmod`` (exact for decimals), and rounded once, halves away from
zero, as a ``numeric`` average followed by ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_away(total: Column, count: Column, scale: int = 0) -> Column:
    """``total / count`` rounded to ``scale`` decimals, halves away from zero, as decimal.

    ``total`` is an exact sum (integral or decimal) and ``count`` a positive row count.
    NULL when ``count`` is 0 or NULL.
    """
    factor = F.lit(10**scale).cast("decimal(20,0)")
    n = count.cast("decimal(20,0)")
    magnitude = F.abs(total) * factor if scale else F.abs(total)
    rem = F.pmod(magnitude, n)
    whole = ((magnitude - rem) / n).cast("decimal(38,0)")
    rounded = whole + F.when(rem * 2 >= n, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(total < 0, -rounded).otherwise(rounded)
    result = signed / factor if scale else signed
    return F.when(count > 0, result.cast(f"decimal(38,{scale})"))


def percent_half_away(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part * 100 / whole`` for integers, rounded exactly to ``scale`` decimals."""
    return mean_half_away(part.cast("decimal(38,0)") * 100, whole, scale)


def price_per_meter_exact(price: Column, area: Column) -> Column:
    """Exact decimal quotient price/area (area > 0), for averages."""
    return F.when(area > 0, price.cast("decimal(20,0)") / area)


def price_per_meter_double(price: Column, area: Column) -> Column:
    """price/area in double precision, for medians and model labels."""
    return F.when(area > 0, price.cast("double") / area.cast("double"))
