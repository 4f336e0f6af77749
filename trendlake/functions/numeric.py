"""Exact half-up rounding of ratios of non-negative integers.

Rounding the double ``p / q`` can land on the wrong side of a half (``1.005`` is stored just
below it), so ratios of counts and sums are rounded in integer arithmetic instead:
``round(p / q, k) = floor((2 * 10^k * p + q) / (2 * q)) / 10^k``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for a non-negative ``a`` and a positive ``b`` (whole numbers)."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - a % b).cast("decimal(38,0)") / b).cast("decimal(38,0)")


def round_ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` half-up, as a double; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` must be non-negative integer columns.
    """
    factor = 10**places
    d = den.cast("decimal(20,0)")
    # 64 bits are too few for the scaled total of a large group.
    n = num.cast("decimal(20,0)") * F.lit(2 * scale * factor)
    return F.when(d > 0, int_div(n + d, d * F.lit(2)).cast("double") / F.lit(float(factor)))


def round_whole_half_up(num: Column, den: Column) -> Column:
    """The mean ``num / den`` rounded half-up to a whole number, as a double."""
    return round_ratio_half_up(num, den, 0)


def truncated_mean(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero, as a bigint; NULL when ``count`` is 0."""
    t = total.cast("bigint")
    c = count.cast("bigint")
    q = int_div(F.abs(t), c).cast("bigint")
    return F.when(c > 0, F.when(t < 0, -q).otherwise(q))


def engagement(stars: Column, forks: Column) -> Column:
    """``stars + 2 * forks`` as a bigint; a sum beyond 64 bits becomes the nearest bigint."""
    total = stars.cast("decimal(20,0)") + forks.cast("decimal(20,0)") * 2
    nearest = F.when(total.isNotNull(), F.greatest(F.lit(-(2**63)), F.least(F.lit(2**63 - 1), total)))
    return nearest.cast("bigint")
