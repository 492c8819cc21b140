"""Exact rounding helpers for means and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(total: Column | str, count: Column | str, scale: int, out_type: str) -> Column:
    """``total / count`` rounded half-up to ``scale`` places, null when count is 0.

    Spark's ``avg`` on decimals already rounds to 6 places, and rounding that
    again to 2 places can round a ``...4999996`` up.  Dividing the exact sum
    by the count keeps 18 fractional digits, enough for any count below
    10^13 to round correctly.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), scale).cast(out_type)


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` rounded half-up to 1 place as a double.

    Null when the previous value is missing, null or zero.
    """
    change = F.when(previous.isNotNull() & (previous != 0),
                    (current - previous) * 100 / previous)
    return F.round(change, 1).cast("double")
