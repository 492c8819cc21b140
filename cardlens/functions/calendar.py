"""Calendar helpers: month keys and Sunday-based week numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_text(c: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")


def month_index(month: Column | str) -> Column:
    """Calendar month number ``year * 12 + month - 1`` of a ``yyyy-MM`` text.

    Consecutive calendar months differ by exactly 1, so a range frame over
    it looks back by calendar months rather than by rows.
    """
    month = F.col(month) if isinstance(month, str) else month
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def week_number_sunday(c: Column | str) -> Column:
    """Week of the year, 0-53, with weeks starting on Sunday.

    Days before the year's first Sunday are week 0.  ``dayofweek`` is 1 for
    Sunday, so the expression is ``floor((dayofyear + 7 - dayofweek) / 7)``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")
