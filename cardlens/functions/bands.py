"""Band definitions used to bucket ages, scores, holdings, sizes and idle days.

A band is an ordered list of ``(label, lower, upper)`` rules with inclusive
bounds, checked in order, plus a catch-all label for everything else
(nulls included).  ``band(value_sql, BAND)`` turns one into a ``CASE WHEN``
expression, so bucketing stays a JVM expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.sql_text import ident, literal


@dataclass(frozen=True)
class Band:
    """Ordered inclusive ranges with a catch-all label."""

    rules: tuple[tuple[str, float | None, float | None], ...]  # first match wins
    otherwise: str

    @property
    def labels(self) -> list[str]:
        return [r[0] for r in self.rules] + [self.otherwise]


def band(value_sql: str, spec: Band) -> Column:
    """Label of the first rule whose inclusive range holds the value.

    ``value_sql`` is a column name or any Spark SQL expression; the result
    is one ``CASE WHEN`` expression.
    """
    value = ident(value_sql) if value_sql.isidentifier() else f"({value_sql})"
    whens = []
    for label, lo, hi in spec.rules:
        conds = ([f"{value} >= {lo}"] if lo is not None else []) + ([f"{value} <= {hi}"] if hi is not None else [])
        whens.append(f"WHEN {' AND '.join(conds)} THEN {literal(label)}")
    return F.expr(f"CASE {' '.join(whens)} ELSE {literal(spec.otherwise)} END")


# Age bands in years: four-, three- and six-way splits.
AGE4 = Band((("18-25", 18, 25), ("26-39", 26, 39), ("40-59", 40, 59)), "60+")
AGE3 = Band((("18-29", 18, 29), ("30-49", 30, 49)), "50+")
AGE6 = Band(
    (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64)),
    "65+",
)

# Credit score tiers: five-way and three-way.
CREDIT5 = Band(
    (
        ("Poor (<580)", None, 579),
        ("Fair (580-669)", 580, 669),
        ("Good (670-739)", 670, 739),
        ("Very Good (740-799)", 740, 799),
    ),
    "Excellent (800+)",
)
CREDIT3 = Band((("Excellent", 750, None), ("Good", 650, 749)), "Fair/Poor")

# Number of cards a customer actually holds.
HOLDINGS = Band((("Low Holdings", 1, 1), ("Medium Holdings", 2, 4)), "High Holdings")

# Transaction size by amount in dollars.
SIZE = Band((("High Value", 500, None), ("Medium Value", 100, None)), "Low Value")

# RFM segment by the sum of the three quintile scores.
RFM = Band((("Champions", 13, None), ("Loyal", 10, 12), ("At Risk", 7, 9)), "Dormant")

# Customer activity by days since the last transaction.
IDLE4 = Band((("Churned", 366, None), ("At Risk", 181, 365), ("Cooling", 91, 180)), "Active")
IDLE3 = Band((("Churned", 366, None), ("At Risk", 91, 365)), "Active")
