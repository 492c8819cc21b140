"""Text helpers: currency display and canonical spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.sql_text import ident, literal


def currency_text(c: Column | str) -> Column:
    """``$`` plus the value rounded half-up to cents with thousands separators.

    ``1234.567`` reads ``$1,234.57`` and ``-1234.5`` reads ``$-1,234.50``;
    null stays null.  Rounding happens first because ``format_number``
    alone rounds half-even.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("$"), F.format_number(F.round(c, 2), 2))


def canonical_spelling(column: str, allowed: list[str]) -> Column:
    """The allowed spelling that matches the column's value ignoring case and blanks, else null."""
    cases = " ".join(f"WHEN {literal(v.lower())} THEN {literal(v)}" for v in allowed)
    return F.expr(f"CASE lower(trim({ident(column)})) {cases} END")


def in_list_ignoring_case(column: str, allowed: list[str]) -> Column:
    """True when the column's trimmed value matches one of ``allowed`` ignoring case."""
    values = ", ".join(literal(v.lower()) for v in allowed)
    return F.expr(f"lower(trim({ident(column)})) IN ({values})")
