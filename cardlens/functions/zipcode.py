"""Raw zip texts such as ``58523.0``, ``501.`` or ``95112-1234`` as 5-character codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.sql_text import ident


def zip_sql(column: str) -> str:
    """Spark SQL text of the zip value of the text column ``column``."""
    t = f"trim({ident(column)})"
    cut = (f"(CASE WHEN contains({t}, '-') THEN substr({t}, 1, 5) "
           f"WHEN endswith({t}, '.0') THEN substr({t}, 1, length({t}) - 2) "
           f"WHEN endswith({t}, '.') THEN substr({t}, 1, length({t}) - 1) ELSE {t} END)")
    padded = (f"(CASE WHEN {cut} <> '' AND translate({cut}, '0123456789', '') = '' AND length({cut}) < 5 "
              f"THEN lpad({cut}, 5, '0') ELSE {cut} END)")
    # Five digits and ".0", the usual form, need none of the other tests.
    usual = (f"length({ident(column)}) = 7 AND endswith({ident(column)}, '.0') "
             f"AND translate({ident(column)}, '0123456789', '') = '.'")
    return f"(CASE WHEN {usual} THEN substr({ident(column)}, 1, 5) ELSE nullif({padded}, '') END)"


def zip_value(column: str) -> Column:
    """Five-character zip code of a raw zip text column, null when blank.

    Rule: trim; a value holding ``-`` keeps its first 5 characters; otherwise
    a trailing ``.0`` or ``.`` is dropped; all-digit values are left-padded
    with ``0`` to 5 characters; blank and null become null.
    """
    return F.expr(zip_sql(column))
