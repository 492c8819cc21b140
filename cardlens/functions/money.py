"""Money texts such as ``$1,234.50`` or ``($77.00)`` as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.sql_text import ident

MONEY_TYPE = "decimal(12,2)"

# Characters dropped from a money text: the dollar sign, thousands commas and white space
# (space, tab, line feed, carriage return, form feed, vertical tab), as SQL literal text.
MONEY_NOISE_SQL = "'$, \\t\\n\\r\\u000C\\u000B'"
# Characters a plain decimal numeral may hold.
NUMERAL_CHARS_SQL = "'0123456789.+-'"


def money_sql(column: str) -> str:
    """Spark SQL text of the money value of the text column ``column``."""
    c = ident(column)
    stripped = f"translate({c}, {MONEY_NOISE_SQL}, '')"
    signed = (f"(CASE WHEN startswith({stripped}, '(') AND endswith({stripped}, ')') "
              f"THEN concat('-', substr({stripped}, 2, length({stripped}) - 2)) ELSE {stripped} END)")
    # Only digits, a point and a sign may remain; this rejects exponents,
    # 'NaN' and 'Infinity', which a decimal cast would otherwise accept.
    return f"(CASE WHEN translate({signed}, {NUMERAL_CHARS_SQL}, '') = '' THEN try_cast({signed} AS {MONEY_TYPE}) END)"


def money_value(column: str) -> Column:
    """Exact ``decimal(12,2)`` value of a money text column, null when it does not parse.

    Rule: trim; drop ``$``, ``,`` and all white space; a value wrapped in
    parentheses is negative; what is left must read as a decimal number.
    Built from character-level functions (``translate``, ``startswith``,
    ``substr``) rather than regular expressions, and handed to Spark as
    one SQL expression.
    """
    return F.expr(money_sql(column))
