"""Reports over transaction error labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.calendar import month_text
from cardlens.functions.numeric import rounded_ratio
from cardlens.operators.dedupe import one_row_per_key
from cardlens.plans.cleaning_sql import half_up_div_sql
from cardlens.plans.normalize import error_pieces


def error_label_trend(raw_tx: DataFrame) -> DataFrame:
    """Per month and error label: transactions carrying the label and their share of the month.

    Works from the de-duplicated raw rows in one pass: the month totals and
    the exploded labels come from the same rows, so no join back to the fact
    table is needed.  The month totals (one row per calendar month) are the
    only side that is joined, and they are tiny.  ``share_pct`` is the
    percentage of the month's dated transactions, rounded half-up to 2
    places.
    """
    rows = one_row_per_key(raw_tx.select("id", "date", "errors"), ["id", "date", "errors"], large=True)
    dated = rows.where(F.col("date").isNotNull()).select("errors", month_text("date").alias("month"))
    totals = dated.groupBy("month").agg(F.count(F.lit(1)).alias("_total"))
    labels = (dated.where(F.col("errors").isNotNull())
              .select("month", F.explode(error_pieces()).alias("error"))
              .groupBy("month", "error").agg(F.count(F.lit(1)).alias("n_transactions")))
    return (labels.join(F.broadcast(totals), "month")
            .select("month", "error", "n_transactions",
                    rounded_ratio(F.col("n_transactions") * 100, F.col("_total"), 2, "decimal(9,2)")
                    .cast("double").alias("share_pct"))
            .orderBy("month", "error"))


# --- DuckDB statements of the same results, used by the tests --------------
ERROR_LABEL_TREND_SQL = f"""
WITH t AS (SELECT DISTINCT id, "date", errors FROM transactions_data WHERE "date" IS NOT NULL),
tot AS (SELECT strftime("date", '%Y-%m') AS month, count(*) AS total FROM t GROUP BY 1),
l AS (SELECT DISTINCT id, strftime("date", '%Y-%m') AS month, trim(unnest(string_split(errors, ','))) AS error
      FROM t WHERE errors IS NOT NULL),
c AS (SELECT month, error, count(*) AS n FROM l WHERE error <> '' GROUP BY 1, 2)
SELECT c.month, c.error, c.n AS n_transactions,
  CAST({half_up_div_sql('CAST(c.n * 100 AS HUGEINT)', 'CAST(tot.total AS HUGEINT)', 2)} AS DOUBLE) AS share_pct
FROM c JOIN tot USING (month) ORDER BY 1, 2
"""
