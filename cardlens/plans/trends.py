"""Monthly, year-over-year and rolling spend trends.

Monthly totals are built bottom-up: transactions are summed per
``(month, card)`` (a partial aggregate right after the scan), joined to
their owner, summed per ``(month, client)`` and finally per month.  The
exact count of distinct active clients is then the number of
``(month, client)`` groups, with no per-month set of clients held in one
task.  Everything after that runs on one row per month, so windows over
months are small however large the fact table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.calendar import month_index, month_text
from cardlens.plans.cleaning_sql import mean_sql as _mean, pct_change_sql as _pct, with_clean as _with
from cardlens.functions.numeric import pct_change, rounded_ratio
from cardlens.operators.dedupe import dealt
from cardlens.plans.common import SUM_TYPE, mean_2, with_client

MONTHLY_COLUMNS = ["month", "total_transactions", "active_customers", "total_spend", "avg_transaction_size"]


def _month_card_totals(tx: DataFrame, tasks: Sequence[int]) -> DataFrame:
    rows = (tx.where(F.col("date").isNotNull() & F.col("card_id").isNotNull())
            .select(month_text("date").alias("month"), "card_id", "amount"))
    return (dealt(rows, tasks, "month", "card_id").groupBy("month", "card_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total"),
                 F.count("amount").alias("n_amount")))


def _month_client_totals(tx: DataFrame, cards: DataFrame, tasks: Sequence[int]) -> DataFrame:
    owned = with_client(dealt(_month_card_totals(tx, tasks), tasks, "card_id"), cards)
    return (dealt(owned, tasks, "month", "client_id").groupBy("month", "client_id")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"),
                 F.sum("n_amount").alias("n_amount")))


def monthly_totals(tx: DataFrame, cards: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Per month: rows, exact distinct clients, net spend and mean amount.

    ``tasks`` (from ``tasks_for``), here and in the trends below, is how many tasks
    share the rows of a large table.
    """
    agg = _month_client_totals(tx, cards, tasks).groupBy("month").agg(
        F.sum("n_rows").alias("total_transactions"),
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("total").cast(SUM_TYPE).alias("total_spend"),
        F.sum("n_amount").alias("_n"))
    return agg.select("month", "total_transactions", "active_customers", "total_spend",
                      mean_2("total_spend", "_n").alias("avg_transaction_size"))


def _calendar_lookback(monthly: DataFrame, months: int) -> DataFrame:
    """Add ``_prev``: total_spend of the month ``months`` calendar months earlier, if present."""
    w = Window.orderBy("_mi").rangeBetween(-months, -months)
    return (monthly.withColumn("_mi", month_index("month"))
            .withColumn("_prev", F.max("total_spend").over(w)))


def month_over_month(tx: DataFrame, cards: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Monthly totals with the percent change in spend from the previous calendar month."""
    m = _calendar_lookback(monthly_totals(tx, cards, tasks), 1)
    return (m.select(*MONTHLY_COLUMNS, pct_change(F.col("total_spend"), F.col("_prev")).alias("mom_pct_change"))
            .orderBy("month"))


def _with_yoy(tx: DataFrame, cards: DataFrame, tasks: Sequence[int]) -> DataFrame:
    m = _calendar_lookback(monthly_totals(tx, cards, tasks), 12)
    return m.select(
        *MONTHLY_COLUMNS,
        F.substring("month", 1, 4).cast("int").alias("year"),
        (F.col("total_spend") - F.col("_prev")).cast("decimal(23,2)").alias("yoy_spend_change"),
        pct_change(F.col("total_spend"), F.col("_prev")).alias("yoy_pct_change"))


def year_over_year(tx: DataFrame, cards: DataFrame, from_year: int = 2014, tasks: Sequence[int] = ()) -> DataFrame:
    """Monthly totals from ``from_year`` on, each compared with the same month a year earlier.

    The look-back runs over all months before the year filter, so the first
    kept year still has values when the year before it has data.
    """
    return _with_yoy(tx, cards, tasks).where(F.col("year") >= from_year).orderBy("month")


def year_over_year_for(tx: DataFrame, cards: DataFrame, year: int = 2018, tasks: Sequence[int] = ()) -> DataFrame:
    """One year's monthly totals compared with the same months of the year before.

    Only the two years involved are read: the date range reaches the scan.
    """
    lo = F.lit(f"{year - 1}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    window = tx.where((F.col("date") >= lo) & (F.col("date") < hi))
    return (_with_yoy(window, cards, tasks).where(F.col("year") == year)
            .select(*MONTHLY_COLUMNS, "yoy_spend_change", "yoy_pct_change")
            .orderBy("month"))


def rolling_and_cumulative_spend(tx: DataFrame, cards: DataFrame, months: int = 3,
                                 tasks: Sequence[int] = ()) -> DataFrame:
    """Monthly spend with a trailing mean over up to ``months`` rows and a running total."""
    m = monthly_totals(tx, cards, tasks)
    trailing = Window.orderBy("month").rowsBetween(-(months - 1), Window.currentRow)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (m.select(
        "month", "total_spend",
        rounded_ratio(F.sum("total_spend").over(trailing), F.count("total_spend").over(trailing), 2,
                      "decimal(16,2)").alias(f"rolling_{months}mo_avg"),
        F.sum("total_spend").over(running).cast(SUM_TYPE).alias("cumulative_spend"))
        .orderBy("month"))


def monthly_gross_spend(tx: DataFrame) -> DataFrame:
    """Sum of absolute amounts per month, refunds counted as spend; no card join."""
    return (tx.where(F.col("date").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") != 0))
            .groupBy(month_text("date").alias("month"))
            .agg(F.sum(F.abs("amount")).cast(SUM_TYPE).alias("total_spending"))
            .orderBy("month"))


def monthly_active_customers_approx(tx: DataFrame, cards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active clients per month.

    The sketch merges partial states, so no task ever holds a month's set of
    clients; ``rsd`` is the target relative standard error.
    """
    per_card = (tx.where(F.col("date").isNotNull() & F.col("card_id").isNotNull())
                .select(month_text("date").alias("month"), "card_id").distinct())
    return (with_client(per_card, cards)
            .groupBy("month").agg(F.approx_count_distinct("client_id", rsd).alias("approx_active_customers"))
            .orderBy("month"))


def yearly_kpis(yoy: DataFrame, year: int | None = None) -> DataFrame:
    """Headline figures of one year (the latest by default) from the year-over-year series."""
    if year is None:
        chosen = yoy.withColumn("_latest", F.max("year").over(Window.partitionBy())).where(F.col("year") == F.col("_latest"))
    else:
        chosen = yoy.where(F.col("year") == year)
    return chosen.groupBy("year").agg(
        F.sum("total_spend").cast(SUM_TYPE).alias("total_volume"),
        F.min_by("month", F.struct(-F.col("total_spend"), F.col("month"))).alias("peak_month"),
        F.coalesce(F.bround(F.avg("yoy_pct_change"), 1), F.lit(0.0)).alias("avg_yoy_pct"),
        F.coalesce(F.max("yoy_pct_change"), F.lit(0.0)).alias("best_yoy_pct"))


METRIC_COLUMNS = {"spend": "total_spend", "transactions": "total_transactions", "customers": "active_customers"}


def metric_series(yoy: DataFrame, year: int = 2018,
                  metrics: tuple[str, ...] = ("spend", "transactions", "customers")) -> DataFrame:
    """One year's monthly series of the chosen metrics, with the spend YoY change beside each."""
    unknown = [m for m in metrics if m not in METRIC_COLUMNS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {sorted(METRIC_COLUMNS)}")
    chosen = yoy.where(F.col("year") == year)
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(METRIC_COLUMNS[m]).cast(SUM_TYPE).alias("value"))
                        for m in metrics])
    return (chosen.select("month", "yoy_pct_change", F.explode(entries).alias("_e"))
            .select("month", "_e.metric", "_e.value", "yoy_pct_change")
            .orderBy("month", "metric"))


def available_years(yoy: DataFrame) -> DataFrame:
    """Distinct years of the series, latest first and marked."""
    years = yoy.select("year").distinct()
    return (years.withColumn("is_latest", F.col("year") == F.max("year").over(Window.partitionBy()))
            .orderBy(F.desc("year")))


def dark_web_card_activity(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Monthly transactions and spend on cards seen on the dark web, against all cards.

    Sizes the exposure to compromised cards.  Rows are summed per card and
    month before the join with the cards; months without a flagged card stay.
    """
    per_card = (tx.where(F.col("date").isNotNull() & F.col("card_id").isNotNull())
                .groupBy(month_text("date").alias("month"), "card_id")
                .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("spend")))
    seen = F.coalesce(F.col("card_on_dark_web") == "Yes", F.lit(False))
    flags = cards.select(F.col("id").alias("card_id"), seen.alias("flagged"))
    sums = per_card.join(flags, "card_id").groupBy("month").agg(
        F.sum(F.when(F.col("flagged"), F.col("n")).otherwise(0)).alias("flagged_transactions"),
        F.sum(F.when(F.col("flagged"), F.col("spend")).otherwise(0)).cast(SUM_TYPE).alias("flagged_spend"),
        F.sum("n").alias("total_transactions"), F.sum("spend").cast(SUM_TYPE).alias("total_spend"))
    share = F.when(F.col("total_spend") != 0,
                   F.col("flagged_spend").cast("double") / F.col("total_spend").cast("double") * 100)
    return sums.withColumn("flagged_spend_pct", share).orderBy("month")


# --- DuckDB statements of the same results, used by the tests --------------

_MONTHLY_CTE = f"""
, monthly AS (
  SELECT strftime("date", '%Y-%m') AS month, count(*) AS total_transactions,
    count(DISTINCT client_id) AS active_customers, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend,
    {_mean('sum(amount)', 'count(amount)')} AS avg_transaction_size,
    CAST(strftime("date", '%Y') AS INTEGER) * 12 + CAST(strftime("date", '%m') AS INTEGER) - 1 AS mi
  FROM txc WHERE "date" IS NOT NULL GROUP BY 1, 6)
"""

MONTH_OVER_MONTH_SQL = _with(_MONTHLY_CTE + f"""
SELECT m.month, m.total_transactions, m.active_customers, m.total_spend, m.avg_transaction_size,
  {_pct('m.total_spend', 'p.total_spend')} AS mom_pct_change
FROM monthly m LEFT JOIN monthly p ON p.mi = m.mi - 1 ORDER BY m.month
""")

YEAR_OVER_YEAR_SQL = _with(_MONTHLY_CTE + f"""
SELECT m.month, m.total_transactions, m.active_customers, m.total_spend, m.avg_transaction_size,
  CAST(substr(m.month, 1, 4) AS INTEGER) AS year,
  CAST(m.total_spend - p.total_spend AS DECIMAL(23,2)) AS yoy_spend_change,
  {_pct('m.total_spend', 'p.total_spend')} AS yoy_pct_change
FROM monthly m LEFT JOIN monthly p ON p.mi = m.mi - 12
WHERE CAST(substr(m.month, 1, 4) AS INTEGER) >= 2014 ORDER BY m.month
""")

YEAR_OVER_YEAR_FOR_SQL = _with(_MONTHLY_CTE + f"""
SELECT m.month, m.total_transactions, m.active_customers, m.total_spend, m.avg_transaction_size,
  CAST(m.total_spend - p.total_spend AS DECIMAL(23,2)) AS yoy_spend_change,
  {_pct('m.total_spend', 'p.total_spend')} AS yoy_pct_change
FROM monthly m LEFT JOIN monthly p ON p.mi = m.mi - 12
WHERE substr(m.month, 1, 4) = '2018' ORDER BY m.month
""")

ROLLING_AND_CUMULATIVE_SPEND_SQL = _with(_MONTHLY_CTE + f"""
, w AS (
  SELECT month, total_spend,
    sum(total_spend) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    count(total_spend) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
    sum(total_spend) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM monthly)
SELECT month, total_spend, {_mean('s3', 'n3')} AS rolling_3mo_avg, CAST(cum AS DECIMAL(22,2)) AS cumulative_spend
FROM w ORDER BY month
""")

MONTHLY_GROSS_SPEND_SQL = _with("""
SELECT strftime("date", '%Y-%m') AS month, CAST(sum(abs(amount)) AS DECIMAL(22,2)) AS total_spending
FROM tx WHERE "date" IS NOT NULL AND amount IS NOT NULL AND amount <> 0 GROUP BY 1 ORDER BY 1
""")

AVAILABLE_YEARS_SQL = _with(_MONTHLY_CTE + """
SELECT DISTINCT CAST(substr(month, 1, 4) AS INTEGER) AS year,
  CAST(substr(month, 1, 4) AS INTEGER) = (SELECT max(CAST(substr(month, 1, 4) AS INTEGER)) FROM monthly) AS is_latest
FROM monthly WHERE CAST(substr(month, 1, 4) AS INTEGER) >= 2014 ORDER BY year DESC
""")

MONTHLY_TOTALS_SQL = _with(_MONTHLY_CTE + """
SELECT month, total_transactions, active_customers, total_spend, avg_transaction_size FROM monthly ORDER BY month
""")

_YOY_CTE = _MONTHLY_CTE + f"""
, yoy AS (
  SELECT m.month, m.total_transactions, m.active_customers, m.total_spend, m.avg_transaction_size,
    CAST(substr(m.month, 1, 4) AS INTEGER) AS year,
    CAST(m.total_spend - p.total_spend AS DECIMAL(23,2)) AS yoy_spend_change,
    {_pct('m.total_spend', 'p.total_spend')} AS yoy_pct_change
  FROM monthly m LEFT JOIN monthly p ON p.mi = m.mi - 12
  WHERE CAST(substr(m.month, 1, 4) AS INTEGER) >= 2014)
"""

YEARLY_KPIS_SQL = _with(_YOY_CTE + """
SELECT year, CAST(sum(total_spend) AS DECIMAL(22,2)) AS total_volume,
  arg_min(month, (-total_spend, month)) AS peak_month,
  coalesce(round_even(avg(yoy_pct_change), 1), 0.0) AS avg_yoy_pct, coalesce(max(yoy_pct_change), 0.0) AS best_yoy_pct
FROM yoy WHERE year = (SELECT max(year) FROM yoy) GROUP BY year
""")

METRIC_SERIES_SQL = _with(_YOY_CTE + """
SELECT month, 'spend' AS metric, CAST(total_spend AS DECIMAL(22,2)) AS value, yoy_pct_change FROM yoy WHERE year = 2018
UNION ALL SELECT month, 'transactions', CAST(total_transactions AS DECIMAL(22,2)), yoy_pct_change FROM yoy WHERE year = 2018
UNION ALL SELECT month, 'customers', CAST(active_customers AS DECIMAL(22,2)), yoy_pct_change FROM yoy WHERE year = 2018
""")

DARK_WEB_CARD_ACTIVITY_SQL = _with("""
SELECT strftime(t."date", '%Y-%m') AS month,
  count(*) FILTER (WHERE c.card_on_dark_web = 'Yes') AS flagged_transactions,
  CAST(coalesce(sum(t.amount) FILTER (WHERE c.card_on_dark_web = 'Yes'), 0) AS DECIMAL(22,2)) AS flagged_spend,
  count(*) AS total_transactions, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(22,2)) AS total_spend,
  CASE WHEN coalesce(sum(t.amount), 0) <> 0 THEN
    CAST(coalesce(sum(t.amount) FILTER (WHERE c.card_on_dark_web = 'Yes'), 0) AS DOUBLE) / CAST(sum(t.amount) AS DOUBLE) * 100
  END AS flagged_spend_pct
FROM tx t JOIN cards c ON c.id = t.card_id WHERE t."date" IS NOT NULL GROUP BY 1 ORDER BY 1
""")
