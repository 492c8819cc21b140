"""Spending breakdowns, rankings and slices over transactions.

Per-client work aggregates per card first (a partial aggregate that shrinks
the fact table before any shuffle) and joins the much smaller per-card
result to cards and users; only row-level reports join transaction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.bands import AGE3, AGE4, AGE6, SIZE, band
from cardlens.plans.cleaning_sql import mean_sql as _mean, with_clean as _with
from cardlens.functions.numeric import rounded_ratio
from cardlens.functions.text import currency_text
from cardlens.operators.positions import ranked_within_groups
from cardlens.sources.tables import staged
from cardlens.operators.topk import top_k, top_k_per_group
from cardlens.plans.common import SUM_TYPE, mean_2, order_by_list, with_client
from cardlens.plans.normalize import CARD_BRANDS


def per_card_totals(tx: DataFrame) -> DataFrame:
    """Rows, amount sum and non-null amount count per card (null cards dropped)."""
    return (tx.where(F.col("card_id").isNotNull())
            .groupBy("card_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total"),
                 F.count("amount").alias("n_amount")))


def per_client_totals(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Rows, amount sum and non-null amount count per client (card owner)."""
    per_card = with_client(per_card_totals(tx), cards)
    return per_card.groupBy("client_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").cast(SUM_TYPE).alias("total"),
        F.sum("n_amount").alias("n_amount"))


def _user_spend(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    totals = per_client_totals(tx, cards).withColumnRenamed("client_id", "id")
    return users.join(totals, "id")


def spend_rank_in_age_group(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Every spending user ranked by total spend within their AGE4 band.

    Ranks come from the distributed range-numbering operator, so a band
    holding a quarter (or all) of the users is not sorted in one task.
    """
    spend = staged(_user_spend(tx, cards, users).select(
        "id", band("current_age", AGE4).alias("age_group"), F.col("total").alias("total_spending")), "user_spend")
    keyed = spend.select("*", F.col("total_spending").isNull().alias("_null_last"),
                         F.coalesce(-F.col("total_spending"), F.lit(0)).alias("_neg_total"))
    ranked = ranked_within_groups(keyed, ["age_group"], ["_null_last", "_neg_total"], "spending_rank")
    return (ranked.select("id", "age_group", "total_spending", "spending_rank")
            .orderBy("age_group", "spending_rank", "id"))


def top_spenders_by_segment(tx: DataFrame, cards: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` users by total spend in each gender x AGE3 segment."""
    spend = _user_spend(tx, cards, users).select(
        F.col("id").alias("user_id"), "gender", band("current_age", AGE3).alias("age_group"),
        F.col("total").alias("total_spent"))
    top = top_k_per_group(spend, ["gender", "age_group"],
                          [F.desc_nulls_last("total_spent"), F.asc("user_id")], k, "spending_rank")
    return (top.select("user_id", "gender", "age_group", "total_spent", F.col("spending_rank").cast("int"))
            .orderBy(F.asc_nulls_first("gender"), "age_group", "spending_rank"))


def user_period_summary(tx: DataFrame, cards: DataFrame, users: DataFrame,
                        start: str = "2019-01-01 00:00:00", end: str = "2019-02-01 00:00:00") -> DataFrame:
    """Per-user transaction count and spend for ``start <= date < end``.

    The range is written on the raw timestamp, so it reaches the Parquet
    scan as a pushed filter.
    """
    in_period = tx.where((F.col("date") >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col("date") < F.lit(end).cast("timestamp_ntz")))
    totals = per_client_totals(in_period, cards).withColumnRenamed("client_id", "id")
    return users.join(totals, "id").select(
        "id", "gender", "current_age", "credit_score",
        F.col("n_rows").alias("total_transactions"), F.col("total").alias("total_spent"))


def frequent_low_spenders(summary: DataFrame, k: int = 10) -> DataFrame:
    """Period users with more transactions and less spend than average; top ``k`` by count.

    The summary is stored first, since both means and the users are taken from it.
    """
    summary = staged(summary, "period_summary")
    mean_count = summary.agg(F.sum("total_transactions") / F.count("total_transactions")).scalar()
    mean_spent = summary.agg(F.sum("total_spent") / F.count("total_spent")).scalar()
    kept = (summary.where((F.col("total_transactions") > mean_count) & (F.col("total_spent") < mean_spent))
            .withColumn("avg_per_transaction", mean_2("total_spent", "total_transactions")))
    return top_k(kept, [F.desc("total_transactions"), F.asc("id")], k)


def transactions_between(tx: DataFrame, start: str = "2018-07-12 00:00:00",
                         end: str = "2018-07-12 23:59:59") -> DataFrame:
    """Transactions with ``start <= date <= end`` in time order (pushed-down range)."""
    return (tx.where(F.col("date").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
            .select("id", "amount", "date")
            .orderBy("date", "id"))


def top_zip_codes(tx: DataFrame, zips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zips with the highest net amount, shown as currency text.

    Every zip of a transaction has a row in ``zips``, so the best are chosen first.
    """
    per_zip = tx.where(F.col("zip").isNotNull()).groupBy("zip").agg(F.sum("amount").alias("_s"))
    top = top_k(per_zip, [F.desc_nulls_last("_s"), F.asc("zip")], k)
    return top.join(zips, "zip").select("city", "zip", currency_text("_s").alias("total_amount"), "_s") \
        .orderBy(F.desc_nulls_last("_s"), "zip").drop("_s")


def last_large_debt_free_transaction(tx: DataFrame, cards: DataFrame, users: DataFrame,
                                     over: float = 100) -> DataFrame:
    """Latest date of a transaction over ``over`` by a user with zero debt; always one row."""
    debt_free = users.where(F.col("total_debt") == 0).select(F.col("id").alias("client_id"))
    debt_free_cards = cards.select(F.col("id").alias("card_id"), "client_id").join(debt_free, "client_id", "left_semi")
    large = tx.where(F.col("amount") > over).join(debt_free_cards, "card_id", "left_semi")
    return large.agg(F.max("date").alias("last_transaction_date"))


def large_transactions(tx: DataFrame, cards: DataFrame, over: float = 100) -> DataFrame:
    """Transactions with amount strictly above ``over`` and their card details."""
    big = with_client(tx.where(F.col("amount") > over), cards, ["card_brand", "card_type"])
    return (big.select(F.col("id").alias("transaction_id"), F.col("date").alias("transaction_date"),
                       "amount", "card_brand", "card_type", "client_id")
            .orderBy(F.desc("amount"), "transaction_id"))


def _user_rows(tx: DataFrame, cards: DataFrame, users: DataFrame, user_columns: list[str]) -> DataFrame:
    """Transaction rows of clients who are users, with the given user columns."""
    return with_client(tx, cards).join(
        users.select(F.col("id").alias("client_id"), *user_columns), "client_id")


def _per_card_user_rows(tx: DataFrame, cards: DataFrame, users: DataFrame, user_columns: list[str]) -> DataFrame:
    """Per-card totals of clients who are users, with the given user columns."""
    return with_client(per_card_totals(tx), cards).join(
        users.select(F.col("id").alias("client_id"), *user_columns), "client_id")


def spend_by_age_bracket(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Total and mean amount per AGE6 bracket, as currency text."""
    rows = _per_card_user_rows(tx, cards, users, ["current_age"]).withColumn(
        "age_bracket", band("current_age", AGE6))
    agg = rows.groupBy("age_bracket").agg(F.sum("total").cast(SUM_TYPE).alias("_s"), F.sum("n_amount").alias("_n"))
    return (agg.select("age_bracket", currency_text("_s").alias("total_transaction_amount"),
                       currency_text(rounded_ratio("_s", "_n", 2, "decimal(16,2)")).alias("avg_transaction_amount"))
            .orderBy("age_bracket"))


def spend_by_gender(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Count, total and mean amount per customer gender."""
    rows = _per_card_user_rows(tx, cards, users, ["gender"])
    agg = rows.groupBy("gender").agg(F.sum("n_rows").alias("total_transactions"),
                                     F.sum("total").cast(SUM_TYPE).alias("total_spending"),
                                     F.sum("n_amount").alias("_n"))
    return (agg.select("gender", "total_transactions", "total_spending",
                       mean_2("total_spending", "_n").alias("avg_transaction_amount"))
            .orderBy(F.desc_nulls_last("total_spending")))


def _per_brand(tx: DataFrame, cards: DataFrame) -> DataFrame:
    per_card = with_client(per_card_totals(tx), cards, ["card_brand"])
    return per_card.groupBy("card_brand").agg(
        F.sum("n_rows").alias("total_transactions"), F.sum("total").cast(SUM_TYPE).alias("total_spending"),
        F.sum("n_amount").alias("_n"))


def avg_amount_by_brand(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Transaction count and mean amount per card brand, highest mean first."""
    return (_per_brand(tx, cards)
            .select("card_brand", "total_transactions",
                    mean_2("total_spending", "_n").alias("avg_transaction_amount"))
            .orderBy(F.desc_nulls_last("avg_transaction_amount")))


def brand_spend_rank(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Card brands ranked by total spend (ties share a rank).

    The ranking window has no partition, but it runs over one row per
    brand (a handful), after the aggregation.
    """
    from pyspark.sql import Window
    per_brand = _per_brand(tx, cards)
    w = Window.orderBy(F.desc_nulls_last("total_spending"))
    return (per_brand.select("card_brand", "total_transactions", "total_spending",
                             F.rank().over(w).alias("spending_rank"))
            .orderBy("spending_rank"))


def size_tiers_by_card_type(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Count, spend and mean per card type x SIZE tier; refunds are Low Value."""
    per_card_tier = (tx.where(F.col("card_id").isNotNull())
                     .groupBy("card_id", band("amount", SIZE).alias("transaction_tier"))
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total"),
                          F.count("amount").alias("n_amount")))
    agg = with_client(per_card_tier, cards, ["card_type"]).groupBy("card_type", "transaction_tier").agg(
        F.sum("n_rows").alias("total_transactions"), F.sum("total").cast(SUM_TYPE).alias("total_spending"),
        F.sum("n_amount").alias("_n"))
    return (agg.select("card_type", "transaction_tier", "total_transactions", "total_spending",
                       mean_2("total_spending", "_n").alias("avg_transaction_amount"))
            .orderBy(F.asc_nulls_first("card_type"), F.desc_nulls_last("total_spending")))


def top_categories_per_brand(tx: DataFrame, cards: DataFrame, mcc: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` category descriptions by spend for each card brand.

    Transactions are first summed per ``(card, code)``.
    """
    per_card_code = (tx.where(F.col("card_id").isNotNull() & F.col("mcc").isNotNull())
                     .groupBy("card_id", "mcc")
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total")))
    codes = mcc.select(F.col("mcc_code").alias("mcc"), "description")
    rows = with_client(per_card_code.join(codes, "mcc"), cards, ["card_brand"])
    agg = rows.groupBy("card_brand", "description").agg(
        F.sum("n_rows").alias("total_transactions"), F.sum("total").cast(SUM_TYPE).alias("total_spending"))
    top = top_k_per_group(agg, ["card_brand"],
                          [F.desc_nulls_last("total_spending"), F.asc("description")], k, "category_rank")
    return (top.select("card_brand", F.col("description").alias("merchant_category"), "total_transactions",
                       "total_spending", F.col("category_rank").cast("int"))
            .orderBy(order_by_list("card_brand", CARD_BRANDS), "category_rank"))


def brand_spend_at_least(tx: DataFrame, cards: DataFrame, minimum: float = 100) -> DataFrame:
    """Count, spend and mean per brand over transactions with amount ``>= minimum``."""
    return (_per_brand(tx.where(F.col("amount") >= minimum), cards)
            .select("card_brand", "total_transactions", "total_spending",
                    mean_2("total_spending", "_n").alias("avg_transaction_amount"))
            .orderBy(F.desc_nulls_last("total_spending")))


def top_categories_gross(tx: DataFrame, mcc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` category descriptions with the highest sum of absolute amounts."""
    per_code = (tx.where(F.col("amount").isNotNull() & (F.col("amount") != 0))
                .groupBy("mcc").agg(F.sum(F.abs("amount")).alias("_gross")))
    codes = mcc.select(F.col("mcc_code").alias("mcc"), "description")
    agg = per_code.join(codes, "mcc").groupBy("description").agg(
        F.sum("_gross").cast("decimal(22,2)").alias("total_spending"))
    return top_k(agg.select(F.col("description").alias("category"), "total_spending"),
                 [F.desc("total_spending"), F.asc("category")], k)


# --- DuckDB statements of the same results, used by the tests --------------

_AGE4 = """CASE WHEN current_age BETWEEN 18 AND 25 THEN '18-25' WHEN current_age BETWEEN 26 AND 39 THEN '26-39'
  WHEN current_age BETWEEN 40 AND 59 THEN '40-59' ELSE '60+' END"""

SPEND_RANK_IN_AGE_GROUP_SQL = _with(f"""
, s AS (SELECT u.id, {_AGE4} AS age_group, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spending
        FROM txc t JOIN users u ON u.id = t.client_id GROUP BY u.id, u.current_age)
SELECT id, age_group, total_spending,
  CAST(rank() OVER (PARTITION BY age_group ORDER BY total_spending DESC NULLS LAST) AS INTEGER) AS spending_rank
FROM s ORDER BY age_group, spending_rank, id
""")

TOP_SPENDERS_BY_SEGMENT_SQL = _with("""
, s AS (SELECT u.id AS user_id, u.gender,
          CASE WHEN current_age BETWEEN 18 AND 29 THEN '18-29' WHEN current_age BETWEEN 30 AND 49 THEN '30-49' ELSE '50+' END
            AS age_group, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spent
        FROM txc t JOIN users u ON u.id = t.client_id GROUP BY u.id, u.gender, u.current_age),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender, age_group ORDER BY total_spent DESC NULLS LAST, user_id)
                     AS INTEGER) AS spending_rank FROM s)
SELECT user_id, gender, age_group, total_spent, spending_rank FROM r WHERE spending_rank <= 10
ORDER BY gender NULLS FIRST, age_group, spending_rank
""")

USER_PERIOD_SUMMARY_SQL = _with("""
SELECT u.id, u.gender, u.current_age, u.credit_score, count(*) AS total_transactions,
  CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spent
FROM txc t JOIN users u ON u.id = t.client_id
WHERE t."date" >= TIMESTAMP '2019-01-01 00:00:00' AND t."date" < TIMESTAMP '2019-02-01 00:00:00'
GROUP BY u.id, u.gender, u.current_age, u.credit_score
""")

TRANSACTIONS_BETWEEN_SQL = _with("""
SELECT id, amount, "date" FROM tx
WHERE "date" BETWEEN TIMESTAMP '2018-07-12 00:00:00' AND TIMESTAMP '2018-07-12 23:59:59' ORDER BY "date", id
""")

LARGE_TRANSACTIONS_SQL = _with("""
SELECT t.id AS transaction_id, t."date" AS transaction_date, t.amount, c.card_brand, c.card_type, t.client_id
FROM txc t JOIN cards c ON c.id = t.card_id WHERE t.amount > 100 ORDER BY t.amount DESC, t.id
""")

LAST_LARGE_DEBT_FREE_TRANSACTION_SQL = _with("""
SELECT max(t."date") AS last_transaction_date FROM txc t JOIN users u ON u.id = t.client_id
WHERE t.amount > 100 AND u.total_debt = 0
""")

TOP_ZIP_CODES_SQL = _with("""
, s AS (SELECT zip, sum(amount) AS s FROM tx WHERE zip IS NOT NULL GROUP BY zip),
top AS (SELECT z.city, z.zip, s.s FROM zips z LEFT JOIN s ON s.zip = z.zip ORDER BY s.s DESC NULLS LAST, z.zip LIMIT 10)
SELECT city, zip, CASE WHEN s IS NULL THEN NULL ELSE '$' || format('{:,.2f}', round(s, 2)) END AS total_amount
FROM top ORDER BY s DESC NULLS LAST, zip
""")

_PER_BRAND = f"""
, b AS (SELECT c.card_brand, count(*) AS total_transactions, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spending,
          count(t.amount) AS n FROM txc t JOIN cards c ON c.id = t.card_id {{where}} GROUP BY c.card_brand)
"""

AVG_AMOUNT_BY_BRAND_SQL = _with(_PER_BRAND.format(where="") + f"""
SELECT card_brand, total_transactions, {_mean('total_spending', 'n')} AS avg_transaction_amount FROM b
ORDER BY avg_transaction_amount DESC NULLS LAST
""")

BRAND_SPEND_RANK_SQL = _with(_PER_BRAND.format(where="") + """
SELECT card_brand, total_transactions, total_spending,
  CAST(rank() OVER (ORDER BY total_spending DESC NULLS LAST) AS INTEGER) AS spending_rank FROM b ORDER BY spending_rank
""")

BRAND_SPEND_AT_LEAST_SQL = _with(_PER_BRAND.format(where="WHERE t.amount >= 100") + f"""
SELECT card_brand, total_transactions, total_spending, {_mean('total_spending', 'n')} AS avg_transaction_amount FROM b
ORDER BY total_spending DESC NULLS LAST
""")

SPEND_BY_GENDER_SQL = _with(f"""
SELECT u.gender, count(*) AS total_transactions, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spending,
  {_mean('sum(t.amount)', 'count(t.amount)')} AS avg_transaction_amount
FROM txc t JOIN users u ON u.id = t.client_id GROUP BY u.gender ORDER BY total_spending DESC NULLS LAST
""")

SIZE_TIERS_BY_CARD_TYPE_SQL = _with(f"""
SELECT c.card_type,
  CASE WHEN t.amount >= 500 THEN 'High Value' WHEN t.amount >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS transaction_tier,
  count(*) AS total_transactions, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spending,
  {_mean('sum(t.amount)', 'count(t.amount)')} AS avg_transaction_amount
FROM txc t JOIN cards c ON c.id = t.card_id GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, total_spending DESC NULLS LAST
""")

TOP_CATEGORIES_PER_BRAND_SQL = _with("""
, g AS (SELECT c.card_brand, m.description, count(*) AS total_transactions,
          CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spending
        FROM txc t JOIN cards c ON c.id = t.card_id JOIN mcc m ON m.mcc_code = t.mcc GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY card_brand ORDER BY total_spending DESC NULLS LAST, description)
                     AS INTEGER) AS category_rank FROM g)
SELECT card_brand, description AS merchant_category, total_transactions, total_spending, category_rank
FROM r WHERE category_rank <= 3
""")

TOP_CATEGORIES_GROSS_SQL = _with("""
SELECT m.description AS category, CAST(sum(abs(t.amount)) AS DECIMAL(22,2)) AS total_spending
FROM tx t JOIN mcc m ON m.mcc_code = t.mcc WHERE t.amount IS NOT NULL AND t.amount <> 0
GROUP BY 1 ORDER BY total_spending DESC, category LIMIT 10
""")

SPEND_BY_AGE_BRACKET_SQL = _with(f"""
, s AS (SELECT CASE WHEN current_age BETWEEN 18 AND 24 THEN '18-24' WHEN current_age BETWEEN 25 AND 34 THEN '25-34'
          WHEN current_age BETWEEN 35 AND 44 THEN '35-44' WHEN current_age BETWEEN 45 AND 54 THEN '45-54'
          WHEN current_age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_bracket,
          sum(t.amount) AS s, {_mean('sum(t.amount)', 'count(t.amount)')} AS a
        FROM txc t JOIN users u ON u.id = t.client_id GROUP BY 1)
SELECT age_bracket, CASE WHEN s IS NULL THEN NULL ELSE '$' || format('{{:,.2f}}', round(s, 2)) END AS total_transaction_amount,
  CASE WHEN a IS NULL THEN NULL ELSE '$' || format('{{:,.2f}}', a) END AS avg_transaction_amount
FROM s ORDER BY age_bracket
""")

FREQUENT_LOW_SPENDERS_SQL = _with(f"""
, s AS (
  SELECT u.id, u.gender, u.current_age, u.credit_score, count(*) AS total_transactions,
    CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spent
  FROM txc t JOIN users u ON u.id = t.client_id
  WHERE t."date" >= TIMESTAMP '2019-01-01 00:00:00' AND t."date" < TIMESTAMP '2019-02-01 00:00:00'
  GROUP BY u.id, u.gender, u.current_age, u.credit_score),
m AS (SELECT sum(total_transactions) AS st, count(*) AS nt, sum(total_spent) AS ss, count(total_spent) AS ns FROM s)
SELECT id, gender, current_age, credit_score, total_transactions, total_spent,
  {_mean('total_spent', 'total_transactions')} AS avg_per_transaction
FROM s, m WHERE total_transactions * nt > st AND total_spent * ns < ss
ORDER BY total_transactions DESC, id LIMIT 10
""")
