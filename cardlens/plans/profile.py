"""Customer and card profile reports over the users and cards tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.bands import AGE4, CREDIT3, CREDIT5, HOLDINGS, band
from cardlens.plans.cleaning_sql import half_up_div_sql as _div, mean_sql as _mean, with_clean as _with
from cardlens.functions.numeric import rounded_ratio
from cardlens.plans.common import order_by_list


def income_debt_by_gender(users: DataFrame) -> DataFrame:
    """Mean yearly income and total debt per gender (null gender is a group)."""
    return users.groupBy("gender").agg(
        rounded_ratio(F.sum("yearly_income"), F.count("yearly_income"), 2, "decimal(16,2)").alias("avg_income"),
        rounded_ratio(F.sum("total_debt"), F.count("total_debt"), 2, "decimal(16,2)").alias("avg_debt"),
    )


def _mean_of(df: DataFrame, c: str):
    """Exact mean of a column over its non-null values, as a scalar subquery (run once)."""
    return df.agg(F.sum(c) / F.count(c)).scalar()


def debt_by_credit_side(users: DataFrame) -> DataFrame:
    """Mean debt and score of users above and below the mean credit score; always two rows.

    The mean is a scalar subquery, evaluated once; both sides are then
    summed in a single pass.
    """
    mean_score = _mean_of(users, "credit_score")
    side = users.select(
        F.when(F.col("credit_score") > mean_score, "Above average credit score")
        .when(F.col("credit_score") < mean_score, "Below average credit score")
        .alias("credit_score_group"),
        "total_debt", "credit_score")
    groups = F.broadcast(
        users.sparkSession.createDataFrame(
            [("Above average credit score",), ("Below average credit score",)], "credit_score_group string"))
    agg = side.where(F.col("credit_score_group").isNotNull()).groupBy("credit_score_group").agg(
        rounded_ratio(F.sum("total_debt"), F.count("total_debt"), 2, "decimal(16,2)").alias("avg_debt"),
        rounded_ratio(F.sum("credit_score").cast("decimal(20,0)"), F.count("credit_score"), 0,
                      "decimal(14,0)").alias("avg_credit_score"),
    )
    return groups.join(agg, "credit_score_group", "left").orderBy("credit_score_group")


def credit_tiers_by_age(users: DataFrame) -> DataFrame:
    """User count per AGE4 x CREDIT5 cell, ordered by the cell's youngest age, then tier."""
    cells = users.select(band("current_age", AGE4).alias("age_group"),
                         band("credit_score", CREDIT5).alias("credit_tier"), "current_age")
    return (cells.groupBy("age_group", "credit_tier")
            .agg(F.count(F.lit(1)).alias("num_users"), F.min("current_age").alias("_min_age"))
            .orderBy(F.col("_min_age").asc_nulls_first(), "credit_tier")
            .drop("_min_age"))


def risky_users(users: DataFrame) -> DataFrame:
    """Users with debt above the mean and score below the mean, most indebted first."""
    return (users.where((F.col("total_debt") > _mean_of(users, "total_debt"))
                        & (F.col("credit_score") < _mean_of(users, "credit_score")))
            .select("id", "total_debt", "credit_score", "yearly_income")
            .orderBy(F.desc("total_debt"), "id"))


def high_income_low_debt(users: DataFrame) -> DataFrame:
    """Users with income above the mean and debt below the mean, richest first."""
    return (users.where((F.col("yearly_income") > _mean_of(users, "yearly_income"))
                        & (F.col("total_debt") < _mean_of(users, "total_debt")))
            .select("id", "yearly_income", "total_debt", "credit_score")
            .orderBy(F.desc("yearly_income"), "id"))


def top_debt_to_income(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest debt-to-income ratio (income > 0)."""
    ratio = F.round(F.col("total_debt") / F.col("yearly_income"), 6).cast("decimal(18,6)")
    return (users.where((F.col("yearly_income") > 0) & F.col("total_debt").isNotNull())
            .select("id", "gender", "yearly_income", "total_debt", ratio.alias("debt_to_income_ratio"))
            .orderBy(F.desc("debt_to_income_ratio"), "id")
            .limit(k))


HOLDING_ORDER = ["High Holdings", "Medium Holdings", "Low Holdings"]
CREDIT3_ORDER = ["Excellent", "Good", "Fair/Poor"]


def card_counts(cards: DataFrame) -> DataFrame:
    """Number of cards per owner (partial aggregate before the shuffle)."""
    return cards.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_cards"))


def holdings_by_credit_tier(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Users and mean debt per HOLDINGS x CREDIT3 cell, counting the cards actually held."""
    held = (users.join(card_counts(cards).withColumnRenamed("client_id", "id"), "id", "left")
            .select(band("coalesce(n_cards, 0)", HOLDINGS).alias("holding_tier"),
                    band("credit_score", CREDIT3).alias("credit_tier"), "total_debt"))
    return (held.groupBy("holding_tier", "credit_tier")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 rounded_ratio(F.sum("total_debt"), F.count("total_debt"), 6, "decimal(16,6)").alias("avg_debt_level"))
            .orderBy(order_by_list("holding_tier", HOLDING_ORDER), order_by_list("credit_tier", CREDIT3_ORDER)))


def card_brand_counts(cards: DataFrame) -> DataFrame:
    """Cards per brand; brands outside the list form the null row."""
    return cards.groupBy("card_brand").agg(F.count(F.lit(1)).alias("total_cards")).orderBy(F.desc("total_cards"))


# --- DuckDB statements of the same results, used by the tests --------------

INCOME_DEBT_BY_GENDER_SQL = _with(f"""
SELECT gender, {_mean('sum(yearly_income)', 'count(yearly_income)')} AS avg_income,
  {_mean('sum(total_debt)', 'count(total_debt)')} AS avg_debt
FROM users GROUP BY gender
""")

DEBT_BY_CREDIT_SIDE_SQL = _with(f"""
, m AS (SELECT avg(credit_score::DOUBLE) AS ms, sum(credit_score) AS s, count(credit_score) AS n FROM users),
sides AS (
  SELECT CASE WHEN credit_score * m.n > m.s THEN 'Above average credit score'
              WHEN credit_score * m.n < m.s THEN 'Below average credit score' END AS credit_score_group,
    total_debt, credit_score
  FROM users, m),
g AS (SELECT * FROM (VALUES ('Above average credit score'), ('Below average credit score')) t(credit_score_group))
SELECT g.credit_score_group, {_mean('sum(total_debt)', 'count(total_debt)')} AS avg_debt,
  {_div('CAST(sum(credit_score) AS HUGEINT)', 'CAST(count(credit_score) AS HUGEINT)', 0)} AS avg_credit_score
FROM g LEFT JOIN sides s ON s.credit_score_group = g.credit_score_group
GROUP BY g.credit_score_group ORDER BY 1
""")

_AGE4 = """CASE WHEN current_age BETWEEN 18 AND 25 THEN '18-25' WHEN current_age BETWEEN 26 AND 39 THEN '26-39'
  WHEN current_age BETWEEN 40 AND 59 THEN '40-59' ELSE '60+' END"""
_CREDIT5 = """CASE WHEN credit_score < 580 THEN 'Poor (<580)' WHEN credit_score BETWEEN 580 AND 669 THEN 'Fair (580-669)'
  WHEN credit_score BETWEEN 670 AND 739 THEN 'Good (670-739)' WHEN credit_score BETWEEN 740 AND 799 THEN 'Very Good (740-799)'
  ELSE 'Excellent (800+)' END"""

CREDIT_TIERS_BY_AGE_SQL = _with(f"""
SELECT {_AGE4} AS age_group, {_CREDIT5} AS credit_tier, count(*) AS num_users
FROM users GROUP BY 1, 2 ORDER BY min(current_age) NULLS FIRST, 2
""")

RISKY_USERS_SQL = _with("""
, m AS (SELECT sum(total_debt) AS sd, count(total_debt) AS nd, sum(credit_score) AS ss, count(credit_score) AS ns FROM users)
SELECT id, total_debt, credit_score, yearly_income FROM users, m
WHERE total_debt * nd > sd AND credit_score * ns < ss ORDER BY total_debt DESC, id
""")

HIGH_INCOME_LOW_DEBT_SQL = _with("""
, m AS (SELECT sum(total_debt) AS sd, count(total_debt) AS nd, sum(yearly_income) AS si, count(yearly_income) AS ni FROM users)
SELECT id, yearly_income, total_debt, credit_score FROM users, m
WHERE yearly_income * ni > si AND total_debt * nd < sd ORDER BY yearly_income DESC, id
""")

HOLDINGS_BY_CREDIT_TIER_SQL = _with(f"""
, held AS (SELECT client_id, count(*) AS n FROM cards GROUP BY client_id),
u AS (
  SELECT CASE WHEN coalesce(h.n, 0) = 1 THEN 'Low Holdings' WHEN coalesce(h.n, 0) BETWEEN 2 AND 4 THEN 'Medium Holdings'
              ELSE 'High Holdings' END AS holding_tier,
    CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 650 THEN 'Good' ELSE 'Fair/Poor' END AS credit_tier,
    total_debt
  FROM users LEFT JOIN held h ON h.client_id = users.id)
SELECT holding_tier, credit_tier, count(*) AS customer_count,
  CAST({_mean('sum(total_debt)', 'count(total_debt)', 6)} AS DECIMAL(16,6)) AS avg_debt_level
FROM u GROUP BY 1, 2
""")

CARD_BRAND_COUNTS_SQL = _with("SELECT card_brand, count(*) AS total_cards FROM cards GROUP BY 1")

TOP_DEBT_TO_INCOME_SQL = _with(f"""
SELECT id, gender, yearly_income, total_debt,
  CAST({_div('CAST(total_debt * 100 AS HUGEINT)', 'CAST(yearly_income * 100 AS HUGEINT)', 6)} AS DECIMAL(18,6))
    AS debt_to_income_ratio
FROM users WHERE yearly_income > 0 AND total_debt IS NOT NULL
ORDER BY debt_to_income_ratio DESC, id LIMIT 10
""")
