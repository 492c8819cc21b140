"""Customer lifecycle: RFM segmentation, activity status and churn reports.

Per-client figures are built from per-card partial aggregates (last date,
rows, spend), so the fact table is reduced before it meets cards or users.
Quintile scores use the distributed tiling operator instead of a window
without partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.bands import IDLE3, IDLE4, RFM, band
from cardlens.plans.cleaning_sql import half_even_div_sql as _even, half_up_div_sql as _div, with_clean as _with
from cardlens.operators.positions import tile_edges, tile_from_edges
from cardlens.sources.tables import staged
from cardlens.plans.common import SUM_TYPE, order_by_list, with_client

# Churn bands with their recommended action, in report order.
CHURN_ACTIONS = [("Churned", "Analyze & learn"), ("At Risk", "Outreach now"), ("Active", "Loyalty reward")]
CHURN_ORDER = ["Active", "At Risk", "Churned"]

DETAIL_COLUMNS = ["client_id", "credit_score", "yearly_income", "days_inactive", "lifetime_transactions",
                  "lifetime_spend", "activity_status", "gender", "current_age", "total_debt",
                  "last_transaction_date", "cards_used"]


def client_activity(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Per client (card owner): last date, rows, spend and distinct cards used."""
    per_card = (tx.where(F.col("card_id").isNotNull())
                .groupBy("card_id")
                .agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"),
                     F.sum("amount").alias("total")))
    return with_client(per_card, cards).groupBy("client_id").agg(
        F.max("last_date").alias("last_transaction_date"),
        F.sum("n_rows").alias("lifetime_transactions"),
        F.sum("total").cast(SUM_TYPE).alias("total"),
        F.count(F.lit(1)).alias("cards_used"))


def _days_inactive(as_of: str | dt.date) -> Column:
    return F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("last_transaction_date"))


def _lifecycle_rows(activity: DataFrame, users: DataFrame, as_of: str, idle) -> DataFrame:
    joined = users.select(F.col("id").alias("client_id"), "credit_score", "yearly_income", "gender",
                          "current_age", "total_debt").join(activity, "client_id")
    return joined.select(
        "client_id", "credit_score", "yearly_income",
        _days_inactive(as_of).alias("days_inactive"),
        "lifetime_transactions",
        F.round("total", 0).cast("decimal(20,0)").alias("lifetime_spend"),
        "gender", "current_age", "total_debt", "last_transaction_date", "cards_used",
    ).withColumn("activity_status", band("days_inactive", idle))


def activity_status(tx: DataFrame, cards: DataFrame, users: DataFrame, as_of: str = "2019-12-31") -> DataFrame:
    """Users with transactions labelled by idle days (IDLE4), with lifetime count and spend."""
    rows = _lifecycle_rows(client_activity(tx, cards), users, as_of, IDLE4)
    return (rows.select("client_id", "credit_score", "yearly_income", "days_inactive", "lifetime_transactions",
                        "lifetime_spend", "activity_status")
            .orderBy("activity_status", F.desc_nulls_last("lifetime_spend"), "client_id"))


def churn_detail(tx: DataFrame, cards: DataFrame, users: DataFrame, as_of: str = "2019-12-31") -> DataFrame:
    """Per-client churn band (IDLE3) with profile, recency and distinct cards used."""
    rows = _lifecycle_rows(client_activity(tx, cards), users, as_of, IDLE3)
    return rows.select(*DETAIL_COLUMNS).orderBy(F.desc_nulls_last("days_inactive"), "client_id")


def churn_summary(detail: DataFrame) -> DataFrame:
    """Clients, mean credit score and total spend per non-empty churn band."""
    agg = detail.groupBy("activity_status").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.round(F.sum("credit_score").cast("decimal(20,0)") / F.count("credit_score").cast("decimal(20,0)"), 0)
        .cast("decimal(14,0)").alias("avg_credit_score"),
        F.sum("lifetime_spend").cast("decimal(30,0)").alias("total_spend"))
    return agg.orderBy(order_by_list("activity_status", CHURN_ORDER))


def churn_action_plan(detail: DataFrame) -> DataFrame:
    """Always three rows (Churned, At Risk, Active): size, spend, means, share and action."""
    spark = detail.sparkSession
    bands = spark.createDataFrame(CHURN_ACTIONS, "activity_status string, action string")
    agg = detail.groupBy("activity_status").agg(
        F.count(F.lit(1)).alias("_count"),
        F.sum(F.coalesce("lifetime_spend", F.lit(0))).alias("_spend"),
        F.sum(F.coalesce("credit_score", F.lit(0))).alias("_credit"))
    full = F.broadcast(bands).join(agg, "activity_status", "left")
    count = F.coalesce("_count", F.lit(0)).cast("bigint")
    total_spend = F.coalesce("_spend", F.lit(0)).cast("decimal(30,0)")

    def half_even(total: Column, out: str) -> Column:
        return F.when(count == 0, F.lit(0)).otherwise(
            F.bround(total.cast("decimal(38,0)") / count.cast("decimal(20,0)"), 0)).cast(out)

    out = full.select(
        "activity_status", count.alias("count"), total_spend.alias("total_spend"),
        half_even(total_spend, "decimal(30,0)").alias("avg_spend"),
        half_even(F.coalesce("_credit", F.lit(0)), "decimal(14,0)").alias("avg_credit"),
        "action")
    totals = Window.partitionBy()
    out = out.withColumn("total_customers", F.sum("count").over(totals).cast("bigint"))
    out = out.withColumn("share_pct", F.when(F.col("total_customers") > 0,
                                             F.col("count") * 100.0 / F.col("total_customers")).otherwise(0.0))
    return (out.select("activity_status", "count", "total_spend", "avg_spend", "avg_credit", "share_pct",
                       "total_customers", "action")
            .orderBy(order_by_list("activity_status", [a for a, _ in CHURN_ACTIONS])))


def win_back_list(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` At Risk clients with the highest lifetime spend, longest idle first on ties."""
    return (detail.where(F.col("activity_status") == "At Risk")
            .orderBy(F.desc(F.coalesce("lifetime_spend", F.lit(0))), F.desc_nulls_last("days_inactive"),
                     "client_id")
            .limit(k))


# --- RFM -----------------------------------------------------------------

def _rfm_base(activity: DataFrame, as_of: str, invert_recency: bool = False) -> DataFrame:
    """Per client: recency_days, frequency, monetary and the three non-null sort keys.

    ``invert_recency=True`` reproduces the older convention of last date
    minus ``as_of`` (a negative number), under which the most recent
    customers get the lowest recency score.
    """
    recency = _days_inactive(as_of)
    base = activity.select(
        "client_id", (-recency if invert_recency else recency).alias("recency_days"),
        F.col("lifetime_transactions").alias("frequency"), F.col("total").alias("monetary"))
    return base.select(
        "*",
        # recency descending, nulls last
        F.col("recency_days").isNull().alias("_r1"), F.coalesce(-F.col("recency_days"), F.lit(0)).alias("_r2"),
        # monetary ascending, nulls first
        F.col("monetary").isNotNull().alias("_m1"),
        F.coalesce("monetary", F.lit(0)).cast(SUM_TYPE).alias("_m2"))


RFM_KEYS = {
    "r_score": ["_r1", "_r2", "client_id"],
    "f_score": ["frequency", "client_id"],
    "m_score": ["_m1", "_m2", "client_id"],
}


def _rfm_finish(scored: DataFrame, users: DataFrame) -> DataFrame:
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (scored.join(users.select(F.col("id").alias("client_id")), "client_id", "left_semi")
            .select("client_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                    F.round(total.cast("decimal(10,0)") / 3, 2).cast("decimal(5,2)").alias("rfm_composite"),
                    band("r_score + f_score + m_score", RFM).alias("customer_segment"))
            .orderBy(F.desc("rfm_composite"), "client_id"))


def rfm_segments(tx: DataFrame, cards: DataFrame, users: DataFrame, as_of: str = "2019-12-31",
                 invert_recency: bool = False) -> DataFrame:
    """Recency, frequency and spend quintiles (exact ``NTILE(5)``) with an RFM segment.

    Scores are taken over all card owners, then only users are kept.
    The per-client table is stored once.  For each score its sort keys alone
    are ordered, to find where the tiles begin; comparing with these few edges
    then scores every client in one pass.
    """
    return _rfm_scores(_rfm_base(client_activity(tx, cards), as_of, invert_recency), users)


def _rfm_scores(base: DataFrame, users: DataFrame) -> DataFrame:
    base = staged(base, "rfm")
    return _rfm_finish(base.withColumns({
        name: tile_from_edges(base, keys, tile_edges(base, keys, 5)) for name, keys in RFM_KEYS.items()}), users)


def rfm_segments_approx(tx: DataFrame, cards: DataFrame, users: DataFrame, as_of: str = "2019-12-31",
                        accuracy: int = 10_000) -> DataFrame:
    """RFM scores with tile edges from quantile summaries of every client, without a sort.

    One aggregation builds a mergeable summary per score, so an edge is off
    by about ``1 / accuracy`` of the clients.  Many clients share a recency
    day or a count; the client id breaks those ties as a fraction added to
    the whole-numbered key.  Only the four edges per score reach the driver.
    """
    base = staged(_rfm_base(client_activity(tx, cards), as_of), "rfm")
    n, low, high = base.agg(F.count(F.lit(1)), F.min("client_id"), F.max("client_id")).first()
    if not n:
        return _rfm_finish(base.select("*", *(F.lit(1).alias(k) for k in RFM_KEYS)), users)
    tie = (F.col("client_id") - F.lit(low)) / F.lit(high - low + 1)
    beyond = 1e12  # further out than any recency or spend in cents
    keys = {
        "r_score": F.when(F.col("_r1"), beyond).otherwise(F.col("_r2").cast("double")) + tie,
        "f_score": F.col("frequency").cast("double") + tie,
        "m_score": F.when(F.col("_m1"), (F.col("_m2") * 100).cast("double")).otherwise(-beyond) + tie,
    }
    starts = [(sum(n // 5 + (i < n % 5) for i in range(t)) + 0.5) / n for t in range(1, 5)]
    shares = [min(x, 1.0) for x in starts]
    edges = base.agg(*(F.percentile_approx(k, shares, accuracy).alias(name) for name, k in keys.items())).first()
    scores = {name: F.lit(1) + sum(F.when(k >= F.lit(e), 1).otherwise(0) for e in edges[name])
              for name, k in keys.items()}
    return _rfm_finish(base.withColumns({name: s.cast("int") for name, s in scores.items()}), users)


def customer_profile(tx: DataFrame, cards: DataFrame, users: DataFrame, as_of: str = "2019-12-31") -> DataFrame:
    """One row per user: profile, cards held, lifetime activity, churn band and RFM segment.

    Transactions are aggregated once; churn and RFM both read the stored result.
    """
    from cardlens.plans.profile import card_counts
    activity = staged(client_activity(tx, cards), "client_activity")
    detail = _lifecycle_rows(activity, users, as_of, IDLE3).select(
        "client_id", "lifetime_transactions", "lifetime_spend", "activity_status")
    segments = _rfm_scores(_rfm_base(activity, as_of), users).select("client_id", "customer_segment")
    held = card_counts(cards)
    out = (users.select(F.col("id").alias("client_id"), "gender", "current_age", "credit_score", "total_debt")
           .join(held, "client_id", "left")
           .join(detail, "client_id", "left")
           .join(segments, "client_id", "left"))
    return out.select(F.col("client_id").alias("id"), "gender", "current_age", "credit_score", "total_debt",
                      F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"),
                      "lifetime_transactions", "lifetime_spend", "activity_status", "customer_segment")


# --- DuckDB statements of the same results, used by the tests --------------

_ACTIVITY_CTE = """
, a AS (SELECT client_id, max("date") AS last_transaction_date, count(*) AS lifetime_transactions,
          CAST(round(sum(amount), 0) AS DECIMAL(20,0)) AS lifetime_spend, count(DISTINCT card_id) AS cards_used,
          CAST(DATE '2019-12-31' - CAST(max("date") AS DATE) AS INTEGER) AS days_inactive
        FROM txc GROUP BY client_id)
"""

ACTIVITY_STATUS_SQL = _with(_ACTIVITY_CTE + """
SELECT a.client_id, u.credit_score, u.yearly_income, a.days_inactive, a.lifetime_transactions, a.lifetime_spend,
  CASE WHEN days_inactive > 365 THEN 'Churned' WHEN days_inactive > 180 THEN 'At Risk'
       WHEN days_inactive > 90 THEN 'Cooling' ELSE 'Active' END AS activity_status
FROM a JOIN users u ON u.id = a.client_id ORDER BY activity_status, lifetime_spend DESC NULLS LAST, client_id
""")

CHURN_DETAIL_SQL = _with(_ACTIVITY_CTE + """
SELECT a.client_id, u.credit_score, u.yearly_income, a.days_inactive, a.lifetime_transactions, a.lifetime_spend,
  CASE WHEN days_inactive > 365 THEN 'Churned' WHEN days_inactive > 90 THEN 'At Risk' ELSE 'Active' END AS activity_status,
  u.gender, u.current_age, u.total_debt, a.last_transaction_date, a.cards_used
FROM a JOIN users u ON u.id = a.client_id ORDER BY days_inactive DESC NULLS LAST, client_id
""")

_RFM_CTES = """
, b AS (SELECT client_id, CAST(DATE '2019-12-31' - CAST(max("date") AS DATE) AS INTEGER) AS recency_days,
          count(*) AS frequency, CAST(sum(amount) AS DECIMAL(22,2)) AS monetary FROM txc GROUP BY client_id),
sc AS (SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, client_id) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, client_id) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary NULLS FIRST, client_id) AS INTEGER) AS m_score FROM b),
rfm AS (
  SELECT client_id, recency_days, frequency, monetary, r_score, f_score, m_score,
    CAST(round(CAST(r_score + f_score + m_score AS DECIMAL(10,0)) / 3, 2) AS DECIMAL(5,2)) AS rfm_composite,
    CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions' WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
         WHEN r_score + f_score + m_score >= 7 THEN 'At Risk' ELSE 'Dormant' END AS customer_segment
  FROM sc WHERE client_id IN (SELECT id FROM users))
"""

RFM_SEGMENTS_SQL = _with(_RFM_CTES + "SELECT * FROM rfm ORDER BY rfm_composite DESC, client_id")

_DETAIL_CTE = _ACTIVITY_CTE + """
, d AS (
  SELECT a.client_id, u.credit_score, u.yearly_income, a.days_inactive, a.lifetime_transactions, a.lifetime_spend,
    CASE WHEN days_inactive > 365 THEN 'Churned' WHEN days_inactive > 90 THEN 'At Risk' ELSE 'Active' END AS activity_status,
    u.gender, u.current_age, u.total_debt, a.last_transaction_date, a.cards_used
  FROM a JOIN users u ON u.id = a.client_id)
"""

CHURN_SUMMARY_SQL = _with(_DETAIL_CTE + f"""
SELECT activity_status, count(*) AS customer_count,
  CAST({_div('CAST(sum(credit_score) AS HUGEINT)', 'CAST(count(credit_score) AS HUGEINT)', 0)} AS DECIMAL(14,0))
    AS avg_credit_score,
  CAST(sum(lifetime_spend) AS DECIMAL(30,0)) AS total_spend
FROM d GROUP BY 1
""")

CHURN_ACTION_PLAN_SQL = _with(_DETAIL_CTE + f"""
, b AS (SELECT * FROM (VALUES ('Churned', 'Analyze & learn', 1), ('At Risk', 'Outreach now', 2),
                              ('Active', 'Loyalty reward', 3)) t(activity_status, action, pos)),
g AS (SELECT activity_status, count(*) AS c, sum(coalesce(lifetime_spend, 0)) AS s,
        sum(coalesce(credit_score, 0)) AS cr FROM d GROUP BY 1),
j AS (SELECT b.activity_status, b.action, b.pos, coalesce(g.c, 0) AS c, coalesce(g.s, 0) AS s, coalesce(g.cr, 0) AS cr
      FROM b LEFT JOIN g USING (activity_status))
SELECT activity_status, c AS count, CAST(s AS DECIMAL(30,0)) AS total_spend,
  CAST(coalesce({_even('CAST(s AS HUGEINT)', 'c')}, 0) AS DECIMAL(30,0)) AS avg_spend,
  CAST(coalesce({_even('CAST(cr AS HUGEINT)', 'c')}, 0) AS DECIMAL(14,0)) AS avg_credit,
  CASE WHEN sum(c) OVER () > 0 THEN c * 100.0 / sum(c) OVER () ELSE 0 END AS share_pct,
  sum(c) OVER () AS total_customers, action
FROM j ORDER BY pos
""")

WIN_BACK_LIST_SQL = _with(_DETAIL_CTE + """
SELECT * FROM d WHERE activity_status = 'At Risk'
ORDER BY coalesce(lifetime_spend, 0) DESC, days_inactive DESC NULLS LAST, client_id LIMIT 10
""")

CUSTOMER_PROFILE_SQL = _with(_DETAIL_CTE + _RFM_CTES + """
, held AS (SELECT client_id, count(*) AS n FROM cards GROUP BY client_id)
SELECT u.id, u.gender, u.current_age, u.credit_score, u.total_debt, coalesce(held.n, 0) AS n_cards,
  d.lifetime_transactions, d.lifetime_spend, d.activity_status, rfm.customer_segment
FROM users u LEFT JOIN held ON held.client_id = u.id LEFT JOIN d ON d.client_id = u.id
  LEFT JOIN rfm ON rfm.client_id = u.id
""")
