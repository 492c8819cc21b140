"""Report tables: dense grids and nested leaderboards built from job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.bands import AGE3, AGE4, CREDIT5
from cardlens.plans.cleaning_sql import with_clean
from cardlens.plans.common import order_by_list

# Column name of each CREDIT5 tier in the grid, in tier order.
TIER_COLUMNS = ["poor", "fair", "good", "very_good", "excellent"]


def credit_tier_matrix(tiers_by_age: DataFrame) -> DataFrame:
    """Dense AGE4 x CREDIT5 grid of user counts; missing cells are 0."""
    spark = tiers_by_age.sparkSession
    ages = spark.createDataFrame([(a,) for a in AGE4.labels], "age_group string")
    pivoted = tiers_by_age.groupBy("age_group").pivot("credit_tier", CREDIT5.labels).agg(F.sum("num_users"))
    renamed = pivoted.select("age_group", *[F.col(f"`{label}`").alias(name)
                                            for label, name in zip(CREDIT5.labels, TIER_COLUMNS)])
    grid = F.broadcast(ages).join(renamed, "age_group", "left")
    return (grid.select("age_group", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in TIER_COLUMNS])
            .orderBy(order_by_list("age_group", AGE4.labels)))


LEADERBOARD_GENDERS = ["Male", "Female"]


def segment_leaderboards(top: DataFrame) -> DataFrame:
    """Six fixed Male/Female x AGE3 cells, each with its ranked users, and a shared chart maximum.

    ``top`` holds at most ``k`` rows per segment, so each cell's list is
    bounded by ``k``.  ``chart_max`` is 1.1 x the largest spend of all
    input rows (other genders included), 1000 when there are none.
    """
    spark = top.sparkSession
    cells = spark.createDataFrame([(g, a) for g in LEADERBOARD_GENDERS for a in AGE3.labels],
                                  "gender string, age_group string")
    entry = F.struct(F.col("spending_rank").cast("int").alias("spending_rank"),
                     F.col("user_id").cast("bigint").alias("user_id"),
                     F.col("total_spent").cast("decimal(22,2)").alias("total_spent"))
    lists = top.groupBy("gender", "age_group").agg(F.sort_array(F.collect_list(entry)).alias("users"))
    peak = top.agg(F.max("total_spent")).scalar()
    chart_max = F.coalesce(F.round(peak * F.lit(1.1).cast("decimal(2,1)"), 2),
                           F.lit(1000)).cast("decimal(24,2)")
    empty = F.array().cast("array<struct<spending_rank:int,user_id:bigint,total_spent:decimal(22,2)>>")
    return (F.broadcast(cells).join(lists, ["gender", "age_group"], "left")
            .select("gender", "age_group", F.coalesce("users", empty).alias("users"), chart_max.alias("chart_max"))
            .orderBy(order_by_list("gender", LEADERBOARD_GENDERS), "age_group"))


# --- DuckDB statements of the same results, used by the tests --------------
CREDIT_TIER_MATRIX_SQL = with_clean("""
, c AS (
  SELECT CASE WHEN current_age BETWEEN 18 AND 25 THEN '18-25' WHEN current_age BETWEEN 26 AND 39 THEN '26-39'
              WHEN current_age BETWEEN 40 AND 59 THEN '40-59' ELSE '60+' END AS age_group,
    CASE WHEN credit_score < 580 THEN 'poor' WHEN credit_score BETWEEN 580 AND 669 THEN 'fair'
         WHEN credit_score BETWEEN 670 AND 739 THEN 'good' WHEN credit_score BETWEEN 740 AND 799 THEN 'very_good'
         ELSE 'excellent' END AS tier
  FROM users),
a AS (SELECT * FROM (VALUES ('18-25'), ('26-39'), ('40-59'), ('60+')) t(age_group))
SELECT a.age_group, count(*) FILTER (WHERE tier = 'poor') AS poor, count(*) FILTER (WHERE tier = 'fair') AS fair,
  count(*) FILTER (WHERE tier = 'good') AS good, count(*) FILTER (WHERE tier = 'very_good') AS very_good,
  count(*) FILTER (WHERE tier = 'excellent') AS excellent
FROM a LEFT JOIN c USING (age_group) GROUP BY a.age_group
""")

SEGMENT_LEADERBOARDS_SQL = with_clean("""
, s AS (SELECT u.id AS user_id, u.gender,
          CASE WHEN current_age BETWEEN 18 AND 29 THEN '18-29' WHEN current_age BETWEEN 30 AND 49 THEN '30-49' ELSE '50+' END
            AS age_group, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spent
        FROM txc t JOIN users u ON u.id = t.client_id GROUP BY u.id, u.gender, u.current_age),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender, age_group ORDER BY total_spent DESC NULLS LAST, user_id)
                     AS INTEGER) AS spending_rank FROM s),
top AS (SELECT * FROM r WHERE spending_rank <= 10),
cells AS (SELECT * FROM (VALUES ('Male', '18-29'), ('Male', '30-49'), ('Male', '50+'), ('Female', '18-29'),
                               ('Female', '30-49'), ('Female', '50+')) t(gender, age_group)),
lists AS (SELECT gender, age_group,
            list({'spending_rank': spending_rank, 'user_id': user_id, 'total_spent': total_spent}
                 ORDER BY spending_rank) AS users
          FROM top GROUP BY gender, age_group)
SELECT c.gender, c.age_group, coalesce(l.users, []) AS users,
  CAST(coalesce(round((SELECT max(total_spent) FROM top) * 1.1, 2), 1000) AS DECIMAL(24,2)) AS chart_max
FROM cells c LEFT JOIN lists l ON l.gender = c.gender AND l.age_group = c.age_group
""")
