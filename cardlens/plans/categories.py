"""Merchant categories: which ones clients buy from on the same day, and what each will take in next year.

A category is a description; codes that share one count as one category.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.calendar import month_index, month_text
from cardlens.plans.common import with_client
from cardlens.sources.tables import staged

#: Whole months before the forecast that its trend and shares are taken from.
LEARNT_MONTHS = 36


def _codes(mcc: DataFrame) -> DataFrame:
    return mcc.select(F.col("mcc_code").alias("mcc"), F.col("description").alias("category"))


def categories_bought_together(tx: DataFrame, cards: DataFrame, mcc: DataFrame) -> DataFrame:
    """Pairs of categories in one client's purchases of one day, by how much oftener than by chance.

    A basket is the set of categories that a client bought from on a day, with
    any card.  Equal baskets are counted before their pairs are formed, so pairs
    come from the kinds of basket, not from every client's day.  A basket
    cannot outgrow the category table.  Refunds are no purchases.
    """
    bought = (tx.where(F.col("card_id").isNotNull() & F.col("date").isNotNull() & (F.col("amount") > 0))
              .select("card_id", F.to_date("date").alias("day"), "mcc").distinct())
    kinds = (with_client(bought.join(_codes(mcc), "mcc"), cards).groupBy("client_id", "day")
             .agg(F.array_sort(F.collect_set("category")).alias("basket"))
             .groupBy("basket").agg(F.count(F.lit(1)).alias("baskets")))
    # Each category is also paired with itself, and nothing with nothing, to count single categories and all baskets.
    pairs = F.expr("concat(array(named_struct('a', string(null), 'b', string(null))), flatten(transform(basket, "
                   "(a, i) -> transform(slice(basket, i + 1, size(basket)), b -> named_struct('a', a, 'b', b)))))")
    counts = (kinds.select("baskets", F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b")
              .agg(F.sum("baskets").alias("n")))
    single = F.when(F.col("a") == F.col("b"), F.col("n"))
    # The windows see one row per pair of categories, however many baskets there are.
    everything = F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy())
    return (counts.select("a", "b", "n", F.max(single).over(Window.partitionBy("a")).alias("n_a"),
                          F.max(single).over(Window.partitionBy("b")).alias("n_b"), everything.alias("n_all"))
            .where(F.col("a") != F.col("b"))
            .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("baskets_together"),
                    F.col("n_a").alias("baskets_a"), F.col("n_b").alias("baskets_b"),
                    (F.col("n").cast("double") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b")))
                    .alias("lift"))
            .orderBy(F.desc("lift"), "category_a", "category_b"))


def category_spend_forecast(tx: DataFrame, mcc: DataFrame, as_of: str = "2018-12-31", months: int = 12) -> DataFrame:
    """Expected spend of each category in each of the ``months`` calendar months after ``as_of``.

    One category's months vary a lot by chance, all categories together far
    less.  So the total carries the trend, a constant rate of growth fitted to the last
    whole months, and a category gets its share of the total in those months.
    Categories last used before them are expected to take in nothing.  Later
    transactions are never read.
    """
    today = dt.date.fromisoformat(str(as_of))
    tomorrow = today + dt.timedelta(days=1)
    last = tomorrow.year * 12 + tomorrow.month - 2  # the last whole month
    known = tx.where((F.col("date") < F.lit(str(tomorrow)).cast("timestamp_ntz")) & F.col("amount").isNotNull())
    spend = staged(known.groupBy("mcc", month_index(month_text("date")).alias("month")).agg(F.sum("amount").alias("spend"))
                   .join(_codes(mcc), "mcc").groupBy("category", "month")
                   .agg(F.sum("spend").cast("double").alias("spend")), "category_months")
    learnt = F.col("month").between(last - LEARNT_MONTHS + 1, last)
    totals = spend.where(learnt).groupBy("month").agg(F.sum("spend").alias("spend")).where(F.col("spend") > 0)
    log, since = F.ln("spend"), (F.col("month") - last).cast("double")
    growth, level, mean, total = totals.agg(F.regr_slope(log, since), F.regr_intercept(log, since), F.avg(log),
                                            F.sum("spend")).first()
    if growth is None:  # a single month has a level but no trend
        growth, level = 0.0, mean
    after = range(today.year * 12 + today.month, today.year * 12 + today.month + months)
    expected = [(f"{m // 12:04d}-{m % 12 + 1:02d}", math.exp(level + growth * (m - last)) / total if total else 0.0)
                for m in after]
    ahead = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(e).alias("part")) for m, e in expected])
    taken = spend.groupBy("category").agg(F.coalesce(F.sum(F.when(learnt, F.col("spend"))), F.lit(0.0)).alias("taken"))
    return (taken.select("category", "taken", F.explode(ahead).alias("ahead"))
            .select("category", "ahead.month", (F.col("taken") * F.col("ahead.part")).alias("forecast_spend"))
            .orderBy("category", "month"))
