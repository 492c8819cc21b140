"""Who stays: cohorts of clients followed by month, and the chance that an active client leaves.

Both jobs ask whether clients were active, not how often, so repeated raw rows
change nothing and need no de-duplication before the first aggregate.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.calendar import month_index, month_text
from cardlens.plans.common import with_client

#: Days without a transaction after which a client counts as lost.
LOST_AFTER = 365


def cohort_retention(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Clients of each starting month who are active in that month and in every later one.

    A client starts in the month of its first dated transaction on any card.
    ``active_customers`` of one calendar month add up over the cohorts to the
    month's active clients.  Months without an active client of a cohort have
    no row.  A client's months are bounded by the calendar, so they are
    gathered per client and no other shuffle carries client rows.
    """
    month = month_index(month_text("date"))
    used = tx.where(F.col("date").isNotNull() & F.col("card_id").isNotNull()).select("card_id", month.alias("month"))
    clients = (with_client(used.distinct(), cards).groupBy("client_id")
               .agg(F.collect_set("month").alias("months"), F.min("month").alias("first")))
    active = (clients.select("first", F.explode("months").alias("month")).groupBy("first", "month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    since = (F.col("month") - F.col("first")).cast("int")
    size = F.max(F.when(since == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    text = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1)
    return (active.select(text.alias("cohort_month"), since.alias("months_since"), size.alias("cohort_size"),
                          "active_customers")
            .withColumn("retention_pct", F.col("active_customers") / F.col("cohort_size") * 100)
            .orderBy("cohort_month", "months_since"))


def fit_loss_curve(outcomes: list[tuple[int, int, int]]) -> tuple[float, float]:
    """Level and slope of the log-odds of loss over ``log(1 + days idle)``.

    ``outcomes`` holds (days idle, clients, lost ones).  Maximum likelihood by
    Newton steps; a faint pull towards even odds and no slope keeps the curve
    finite when all or none were lost.
    """
    pull, level, slope = 1e-3, 0.0, 0.0
    for _ in range(50):
        g0, g1, h00, h01, h11 = -pull * level, -pull * slope, pull, 0.0, pull
        for days, clients, lost in outcomes:
            x = math.log1p(days)
            p = loss_probability(level, slope, days)
            g0, g1 = g0 + lost - clients * p, g1 + (lost - clients * p) * x
            w = clients * p * (1 - p)
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        det = h00 * h11 - h01 * h01
        steps = [(h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det]
        size = max(map(abs, steps))
        level, slope = (v + s / max(1.0, size) for v, s in zip((level, slope), steps))
        if size < 1e-9:
            break
    return level, slope


def loss_probability(level: float, slope: float, days: int) -> float:
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, level + slope * math.log1p(days)))))


def churn_forecast(tx: DataFrame, cards: DataFrame, users: DataFrame, as_of: str = "2018-12-31") -> DataFrame:
    """For each user active in the year up to ``as_of``, the chance of no transaction in the year after.

    The chance depends on how long a client has been idle.  How, is learned from
    the year before: clients active a year before ``as_of``, by their idle days
    then, and whether they have come back by ``as_of``.  Later transactions are
    never read.  Only one row per number of idle days reaches the driver, at
    most 366, however many clients there are.
    """
    today = dt.date.fromisoformat(str(as_of))
    before = today - dt.timedelta(days=LOST_AFTER)
    known = tx.where((F.col("date") < F.lit(str(today + dt.timedelta(days=1))).cast("timestamp_ntz"))
                     & F.col("card_id").isNotNull())
    earlier = F.col("date") < F.lit(str(before + dt.timedelta(days=1))).cast("timestamp_ntz")
    per_card = known.groupBy("card_id").agg(F.max("date").alias("last"), F.max(F.when(earlier, F.col("date"))).alias("then"))
    clients = (with_client(per_card, cards).groupBy("client_id")
               .agg(F.to_date(F.max("last")).alias("last"), F.to_date(F.max("then")).alias("then"))
               .join(users.select(F.col("id").alias("client_id")), "client_id", "left_semi"))
    idle_then = F.datediff(F.lit(before), "then")
    outcomes = (clients.where(idle_then <= LOST_AFTER).groupBy(idle_then.alias("days"))
                .agg(F.count(F.lit(1)), F.count_if(F.col("last") == F.col("then"))).collect())
    level, slope = fit_loss_curve([tuple(r) for r in outcomes])
    days = F.datediff(F.lit(today), "last")
    odds = F.lit(level) + F.lit(slope) * F.log1p("days_inactive")
    return (clients.select("client_id", days.alias("days_inactive")).where(F.col("days_inactive") <= LOST_AFTER)
            .withColumn("churn_probability", 1 / (1 + F.exp(-odds)))
            .orderBy(F.desc("churn_probability"), "client_id"))
