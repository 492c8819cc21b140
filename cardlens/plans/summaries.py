"""Small stored summaries, one per month, that answer questions about any span of months.

A month's summary holds its row count and two sketches: one of the clients who
were active and one of what they paid.  Sketches merge, so a span of months is
answered from a few kilobytes a month, and a client active in several of its
months still counts once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.calendar import month_index, month_text
from cardlens.plans.common import with_client
from cardlens.sources.tables import read_table, write_table

#: 2^14 registers: the standard error of a client count is about 0.8%.
CLIENT_BITS = 14
#: Values a payment sketch keeps per level: ranks are off by less than 1%.
PAYMENT_VALUES = 800

SUMMARY_COLUMNS = ["month", "total_transactions", "clients", "payments"]


def summarise_months(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """One summary for each month of ``tx``; rows without a date or a known card take no part.

    Both sketches are partial aggregates, so a month with a third of all rows
    reaches its last task as one sketch per earlier task.
    """
    paid = F.when(F.col("amount") > 0, F.col("amount").cast("double"))
    return (with_client(tx.where(F.col("date").isNotNull()), cards)
            .groupBy(month_text("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.hll_sketch_agg("client_id", CLIENT_BITS).alias("clients"),
                 F.kll_sketch_agg_double(paid, PAYMENT_VALUES).alias("payments")))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Add months to the table of summaries at ``path``; a month that is there already is replaced.

    Other months are neither read nor written.
    """
    write_table(summaries.withColumn("stored_at", F.lit(time.time_ns())).repartition(1), path, "append")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summary last stored for each month."""
    latest = F.max_by(F.struct(*SUMMARY_COLUMNS), "stored_at").alias("latest")
    return read_table(spark, path).groupBy("month").agg(latest).select("latest.*")


def year_to_date(summaries: DataFrame) -> DataFrame:
    """For each month of ``summaries``, the span from January of its year to that month."""
    return summaries.select(F.concat(F.substring("month", 1, 4), F.lit("-01")).alias("first_month"),
                            F.col("month").alias("last_month"))


def activity_of_spans(summaries: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Transactions, clients and median payment of spans of months, from summaries alone.

    ``spans`` has ``first_month`` and ``last_month`` (``yyyy-MM``, both included);
    by default :func:`year_to_date`.  Each result is named by both; spans without
    a transaction have no row.  The count of transactions is exact, that of
    clients and the median are estimates.  The median is null when nothing
    was paid.
    """
    spans = year_to_date(summaries) if spans is None else spans
    months = F.sequence(month_index("first_month"), month_index("last_month"))
    wanted = (spans.distinct().where(F.col("first_month") <= F.col("last_month"))
              .select("first_month", "last_month", F.explode(months).alias("_month")))
    merged = (wanted.join(summaries.withColumn("_month", month_index("month")), "_month")
              .groupBy("first_month", "last_month")
              .agg(F.sum("total_transactions").alias("total_transactions"),
                   F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_customers"),
                   F.kll_merge_agg_double("payments").alias("_payments")))
    median = F.when(F.kll_sketch_get_n_double("_payments") > 0,
                    F.kll_sketch_get_quantile_double("_payments", F.lit(0.5)))
    return (merged.select("first_month", "last_month", "total_transactions", "approx_customers",
                          median.alias("median_payment"))
            .orderBy("last_month", "first_month"))
