"""Monthly totals kept current while transactions stream in.

Each micro-batch appends its new rows (see :mod:`cardlens.streaming.ingest`;
repeats are already gone), then:

1. writes its additive deltas, rows, amount sum and non-null amount count
   per ``(month, client)``, to ``deltas``;
2. rebuilds the totals of just the months it touched from the delta log of
   those months (partition-pruned), and appends them to
   ``totals``.

The exact count of active clients is the number of ``(month, client)``
groups, and the deltas are far smaller than the rows.  The current summary
keeps each month's row from the latest batch, so a late row updates its
own month, a repeated row changes nothing, and a replayed batch skips
whatever it already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.calendar import month_text
from cardlens.plans.common import SUM_TYPE, mean_2, with_client
from cardlens.streaming.batches import merge_batches, publish, published, read_published
from cardlens.streaming.ingest import FILES_PER_BATCH, run_ingest

DELTA_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("total", T.DecimalType(22, 2)), T.StructField("n_amount", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("month", T.StringType())])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("total_transactions", T.LongType()),
    T.StructField("active_customers", T.LongType()), T.StructField("total_spend", T.DecimalType(22, 2)),
    T.StructField("avg_transaction_size", T.DecimalType(16, 2)), T.StructField("batch_id", T.LongType())])


def month_client_deltas(rows: DataFrame, cards: DataFrame) -> DataFrame:
    """Rows, amount sum and non-null amount count per ``(month, client)`` of new rows."""
    per_card = (rows.where(F.col("date").isNotNull() & F.col("card_id").isNotNull())
                .groupBy(month_text("date").alias("month"), "card_id")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total"),
                     F.count("amount").alias("n_amount")))
    return (with_client(per_card, cards).groupBy("month", "client_id")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").cast(SUM_TYPE).alias("total"),
                 F.sum("n_amount").alias("n_amount")))


def totals_from_deltas(deltas: DataFrame) -> DataFrame:
    """Monthly totals from any number of delta batches."""
    per_client = deltas.groupBy("month", "client_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"), F.sum("n_amount").alias("n_amount"))
    agg = per_client.groupBy("month").agg(
        F.sum("n_rows").alias("total_transactions"), F.count(F.lit(1)).alias("active_customers"),
        F.sum("total").cast(SUM_TYPE).alias("total_spend"), F.sum("n_amount").alias("_n"))
    return agg.select("month", "total_transactions", "active_customers", "total_spend",
                      mean_2("total_spend", "_n").alias("avg_transaction_size"))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """One delta per month and client instead of one per batch."""
    return deltas.groupBy("month", "client_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").cast(SUM_TYPE).alias("total"),
        F.sum("n_amount").alias("n_amount"), F.max("batch_id").alias("batch_id"))


def _latest_totals(log: DataFrame) -> DataFrame:
    """Each month's row from the latest batch."""
    values = F.struct(*(c for c in log.columns if c != "month"))
    return log.groupBy("month").agg(F.max_by(values, "batch_id").alias("_r")).select("month", "_r.*")


def _refresh_months(cards: DataFrame, summary: str):
    root = summary.rstrip("/")

    def refresh(batch_rows: DataFrame, batch_id: int) -> None:
        spark = batch_rows.sparkSession
        deltas, totals = f"{root}/deltas", f"{root}/totals"
        if batch_id not in published(spark, deltas):
            merge_batches(spark, deltas, DELTA_SCHEMA, batch_id, "month", _sum_deltas)
            publish(month_client_deltas(batch_rows, cards), deltas, batch_id, "month")
        if batch_id in published(spark, totals):
            return
        # One value per calendar month in the batch: bounded by the calendar span.
        months = [r.month for r in read_published(spark, deltas, DELTA_SCHEMA, batch_id)
                  .select("month").distinct().collect()]
        log = read_published(spark, deltas, DELTA_SCHEMA).where(F.col("month").isin(months))
        merge_batches(spark, totals, SUMMARY_SCHEMA, batch_id, shorten=_latest_totals)
        publish(totals_from_deltas(log), totals, batch_id)

    return refresh


def current_summary(spark: SparkSession, summary: str) -> DataFrame:
    """Latest totals per month from the totals log."""
    log = read_published(spark, f"{summary.rstrip('/')}/totals", SUMMARY_SCHEMA)
    return _latest_totals(log).drop("batch_id").orderBy("month")


def monthly_summary_stream(spark: SparkSession, source: str, cards: DataFrame, table: str, summary: str,
                           checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream raw rows under ``source``, keep monthly totals current, return the totals."""
    run_ingest(spark, source, table, checkpoint, after=_refresh_months(cards, summary),
               files_per_batch=files_per_batch)
    return current_summary(spark, summary)
