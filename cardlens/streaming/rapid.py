"""Rapid-use alerts kept correct while transactions stream in, late rows included.

An alert compares a row with the card's previous kept row and needs a gap
under ``minutes``.  So an arriving row ``x`` at time ``t`` can change the
alert of only two kinds of row: ``x`` itself, and rows of the same card in
``[t, t + minutes)`` whose previous row ``x`` may now be.  The previous row
of any such row lies in ``[t - minutes, t + minutes]``.  Each micro-batch therefore:

1. appends its new rows (:mod:`cardlens.streaming.ingest`);
2. finds the stored kept rows of the same card within ``minutes`` of each
   new row, as an equi-join on (card, time bucket) against the new rows
   spread over their neighbouring buckets, which is a range join without a
   cross product;
3. re-evaluates the alert of every row in ``[t, t + minutes)`` from those
   candidates;
4. appends the evaluations to a log, a batch at a time.

The current alerts are the latest evaluation of each row that is an alert.
Work per batch grows with the rows near the new ones, not with the table,
and replays rewrite nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.plans.anomaly import rapid_alerts
from cardlens.functions.calendar import month_text
from cardlens.streaming.batches import merge_batches, publish, published, read_published
from cardlens.streaming.ingest import FILES_PER_BATCH, read_stored, run_ingest


ALERT_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("id", T.LongType()), ("card_id", T.LongType()), ("current_merchant_id", T.LongType()),
    ("current_trans_time", T.TimestampNTZType()), ("prev_trans_time", T.TimestampNTZType()),
    ("current_amount", T.DecimalType(12, 2)), ("prev_amount", T.DecimalType(12, 2)),
    ("amount_diff", T.DecimalType(13, 2)), ("is_alert", T.BooleanType()), ("batch_id", T.LongType()))])


def _seconds(c: str) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, free of any session time zone."""
    col = F.col(c)
    return (F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col))


def _kept(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where((F.col("amount") > 0)
                    & F.col("date").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def _card_key(prefix: str = "") -> list[Column]:
    """Null-safe equi-join key for card ids: a null card is one card."""
    return [F.col("card_id").isNull().alias(f"{prefix}_null"), F.coalesce("card_id", F.lit(0)).alias(f"{prefix}_card")]


def _refresh_alerts(table: str, alerts: str, start: str, end: str, minutes: int):
    width = int(minutes * 60)

    def refresh(batch_rows: DataFrame, batch_id: int) -> None:
        spark = batch_rows.sparkSession
        if batch_id in published(spark, alerts):
            return
        arrived = (_kept(batch_rows, start, end)
                   .select(*_card_key("n"), _seconds("date").alias("_t"))
                   .withColumn("_bucket", F.floor(F.col("_t") / width))
                   .withColumn("_bucket", F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"),
                                                            F.col("_bucket") + 1))))
        # Rows near an arrival lie in its month or, across a month's end, the next one.
        step = F.expr(f"INTERVAL '{width}' SECOND")
        around = F.array(*(month_text(d) for d in (F.col("date") - step, F.col("date"), F.col("date") + step)))
        months = [r.m for r in _kept(batch_rows, start, end).select(F.explode(around).alias("m")).distinct().collect()]
        stored = _kept(read_stored(spark, table).where(F.col("month").isin(months)), start, end)
        stored = stored.select("id", "card_id", "merchant_id", "date", "amount", *_card_key("s"),
                               _seconds("date").alias("_s"))
        stored = stored.withColumn("_bucket", F.floor(F.col("_s") / width))
        near = stored.join(arrived, (stored["s_null"] == arrived["n_null"]) & (stored["s_card"] == arrived["n_card"])
                           & (stored["_bucket"] == arrived["_bucket"]))
        near = near.where(F.abs(F.col("_s") - F.col("_t")) <= width)
        # Rows whose alert the arrivals can change: at or after an arrival, less than `width` later.
        flagged = near.select("id", ((F.col("_s") >= F.col("_t")) & (F.col("_s") - F.col("_t") < width)).alias("_target"))
        targets = flagged.groupBy("id").agg(F.max("_target").alias("_target")).where("_target").select("id")
        candidates = near.select("id", "card_id", "merchant_id", "date", "amount").distinct()
        found = rapid_alerts(candidates, start, end, minutes)
        evaluated = (candidates.join(targets, "id", "left_semi").select("id", "card_id")
                     .join(found.drop("card_id"), "id", "left")
                     .withColumn("is_alert", F.col("current_trans_time").isNotNull()))
        merge_batches(spark, alerts, ALERT_SCHEMA, batch_id, shorten=_latest_evaluations)
        publish(evaluated, alerts, batch_id)

    return refresh


def _latest_evaluations(log: DataFrame) -> DataFrame:
    """Each row's latest evaluation."""
    values = F.struct(*(c for c in log.columns if c != "id"))
    return log.groupBy("id").agg(F.max_by(values, "batch_id").alias("_e")).select("id", "_e.*")


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Alerts standing after the latest evaluation of each row."""
    log = read_published(spark, alerts, ALERT_SCHEMA)
    return (_latest_evaluations(log).where(F.col("is_alert"))
            .select("id", "card_id", "current_merchant_id", "current_trans_time", "prev_trans_time",
                    "current_amount", "prev_amount", "amount_diff"))


def rapid_transactions_stream(spark: SparkSession, source: str, table: str, alerts: str, checkpoint: str,
                              start: str = "2019-01-01 00:00:00", end: str = "2019-12-31 23:59:59",
                              minutes: int = 2, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream raw rows under ``source``, keep rapid-use alerts current, return them."""
    run_ingest(spark, source, table, checkpoint, after=_refresh_alerts(table, alerts, start, end, minutes),
               files_per_batch=files_per_batch)
    return current_alerts(spark, alerts).orderBy("card_id", "current_trans_time", "id")
