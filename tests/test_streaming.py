"""Streaming jobs: chunked arrival, repeats, late rows and restarts give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.plans import anomaly, normalize, trends
from cardlens.streaming import batches, ingest, monthly, rapid
from tests.compare import normalize_rows


def _chunks(spark, root, folder):
    """Split the raw rows into three arrival files; the last repeats some earlier rows."""
    raw = spark.read.parquet(f"{root}/transactions_data.parquet")
    ordered = raw.withColumn("_part", F.ntile(3).over(Window.orderBy(F.desc("id"))))
    for part in (1, 2, 3):
        chunk = ordered.where(F.col("_part") == part).drop("_part")
        if part == 3:
            chunk = chunk.unionByName(raw.orderBy("id").limit(50))
        chunk.coalesce(1).write.parquet(f"{folder}/incoming/part={part}")
    return raw


def _arrive(folder, part):
    src = f"{folder}/incoming/part={part}"
    dst = f"{folder}/arrived"
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dst, f"p{part}-{name}"))


def test_streams_survive_restarts(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cardlens-stream-")
    raw = _chunks(spark, sf0001, folder)
    cards = normalize.build_cards(spark.read.parquet(f"{sf0001}/cards_data.parquet"))
    table, ckpt = f"{folder}/tx", f"{folder}/ckpt"
    mtable, summary, mckpt = f"{folder}/mtx", f"{folder}/summary", f"{folder}/mckpt"
    rtable, alerts, rckpt = f"{folder}/rtx", f"{folder}/alerts", f"{folder}/rckpt"
    src = f"{folder}/arrived"
    for part in (1, 2, 3):  # newest ids first, so later chunks hold the late (older) rows
        _arrive(folder, part)
        # Each call is a fresh start of the query from its checkpoint.
        got = ingest.append_transactions_stream(spark, src, table, ckpt)
        got_monthly = monthly.monthly_summary_stream(spark, src, cards, mtable, summary, mckpt)
        got_alerts = rapid.rapid_transactions_stream(spark, src, rtable, alerts, rckpt)
    want = normalize.build_transactions(raw)
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())
    want_monthly = trends.monthly_totals(want, cards)
    assert normalize_rows(got_monthly.collect()) == normalize_rows(want_monthly.collect())
    want_alerts = anomaly.rapid_transactions(want)
    assert normalize_rows(got_alerts.collect()) == normalize_rows(want_alerts.collect())
    # Running again with nothing new changes nothing.
    again = ingest.append_transactions_stream(spark, src, table, ckpt)
    assert again.count() == want.count()


def test_streams_restart_after_a_stop_in_mid_write(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cardlens-stop-")
    raw = _chunks(spark, sf0001, folder)
    cards = normalize.build_cards(spark.read.parquet(f"{sf0001}/cards_data.parquet"))
    for part in (1, 2, 3):
        _arrive(folder, part)
    src, summary, alerts = f"{folder}/arrived", f"{folder}/summary", f"{folder}/alerts"
    # What a killed write leaves at each place: a full data file without the mark of a finished write.
    left = next(f"{src}/{name}" for name in os.listdir(src))
    for written in (f"{folder}/mtx", f"{summary}/deltas", f"{summary}/totals", f"{folder}/rtx", alerts):
        attempt = f"{written}/batch_id=0/attempt=stopped"
        os.makedirs(attempt)
        os.link(left, f"{attempt}/part-00000.parquet")
    got_monthly = monthly.monthly_summary_stream(spark, src, cards, f"{folder}/mtx", summary, f"{folder}/mckpt")
    got_alerts = rapid.rapid_transactions_stream(spark, src, f"{folder}/rtx", alerts, f"{folder}/rckpt")
    want = normalize.build_transactions(raw)
    assert ingest.read_stored(spark, f"{folder}/mtx").count() == want.count()
    assert normalize_rows(got_monthly.collect()) == normalize_rows(trends.monthly_totals(want, cards).collect())
    assert normalize_rows(got_alerts.collect()) == normalize_rows(anomaly.rapid_transactions(want).collect())


RAW_SCHEMA = ("id long, date timestamp_ntz, client_id long, card_id long, amount string, use_chip string, "
              "merchant_id long, merchant_city string, merchant_state string, zip string, mcc int, errors string")


def _raw(i, when, card, amount, merchant):
    # Made-up raw transaction for the test.
    return (i, when, 1, card, amount, "Chip Transaction", merchant, "Townsville", "ZZ", "12345.0", 5411, None)


def test_late_row_between_an_alert_pair_replaces_it(spark):
    t0 = dt.datetime(2019, 6, 1, 10, 0)
    first = [_raw(1, t0, 7, "$10.00", 1),
             _raw(2, t0 + dt.timedelta(seconds=90), 7, "$20.00", 2),        # alert against row 1
             _raw(3, t0, None, "$5.00", 4),
             _raw(4, t0 + dt.timedelta(seconds=30), None, "$6.00", 5)]     # alert on the null card
    late = [_raw(5, t0 + dt.timedelta(seconds=60), 7, "$15.00", 2),         # now row 2's previous: same merchant
            _raw(1, t0, 7, "$10.00", 1)]                                    # a repeat of row 1
    folder = tempfile.mkdtemp(prefix="cardlens-late-")
    src = f"{folder}/arrived"
    spark.createDataFrame(first, RAW_SCHEMA).coalesce(1).write.parquet(f"{src}/a")
    got1 = rapid.rapid_transactions_stream(spark, f"{src}/*", f"{folder}/tx", f"{folder}/alerts", f"{folder}/ck")
    assert sorted(r.id for r in got1.collect()) == [2, 4]
    spark.createDataFrame(late, RAW_SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    got2 = rapid.rapid_transactions_stream(spark, f"{src}/*", f"{folder}/tx", f"{folder}/alerts", f"{folder}/ck")
    everything = spark.createDataFrame(first + late, RAW_SCHEMA)
    want = anomaly.rapid_transactions(normalize.build_transactions(everything))
    assert normalize_rows(got2.collect()) == normalize_rows(want.collect())
    assert sorted(r.id for r in got2.collect()) == [4, 5]


def test_many_batches_are_merged_and_change_nothing(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MOST_BATCHES", 3)
    raw = spark.read.parquet(f"{sf0001}/transactions_data.parquet").where("id % 8 = 0")
    cards = normalize.build_cards(spark.read.parquet(f"{sf0001}/cards_data.parquet"))
    raw.repartition(8, "amount").write.parquet(f"{tmp_path}/arrived")  # late rows in every file
    table, summary, alerts = (f"{tmp_path}/{name}" for name in ("tx", "summary", "alerts"))
    # A merge that a stop left unfinished has no mark of success and is never read.
    (tmp_path / "tx" / "from=4" / "merged" / "attempt=0").mkdir(parents=True)

    def both(rows, batch_id):
        monthly._refresh_months(cards, summary)(rows, batch_id)
        rapid._refresh_alerts(table, alerts, "2013-01-01 00:00:00", "2019-12-31 23:59:59", 2)(rows, batch_id)

    ingest.run_ingest(spark, f"{tmp_path}/arrived", table, f"{tmp_path}/checkpoint", both, files_per_batch=1)
    want = normalize.build_transactions(raw)
    got = ingest.read_stored(spark, table).drop("month", "batch_id")
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())
    assert normalize_rows(monthly.current_summary(spark, summary).collect()) == normalize_rows(
        trends.monthly_totals(want, cards).collect())
    assert normalize_rows(rapid.current_alerts(spark, alerts).collect()) == normalize_rows(
        anomaly.rapid_alerts(want, "2013-01-01 00:00:00").collect())
    for root in (table, f"{summary}/deltas", f"{summary}/totals", alerts):
        stored = batches.published(spark, root)
        assert stored.start == 6 and sorted(stored.batches) == [6, 7] and 0 in stored and 8 not in stored
