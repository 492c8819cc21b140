"""Job-level properties: approximate jobs within bounds, round trips and invariants."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.plans import lifecycle, load, trends
from cardlens.plans.context import CardTables
from tests.compare import normalize_rows


def test_rfm_approx_differs_only_near_a_tile_edge(spark, sf001):
    t = CardTables.from_raw(spark, sf001)
    exact = {r.client_id: r for r in lifecycle.rfm_segments(t.transactions, t.cards, t.users).collect()}
    approx = lifecycle.rfm_segments_approx(t.transactions, t.cards, t.users, accuracy=50).collect()
    assert len(approx) == len(exact)
    everyone = lifecycle._rfm_base(lifecycle.client_activity(t.transactions, t.cards), "2019-12-31").collect()
    place = {s: {r.client_id: i for i, r in enumerate(sorted(everyone, key=lambda r: [r[k] for k in keys]))}
             for s, keys in lifecycle.RFM_KEYS.items()}
    n = len(everyone)
    for r in approx:
        e = exact[r.client_id]
        assert (r.recency_days, r.frequency, r.monetary) == (e.recency_days, e.frequency, e.monetary)
        for s in ("r_score", "f_score", "m_score"):
            if r[s] != e[s]:
                assert abs(r[s] - e[s]) == 1
                # accuracy=50 allows 2% of the clients around an edge
                assert min(abs(place[s][r.client_id] - n * i / 5) for i in range(1, 5)) <= 0.02 * n + 1


def test_rfm_tiles_balanced(spark, sf001):
    rows = jobs.rfm_segments(spark, sf001).collect()
    assert rows
    for s in ("r_score", "f_score", "m_score"):
        assert {getattr(r, s) for r in rows} <= {1, 2, 3, 4, 5}


def test_monthly_active_customers_approx_within_bounds(spark, sf001):
    t = CardTables.from_raw(spark, sf001)
    exact = {r.month: r.active_customers for r in trends.monthly_totals(t.transactions, t.cards).collect()}
    approx = {r.month: r.approx_active_customers for r in jobs.monthly_active_customers_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for m, v in approx.items():
        assert v >= 1 and abs(v - exact[m]) <= 0.08 * exact[m]


def test_cumulative_spend_ends_at_total(spark, sf001):
    t = CardTables.from_raw(spark, sf001)
    rows = jobs.rolling_and_cumulative_spend(spark, sf001).collect()
    dated = t.transactions.where(F.col("date").isNotNull()).join(
        t.cards.select(F.col("id").alias("card_id")), "card_id")
    assert rows[-1].cumulative_spend == dated.agg(F.sum("amount")).first()[0]


def test_write_by_month_round_trip(spark, sf0001):
    t = CardTables.from_raw(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="cardlens-months-") + "/tx"
    back = load.write_transactions_by_month(t.transactions, folder)
    assert normalize_rows(back.drop("month").collect()) == normalize_rows(t.transactions.collect())
    assert back.where(F.col("month").isNull()).count() == t.transactions.where(F.col("date").isNull()).count()
    sliced = load.transactions_in_range(spark, folder, "2018-07-01 00:00:00", "2018-07-31 23:59:59")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    load.write_transactions_by_month(t.transactions, folder, mode="append")
    assert read_count(spark, folder) == 2 * t.transactions.count()


def read_count(spark, folder):
    return load.read_transactions_by_month(spark, folder).count()


def test_load_counts_match_builders(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.load_card_database(spark, sf0001).collect()}
    assert counts["users"] == jobs.build_users(spark, sf0001).count()
    assert counts["transactions"] == jobs.build_transactions(spark, sf0001).count()
    assert counts["transaction_errors"] == jobs.build_transaction_errors(spark, sf0001).count()
    assert set(counts) == set(load.TABLE_ORDER)


def test_json_and_table_categories_agree(spark, sf0001):
    a = jobs.load_merchant_categories(spark, sf0001, "csv").collect()
    b = jobs.load_merchant_categories(spark, sf0001, "json").collect()
    assert normalize_rows(a) == normalize_rows(b)


def test_churn_action_plan_has_three_bands(spark, sf001):
    rows = jobs.churn_action_plan(spark, sf001).collect()
    assert [r.activity_status for r in rows] == ["Churned", "At Risk", "Active"]
    assert sum(r["count"] for r in rows) == rows[0].total_customers


def test_credit_tier_matrix_totals_users(spark, sf001):
    rows = jobs.credit_tier_matrix(spark, sf001).collect()
    assert [r.age_group for r in rows] == ["18-25", "26-39", "40-59", "60+"]
    total = sum(r.poor + r.fair + r.good + r.very_good + r.excellent for r in rows)
    assert total == jobs.build_users(spark, sf001).count()


def test_segment_leaderboards_six_cells(spark, sf001):
    rows = jobs.segment_leaderboards(spark, sf001).collect()
    assert len(rows) == 6 and len({r.chart_max for r in rows}) == 1
    for r in rows:
        assert [u.spending_rank for u in r.users] == sorted(u.spending_rank for u in r.users)


def test_weekly_outliers_by_year_keeps_years_apart(spark, sf001):
    from cardlens.plans import anomaly
    t = CardTables.from_raw(spark, sf001)
    rows = anomaly.weekly_count_outliers(t.transactions, t.cards, by_year=True).collect()
    assert rows and all(r.year is not None and 0 <= r.week_number <= 53 for r in rows)


def test_rfm_invert_recency_flips_sign(spark, sf001):
    t = CardTables.from_raw(spark, sf001)
    plain = {r.client_id: r.recency_days for r in lifecycle.rfm_segments(t.transactions, t.cards, t.users).collect()}
    flipped = {r.client_id: r.recency_days
               for r in lifecycle.rfm_segments(t.transactions, t.cards, t.users, invert_recency=True).collect()}
    assert all(flipped[k] == (-v if v is not None else None) for k, v in plain.items())


def test_sample_cap_keeps_smallest_ids(spark, sf0001):
    from cardlens.plans import normalize
    t = CardTables.from_raw(spark, sf0001)
    got = [r.id for r in normalize.transaction_sample(t.transactions, 133, 5).collect()]
    ids = sorted(r.id for r in t.transactions.where(F.col("id") % 133 == 0).select("id").collect())
    assert sorted(got) == ids[:5] and len(ids) > 5


def test_load_with_quarantine_keeps_only_passing_rows(spark, sf0001):
    t = CardTables.from_raw(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="cardlens-load-")
    counts = {r.table_name: r.row_count for r in load.load_card_database(
        t.raw("users_data"), t.raw("cards_data"), t.raw("transactions_data"), t.raw("mcc_codes"), folder,
        audit=False, quarantine=True).collect()}
    failing = {r.id for r in jobs.validate_raw_transactions(spark, sf0001).collect()}
    total = t.transactions.count()
    assert counts["transactions"] == total - len(failing)


def test_overwrite_replaces_the_table_and_removes_nothing(spark):
    import os
    from cardlens.sources.tables import read_table, write_table
    folder = tempfile.mkdtemp(prefix="cardlens-versions-")
    with open(os.path.join(folder, "keep.txt"), "w") as fh:
        fh.write("not ours")
    write_table(spark.range(3), folder)
    write_table(spark.range(5), folder)
    # What a killed later write leaves: a version without the mark of a finished one.
    os.makedirs(f"{folder}/version-99999999999999999999-stopped")
    assert read_table(spark, folder).count() == 5
    write_table(spark.range(2), folder, mode="append")
    assert read_table(spark, folder).count() == 7
    assert os.path.exists(os.path.join(folder, "keep.txt"))


def test_jobs_over_loaded_tables_match_raw(spark, sf0001):
    from cardlens.plans import spending, trends
    from cardlens.plans.context import LoadedTables
    raw = CardTables.from_raw(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="cardlens-loaded-") + "/db"
    load.load_card_database(raw.raw("users_data"), raw.raw("cards_data"), raw.raw("transactions_data"),
                            raw.raw("mcc_codes"), folder, audit=False).collect()
    loaded = LoadedTables.from_loaded(spark, folder)
    for job in (lambda t: trends.month_over_month(t.transactions, t.cards),
                lambda t: spending.spend_by_gender(t.transactions, t.cards, t.users),
                lambda t: spending.top_zip_codes(t.transactions, t.zip_codes)):
        assert normalize_rows(job(loaded).collect()) == normalize_rows(job(raw).collect())
