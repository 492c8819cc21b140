"""Category baskets and forecast, stored monthly summaries and the published dashboard."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from cardlens import jobs
from cardlens.plans import summaries
from cardlens.plans.categories import categories_bought_together, category_spend_forecast
from cardlens.plans.context import CardTables
from cardlens.plans.dashboard import as_measures, publish
from cardlens.sources.tables import output_root, read_table

TX = "id long, date timestamp_ntz, card_id long, amount decimal(12,2), mcc int"


def transactions(spark, rows):
    made = [(i, date and dt.datetime.fromisoformat(date), card, amount and Decimal(amount), mcc)
            for i, (date, card, amount, mcc) in enumerate(rows)]
    return spark.createDataFrame(made, TX)


@pytest.fixture(scope="module")
def codes(spark):
    rows = [(1, "Bars"), (2, "Cafés"), (3, "Cafés"), (4, "bars"), (5, "Zoos")]
    return spark.createDataFrame(rows, "mcc_code int, description string")


@pytest.fixture(scope="module")
def cards(spark):
    return spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 12)], "id long, client_id long")


def test_baskets_join_a_clients_cards_and_codes_of_one_description(spark, cards, codes):
    tx = transactions(spark, [
        ("2019-01-01 00:00:00", 1, "5", 1), ("2019-01-01 23:59:00", 2, "5", 2), ("2019-01-01 12:00:00", 2, "5", 3),
        ("2019-01-01 12:00:00", 3, "5", 1), ("2019-01-02 12:00:00", 3, "5", 1), ("2019-01-02 13:00:00", 3, "5", 4),
        ("2019-01-03 13:00:00", 3, "5", 2), ("2019-01-03 13:00:00", 3, "-5", 5), ("2019-01-03 13:00:00", 3, None, 5),
        ("2019-01-03 13:00:00", 3, "5", 99), ("2019-01-03 13:00:00", 3, "5", None), (None, 3, "5", 5),
        ("2019-01-03 13:00:00", 99, "5", 5), ("2019-01-03 13:00:00", None, "5", 5)])
    # Four baskets: Bars and Cafés; Bars; Bars and bars; Cafés.
    assert [tuple(r) for r in categories_bought_together(tx, cards, codes).collect()] == [
        ("Bars", "bars", 1, 3, 1, 4 / 3), ("Bars", "Cafés", 1, 3, 2, 4 / 6)]
    assert categories_bought_together(tx.limit(0), cards, codes).count() == 0


def test_baskets_equal_a_count_in_plain_loops(spark, odd):
    t = CardTables.from_raw(spark, odd)
    owner = {r.id: r.client_id for r in t.cards.collect()}
    name = {r.mcc_code: r.description for r in t.merchant_categories.collect()}
    baskets = defaultdict(set)
    for r in t.transactions.collect():
        if r.date and (r.amount or 0) > 0 and r.card_id in owner and name.get(r.mcc) is not None:
            baskets[owner[r.card_id], r.date.date()].add(name[r.mcc])
    alone = Counter(c for b in baskets.values() for c in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    expected = {(a, b, n, alone[a], alone[b], round(n * len(baskets) / (alone[a] * alone[b]), 9))
                for (a, b), n in both.items()}
    found = jobs.categories_bought_together(spark, odd).collect()
    assert len(found) == len(expected) and {(*r[:5], round(r.lift, 9)) for r in found} == expected


def test_forecast_follows_steady_growth_and_ignores_later_rows(spark, codes):
    months = [f"{y}-{m:02d}-15 12:00:00" for y in (2016, 2017, 2018, 2019) for m in range(1, 13)]
    rows = [(date, None, f"{share * 1.02 ** i:.2f}", mcc) for i, date in enumerate(months)
            for mcc, share in ((1, 3000), (2, 600), (3, 400))]
    tx = transactions(spark, [*rows, ("2014-01-01 00:00:00", 1, "9", 5), ("2019-02-01 00:00:00", 1, "9", 4)])
    found = {(r.category, r.month): r.forecast_spend for r in category_spend_forecast(tx, codes).collect()}
    assert len(found) == 36 and {m for _, m in found} == {d[:7] for d in months[36:]}
    for i, date in enumerate(months[36:], 36):
        assert found["Bars", date[:7]] == pytest.approx(3000 * 1.02 ** i, rel=1e-3)
        assert found["Cafés", date[:7]] == pytest.approx(1000 * 1.02 ** i, rel=1e-3)
        assert found["Zoos", date[:7]] == 0
    past = category_spend_forecast(tx.where("date < '2019-01-01'"), codes).collect()
    assert {(r.category, r.month): r.forecast_spend for r in past} == found


@pytest.mark.parametrize("rows", [[], [("2018-12-31 23:59:00", 1, "5", 1)], [("2018-12-01 00:00:00", 1, "-5", 1)],
                                  [("2018-11-01 00:00:00", 1, "0.01", 1), ("2018-12-01 00:00:00", 1, "9999999", 2)]])
def test_forecast_of_short_histories_is_finite(spark, codes, rows):
    found = category_spend_forecast(transactions(spark, rows), codes).collect()
    assert len(found) == 12 * len(rows) and all(abs(r.forecast_spend) < 1e300 for r in found)


@pytest.mark.parametrize("year", [2016, 2017, 2018])
def test_forecast_beats_last_years_months(spark, sf001, year):
    t = CardTables.from_raw(spark, sf001)
    tx = t.transactions_with("date", "amount", "mcc")
    name = {r.mcc_code: r.description for r in t.merchant_categories.collect()}
    spend = defaultdict(float)
    for mcc, month, amount in tx.selectExpr("mcc", "date_format(date, 'yyyy-MM') m", "amount").where(
            "m IS NOT NULL AND amount IS NOT NULL").groupBy("mcc", "m").sum("amount").collect():
        spend[name.get(mcc), month] += float(amount)
    found = category_spend_forecast(tx, t.merchant_categories, as_of=f"{year}-12-31").collect()
    error = sum(abs(r.forecast_spend - spend[r.category, r.month]) for r in found)
    naive = sum(abs(spend[r.category, f"{year}{r.month[4:]}"] - spend[r.category, r.month]) for r in found)
    assert error < 0.9 * naive


def test_summaries_answer_any_span_and_replace_a_month(spark, cards):
    path = f"{output_root(spark)}/summaries-test/{dt.datetime.now().timestamp()}"
    tx = transactions(spark, [
        ("2018-12-05 00:00:00", 1, "10", 1), ("2019-01-05 00:00:00", 2, "20", 1), ("2019-01-06 00:00:00", 3, "30", 1),
        ("2019-03-06 00:00:00", 4, "-30", 1), ("2019-03-06 00:00:00", 99, "30", 1), (None, 1, "5", 1)])
    summaries.store_summaries(summaries.summarise_months(tx.where("date < '2019-03-01'"), cards), path)
    stored = summaries.read_summaries(spark, path)
    assert [tuple(r) for r in summaries.activity_of_spans(stored).collect()] == [
        ("2018-01", "2018-12", 1, 1, 10.0), ("2019-01", "2019-01", 2, 2, 20.0)]
    summaries.store_summaries(summaries.summarise_months(tx.where("date >= '2019-03-01'"), cards), path)
    again = tx.where("date >= '2019-01-01' AND date < '2019-02-01' AND card_id = 2")
    summaries.store_summaries(summaries.summarise_months(again, cards), path)
    spans = spark.createDataFrame([("2018-12", "2019-01"), ("2019-02", "2019-04"), ("2019-02", "2019-02"),
                                   ("2019-03", "2019-01")], "first_month string, last_month string")
    assert [tuple(r) for r in summaries.activity_of_spans(summaries.read_summaries(spark, path), spans).collect()] == [
        ("2018-12", "2019-01", 2, 1, 10.0), ("2019-02", "2019-04", 1, 1, None)]


def test_summaries_stay_close_to_exact_figures(spark, sf001):
    t = CardTables.from_raw(spark, sf001)
    owner = {r.id: r.client_id for r in t.cards.collect()}
    rows = [(r.date, owner[r.card_id], float(r.amount or 0)) for r in
            t.transactions_with("date", "card_id", "amount").collect() if r.date and r.card_id in owner]
    found = jobs.stored_activity_summaries(spark, sf001).collect()
    assert {r.month for r in found} == {f"{d:%Y-%m}" for d, _, _ in rows}
    for r in found[11::12] + found[:3]:
        span = [x for x in rows if r.month[:4] == f"{x[0]:%Y}" and f"{x[0]:%Y-%m}" <= r.month]
        paid = [a for _, _, a in span if a > 0]
        assert r.total_transactions == len(span)
        exact = len({c for _, c, _ in span})
        assert abs(r.approx_customers - exact) <= 0.03 * exact
        low, high = statistics.quantiles(paid, n=100)[46], statistics.quantiles(paid, n=100)[52]
        assert low <= r.median_payment <= high


def test_measures_keep_nulls_and_name_missing_keys(spark):
    made = spark.createDataFrame([("a", None, 1, None), (None, 2, None, "x")], "k string, j int, n int, t string")
    assert sorted(map(tuple, as_measures(made, "s", ["k", "j"]).collect()), key=str) == [
        ("s", "a | none", "n", 1.0, None), ("s", "a | none", "t", None, None),
        ("s", "none | 2", "n", None, None), ("s", "none | 2", "t", None, "x")]


def test_dashboard_is_one_edition_that_replaces_the_last(spark, sf0001):
    t = CardTables.from_raw(spark, sf0001)
    path = f"{output_root(spark)}/dashboard-test/{dt.datetime.now().timestamp()}"
    args = (t.transactions, t.cards, t.users, t.merchant_categories, path)
    first = publish(*args).collect()
    assert sorted(first, key=str) == sorted(publish(*args).collect(), key=str)
    assert len({(r.section, r.item, r.measure) for r in first}) == len(first) and len({r.section for r in first}) == 9
    spend = {r.item: r.number for r in first if r.section == "monthly_gross_spend"}
    assert spend == {r.month: float(r.total_spending) for r in jobs.monthly_gross_spend(spark, sf0001).collect()}
    kpis = jobs.yearly_kpis(spark, sf0001).first()
    assert [r.label for r in first if r.measure == "peak_month"] == [kpis.peak_month]
    publish(t.transactions.limit(0), *args[1:])
    assert "monthly_gross_spend" not in {r.section for r in read_table(spark, path).collect()}
