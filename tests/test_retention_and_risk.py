"""Cohorts, churn forecast, breach sources and limit usage on made-up rows computed by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from cardlens import jobs
from cardlens.plans.card_risk import breach_source_merchants, credit_limit_usage
from cardlens.plans.retention import churn_forecast, cohort_retention, fit_loss_curve, loss_probability

TX = "id long, date timestamp_ntz, card_id long, amount decimal(12,2), merchant_id long"
CARDS = "id long, client_id long, card_type string, credit_limit int, card_on_dark_web string"


@pytest.fixture(scope="module")
def cards(spark):
    rows = [(1, 10, "Credit", 100, "Yes"), (2, 10, "Debit", 100, "No"), (3, 11, "Credit", 50, None),
            (4, 12, "Credit", 0, "Yes"), (5, 13, "Credit", None, "No")]
    return spark.createDataFrame(rows, CARDS)


def transactions(spark, rows):
    made = [(i, date and dt.datetime.fromisoformat(date), card, amount and Decimal(amount), merchant)
            for i, (date, card, amount, merchant) in enumerate(rows)]
    return spark.createDataFrame(made, TX)


def test_cohorts_follow_clients_over_all_their_cards(spark, cards):
    tx = transactions(spark, [
        ("2013-12-31 23:59:00", 1, "5", 1), ("2014-02-01 00:00:00", 2, None, 1), ("2014-02-02 00:00:00", 1, "-5", 1),
        ("2013-12-01 00:00:00", 3, "5", 1), ("2014-01-05 00:00:00", 4, "5", 1), ("2014-02-05 00:00:00", 4, "5", 1),
        (None, 5, "5", 1), ("2013-01-01 00:00:00", None, "5", 1), ("2013-01-01 00:00:00", 99, "5", 1)])
    assert [tuple(r) for r in cohort_retention(tx, cards).collect()] == [
        ("2013-12", 0, 2, 2, 100.0), ("2013-12", 2, 2, 1, 50.0), ("2014-01", 0, 1, 1, 100.0), ("2014-01", 1, 1, 1, 100.0)]


def test_cohorts_add_up_to_the_active_clients_of_each_month(spark, sf001):
    by_month: dict[int, int] = {}
    for r in jobs.cohort_retention(spark, sf001).collect():
        year, month = map(int, r.cohort_month.split("-"))
        at = year * 12 + month - 1 + r.months_since
        by_month[at] = by_month.get(at, 0) + r.active_customers
    assert by_month == {int(r.month[:4]) * 12 + int(r.month[5:]) - 1: r.active_customers
                        for r in jobs.month_over_month(spark, sf001).collect()}


def test_breach_sources_count_each_card_once(spark, cards):
    tx = transactions(spark, [
        (None, 1, None, 7), ("2014-01-01 00:00:00", 1, "-5", 7), (None, 2, "1", 7), (None, 3, "1", 7), (None, 99, "1", 7),
        (None, 4, "1", 8), (None, 2, "1", 9), (None, None, "1", 8), (None, 1, "1", 6)])
    # Two of the four cards used anywhere are flagged.
    assert [tuple(r) for r in breach_source_merchants(tx, cards).collect()] == [
        (6, 1, 1, 1.0, 2.0), (8, 1, 1, 1.0, 2.0), (7, 3, 1, 1 / 3, 2 / 3)]


def test_limit_usage_nets_refunds_and_takes_the_earliest_peak(spark, cards):
    tx = transactions(spark, [
        ("2014-01-01 00:00:00", 1, "150", 1), ("2014-01-31 00:00:00", 1, "-50", 1), ("2014-03-01 00:00:00", 1, "100", 1),
        ("2014-02-01 00:00:00", 1, "20", 1), ("2014-01-01 00:00:00", 3, "-9", 1), ("2014-02-01 00:00:00", 3, "-10", 1),
        ("2014-01-01 00:00:00", 2, "999", 1), ("2014-01-01 00:00:00", 4, "999", 1), ("2014-01-01 00:00:00", 5, "9", 1),
        (None, 3, "999", 1), ("2015-01-01 00:00:00", 3, None, 1)])
    assert [tuple(r) for r in credit_limit_usage(tx, cards).collect()] == [
        (1, 10, 100, 3, 0, "2014-01", Decimal("100.00"), 1.0), (3, 11, 50, 2, 0, "2014-01", Decimal("-9.00"), -0.18)]


def test_loss_curve_recovers_known_odds():
    outcomes = [(d, 10_000, round(10_000 * loss_probability(-6, 1.2, d))) for d in range(0, 366, 5)]
    level, slope = fit_loss_curve(outcomes)
    assert abs(level + 6) < 0.1 and abs(slope - 1.2) < 0.03
    for odd in ([], [(3, 5, 0)], [(3, 5, 5)], [(0, 5, 0), (300, 5, 5)]):
        assert all(0 <= loss_probability(*fit_loss_curve(odd), d) <= 1 for d in (0, 365))


def test_forecast_learns_idle_time_and_ignores_the_future(spark):
    # Made-up clients: half stop for good at some day, the others pay every few weeks.
    pick, rows, day = random.Random(2), [], dt.date(2017, 1, 1)
    for client in range(400):
        stops = pick.randint(0, 1095) if client % 2 else 2000
        rows += [(f"{day + dt.timedelta(days=d)} 12:00:00", client, "1", 1)
                 for d in range(pick.randint(0, 20), min(stops, 1095), pick.randint(10, 30))]
    cards = spark.createDataFrame([(i, i, "Debit", 1, "No") for i in range(400)], CARDS)
    users = spark.createDataFrame([(i,) for i in range(399)], "id long")
    tx = transactions(spark, [*rows, (None, 1, "1", 1)])
    found = churn_forecast(tx, cards, users).collect()
    past = churn_forecast(tx.where("date < '2019-01-01'"), cards, users).collect()
    assert found == past and all(0 <= r.days_inactive <= 365 for r in found)
    later = {card for date, card, _, _ in rows if date[:4] == "2019"}
    listed = {r.client_id for r in found}
    assert listed == {card for date, card, _, _ in rows if "2018-12-31" >= date[:10] >= "2017-12-31"} - {399}
    assert abs(sum(r.churn_probability for r in found) / len(found) - len(listed - later) / len(listed)) < 0.1
    ordered = sorted(found, key=lambda r: r.days_inactive)
    assert ordered[0].churn_probability < 0.3 < 0.8 < ordered[-1].churn_probability
