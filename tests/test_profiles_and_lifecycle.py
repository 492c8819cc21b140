"""Profile and churn jobs on five made-up users, with each result worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cardlens.plans import lifecycle, profile, spending


@pytest.fixture(scope="module")
def users(spark):
    # Means: income 2000, debt 625, score 675.
    rows = [(1, "F", 25, D(1000), D(500), 800), (2, "F", 26, D(3000), D(0), 579), (3, "M", 39, D(0), D(900), 580),
            (4, None, 60, D(2000), None, None), (5, "M", 17, D(4000), D(1100), 741)]
    return spark.createDataFrame(rows, "id long, gender string, current_age int, yearly_income decimal(12,2), "
                                       "total_debt decimal(12,2), credit_score int")


@pytest.fixture(scope="module")
def cards(spark):
    """One, two, four, five and no cards."""
    owners = [1, 2, 2, 3, 3, 3, 3, 4, 4, 4, 4, 4]
    return spark.createDataFrame(list(enumerate(owners)), "id long, client_id long")


@pytest.fixture(scope="module")
def detail(spark, users, cards):
    return lifecycle.churn_detail(payments(spark), cards, users)


def payments(spark):
    rows = [(0, "2019-12-31 23:59:00", "10.40"), (0, "2019-01-01 00:00:00", "0.10"), (1, "2019-10-01 12:00:00", "100"),
            (3, "2018-12-30 12:00:00", "-5"), (7, "2018-12-31 12:00:00", "300"), (8, "2018-01-01 12:00:00", None)]
    return spark.createDataFrame([(card, dt.datetime.fromisoformat(date), amount and D(amount)) for card, date, amount in rows],
                                 "card_id long, date timestamp_ntz, amount decimal(12,2)")


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_means_by_gender_and_credit_side(users):
    assert set(rows(profile.income_debt_by_gender(users))) == {
        ("F", D(2000), D(250)), ("M", D(2000), D(1000)), (None, D(2000), None)}
    assert rows(profile.debt_by_credit_side(users)) == [
        ("Above average credit score", D(800), D(771)), ("Below average credit score", D(450), D(580))]


def test_cells_of_age_and_credit_start_with_the_youngest(users):
    assert rows(profile.credit_tiers_by_age(users)) == [
        ("60+", "Very Good (740-799)", 1), ("18-25", "Excellent (800+)", 1), ("26-39", "Poor (<580)", 1),
        ("26-39", "Fair (580-669)", 1), ("60+", "Excellent (800+)", 1)]


def test_users_are_compared_with_the_means_of_all(users):
    assert rows(profile.risky_users(users)) == [(3, D(900), 580, D(0))]
    assert rows(profile.high_income_low_debt(users)) == [(2, D(3000), D(0), 579)]
    assert rows(profile.top_debt_to_income(users), "id", "debt_to_income_ratio") == [
        (1, D("0.5")), (5, D("0.275")), (2, D(0))]


def test_holdings_count_the_cards_actually_held(users, cards):
    assert rows(profile.holdings_by_credit_tier(users, cards)) == [
        ("High Holdings", "Good", 1, D(1100)), ("High Holdings", "Fair/Poor", 1, None),
        ("Medium Holdings", "Fair/Poor", 2, D(450)), ("Low Holdings", "Excellent", 1, D(500))]


def test_idle_days_decide_the_churn_band(spark, users, cards, detail):
    assert rows(detail, "client_id", "days_inactive", "activity_status", "lifetime_transactions", "lifetime_spend",
                "cards_used") == [(3, 366, "Churned", 1, D(-5), 1), (4, 365, "At Risk", 2, D(300), 2),
                                  (2, 91, "At Risk", 1, D(100), 1), (1, 0, "Active", 2, D(11), 1)]
    status = lifecycle.activity_status(payments(spark), cards, users)
    assert dict(rows(status, "client_id", "activity_status")) == {1: "Active", 2: "Cooling", 3: "Churned", 4: "At Risk"}


def test_churn_bands_are_summed_and_given_an_action(detail):
    assert rows(lifecycle.churn_summary(detail)) == [
        ("Active", 1, D(800), D(11)), ("At Risk", 2, D(579), D(400)), ("Churned", 1, D(580), D(-5))]
    plan = lifecycle.churn_action_plan(detail)
    assert rows(plan, "activity_status", "count", "total_spend", "avg_spend", "avg_credit", "share_pct") == [
        ("Churned", 1, D(-5), D(-5), D(580), 25.0), ("At Risk", 2, D(400), D(200), D(290), 50.0),
        ("Active", 1, D(11), D(11), D(800), 25.0)]
    assert rows(lifecycle.win_back_list(detail), "client_id") == [(4,), (2,)]


def test_frequent_low_spenders_lie_beyond_both_means(spark):
    summary = spark.createDataFrame([(2, 10, D(40)), (1, 10, D(50)), (3, 1, D(500)), (4, 7, D(10))],
                                    "id long, total_transactions long, total_spent decimal(22,2)")
    assert rows(spending.frequent_low_spenders(summary), "id", "avg_per_transaction") == [(1, D(5)), (2, D(4))]
