"""Jobs on ten transactions small enough to work out each result by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardlens.plans import anomaly, spending, trends

D = Decimal


@pytest.fixture(scope="module")
def tx(spark):
    # Made up for the test: a null amount, exactly 100, a refund, no February, no card, and an unknown card.
    rows = [(1, "2019-01-05", 10, "100", "10001"), (2, "2019-01-06", 10, None, None),
            (3, "2019-03-01", 10, "50", "10001"), (4, "2019-01-07", 20, "150", None),
            (5, "2019-03-02", 30, "600", "20002"), (6, "2019-03-03", 30, "-100", None),
            (7, "2019-03-04", 90, "800", None), (8, "2019-03-05", None, "999", None),
            (9, "2019-03-06", 77, "5", None), (10, "2019-01-08", 40, "150", None)]
    return spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(day), card, amount and D(amount), zip_code) for i, day, card, amount, zip_code in rows],
        "id long, date timestamp_ntz, card_id long, amount decimal(12,2), zip string")


@pytest.fixture(scope="module")
def cards(spark):
    return spark.createDataFrame(
        [(10, 1, "Visa", "Credit", "No"), (20, 2, "Amex", "Debit", "No"), (30, 3, "Visa", "Credit", "Yes"),
         (40, 3, "Mastercard", "Credit", "No"), (90, 9, "Discover", "Debit", None)],
        "id long, client_id long, card_brand string, card_type string, card_on_dark_web string")


@pytest.fixture(scope="module")
def users(spark):
    """Client 9 owns a card without being a user."""
    return spark.createDataFrame([(1, 17, "F"), (2, None, "M"), (3, 30, "F")], "id long, current_age int, gender string")


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_exactly_the_limit_is_not_large_but_at_least_it(tx, cards):
    assert [r.transaction_id for r in spending.large_transactions(tx, cards).collect()] == [7, 5, 4, 10]
    assert sorted(_rows(spending.brand_spend_at_least(tx, cards))) == [
        ("Amex", 1, D(150), D(150)), ("Discover", 1, D(800), D(800)), ("Mastercard", 1, D(150), D(150)),
        ("Visa", 2, D(700), D(350))]


def test_tied_brands_share_a_rank(tx, cards):
    assert sorted(_rows(spending.brand_spend_rank(tx, cards))) == [
        ("Amex", 1, D(150), 3), ("Discover", 1, D(800), 1), ("Mastercard", 1, D(150), 3), ("Visa", 5, D(650), 2)]


def test_minors_and_unknown_ages_fall_in_the_last_bracket(tx, cards, users):
    assert _rows(spending.spend_by_age_bracket(tx, cards, users)) == [
        ("25-34", "$650.00", "$216.67"), ("65+", "$300.00", "$100.00")]


def test_null_amounts_count_as_rows_but_not_in_means(tx, cards, users):
    assert _rows(spending.spend_by_gender(tx, cards, users)) == [("F", 6, D(800), D(160)), ("M", 1, D(150), D(150))]


def test_refunds_and_null_amounts_are_low_value(tx, cards):
    assert _rows(spending.size_tiers_by_card_type(tx, cards)) == [
        ("Credit", "High Value", 1, D(600), D(600)), ("Credit", "Medium Value", 2, D(250), D(125)),
        ("Credit", "Low Value", 3, D(-50), D(-25)),
        ("Debit", "High Value", 1, D(800), D(800)), ("Debit", "Medium Value", 1, D(150), D(150))]


def test_a_missing_month_leaves_no_change_to_report(tx, cards):
    assert _rows(trends.month_over_month(tx, cards)) == [
        ("2019-01", 4, 3, D(400), D("133.33"), None), ("2019-03", 4, 3, D(1350), D("337.50"), None)]


def test_gross_spend_counts_refunds_and_rows_without_a_card(tx):
    assert _rows(trends.monthly_gross_spend(tx)) == [("2019-01", D(400)), ("2019-03", D(2554))]


def test_months_without_flagged_cards_stay(tx, cards):
    assert _rows(trends.dark_web_card_activity(tx, cards)) == [
        ("2019-01", 0, D(0), 4, D(400), 0.0), ("2019-03", 2, D(500), 4, D(1350), pytest.approx(100 * 500 / 1350))]


def test_zip_reports_choose_before_they_look_up_places(spark, tx, cards):
    zips = spark.createDataFrame([("10001", "New York", "NY"), ("20002", "Washington", "DC")],
                                 "zip string, city string, state string")
    assert _rows(spending.top_zip_codes(tx, zips, k=1)) == [("Washington", "20002", "$600.00")]
    found = anomaly.outsized_transactions(tx, cards, zips, factor=2, k=1)
    assert [(r.trans_id, r.city) for r in found.collect()] == [(5, "Washington")]
