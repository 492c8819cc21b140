"""Audits find violations planted in small hand-built raw tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cardlens import jobs
from cardlens.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def planted(spark):
    """A raw folder of made-up customers, cards, categories and transactions, each with one flaw."""
    root = tempfile.mkdtemp(prefix="cardlens-planted-")
    users = [
        (1, 30, 65, 1990, 1, "Female", "1 Elm St", "10.00", "20.00", "$100", "$1,000", "$10", 700, 1),
        (1, 30, 65, 1990, 1, "Female", "1 Elm St", "10.00", "20.00", "$100", "$1,000", "$10", 700, 1),  # copy
        (2, 40, 65, 1980, 2, "Male", "x" * 301, "10.00", "20.00", "$100", "abc", "$0", 650, 2),  # long address
        (3, 50, 65, 1970, 3, "Male", "2 Oak St", "10.00", "20.00", "$100", "$5", "$0", None, 1),  # same coords
    ]
    cards = [
        (10, 1, "Visa", "Credit", 4000000000000001, "01/2020", 123, "YES", 1, "$100", "01/2010", 2015, "No"),
        (11, 2, "Diners", "Debit", 4000000000000002, "01/2020", 124, "NO", 1, "$100", "01/2010", 2015, "No"),
        (12, 99, " visa ", "Credit", 4000000000000003, "01/2020", 125, "YES", 1, "$100", "01/2010", 2015, "No"),
    ]
    t = dt.datetime(2019, 5, 1, 12, 0)
    tx = [
        (100, t, 1, 10, "$5.00", "Chip Transaction", 7, "Town", "AA", "12345.0", 5411, None),
        (101, t, 1, 10, "$6.00", "Tap", 7, "Town", "AA", "12345", 5411, "Bad PIN, Bad PIN,  Odd Label "),
        (102, t, 2, 77, "$7.00", "Swipe Transaction", 8, "City", "BB", "12345", 9999, None),
        (102, t, 2, 77, "$7.00", "Swipe Transaction", 8, "City", "BB", "12345", 9999, None),  # copy
    ]
    mcc = [("5411", "Grocery"), ("9999 ", "Other")]
    spark.createDataFrame(users, RAW_SCHEMAS["users_data"]).write.parquet(f"{root}/users_data.parquet")
    spark.createDataFrame(cards, RAW_SCHEMAS["cards_data"]).write.parquet(f"{root}/cards_data.parquet")
    spark.createDataFrame(tx, RAW_SCHEMAS["transactions_data"]).write.parquet(f"{root}/transactions_data.parquet")
    spark.createDataFrame(mcc, RAW_SCHEMAS["mcc_codes"]).write.parquet(f"{root}/mcc_codes.parquet")
    return root


def test_primary_keys(spark, planted):
    got = {(r.table_name, r.key_value, r.row_count) for r in jobs.audit_primary_keys(spark, planted).collect()}
    assert got == {("users_data", "1", 2), ("transactions_data", "102", 2)}


def test_foreign_keys(spark, planted):
    got = {tuple(r) for r in jobs.audit_foreign_keys(spark, planted).collect()}
    assert got == {("cards_data", 12, "client_id", "99"), ("transactions_data", 102, "card_id", "77")}


def test_domains(spark, planted):
    got = {(r.table_name, r.column_name, r.value, r.row_count) for r in jobs.audit_domains(spark, planted).collect()}
    assert got == {
        ("users_data", "address", "x" * 301, 1),
        ("cards_data", "card_brand", "Diners", 1),
        ("transactions_data", "use_chip", "Tap", 1),
        ("transactions_data", "errors", "Odd Label", 1),
    }


def test_dependencies(spark, planted):
    got = {tuple(r) for r in jobs.audit_dependencies(spark, planted).collect()}
    assert got == {("zip", "12345", 2), ("coordinates", "10.00,20.00", 3)}


def test_validation_reasons(spark, planted):
    got = {tuple(r) for r in jobs.validate_raw_transactions(spark, planted).collect()}
    assert got == {(101, "use_chip"), (101, "error_label"), (102, "card")}
