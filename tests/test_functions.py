"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cardlens.functions import AGE4, CREDIT5, HOLDINGS, IDLE3, IDLE4, SIZE, band, currency_text, money_value, zip_value
from cardlens.functions.calendar import week_number_sunday


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_money_value_rules(spark):
    cases = {
        "$14.57": Decimal("14.57"), "$-77.00": Decimal("-77.00"), "($77.00)": Decimal("-77.00"),
        "$1,234.50": Decimal("1234.50"), " $3.10 ": Decimal("3.10"), "$59696": Decimal("59696.00"),
        "$(5)": Decimal("-5.00"), ".5": Decimal("0.50"), "7.": Decimal("7.00"),
        "": None, "abc": None, "N/A": None, "$": None, "1e3": None, "NaN": None, "()": None, "1.2.3": None,
        None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", money_value("v").alias("m")).collect()
    got = {r.v: r.m for r in rows}
    assert got == cases


def test_zip_value_rules(spark):
    cases = {
        "95112-1234": "95112", "501.": "00501", "1234.0": "01234", "58523.0": "58523", " 58523 ": "58523",
        "58523": "58523", "": None, "   ": None, None: None, "ABC12": "ABC12",
    }
    rows = _one_col(spark, list(cases)).select("v", zip_value("v").alias("z")).collect()
    assert {r.v: r.z for r in rows} == cases


def test_band_edges(spark):
    ages = _one_col(spark, [None, 10, 17, 18, 25, 26, 39, 40, 59, 60], "int")
    got = [r.b for r in ages.select(band("v", AGE4).alias("b")).collect()]
    assert got == ["60+", "60+", "60+", "18-25", "18-25", "26-39", "26-39", "40-59", "40-59", "60+"]
    scores = _one_col(spark, [None, 579, 580, 669, 670, 739, 740, 799, 800], "int")
    got = [r.b for r in scores.select(band("v", CREDIT5).alias("b")).collect()]
    assert got == ["Excellent (800+)", "Poor (<580)", "Fair (580-669)", "Fair (580-669)", "Good (670-739)",
                   "Good (670-739)", "Very Good (740-799)", "Very Good (740-799)", "Excellent (800+)"]
    held = _one_col(spark, [0, 1, 2, 4, 5], "int")
    assert [r.b for r in held.select(band("v", HOLDINGS).alias("b")).collect()] == [
        "High Holdings", "Low Holdings", "Medium Holdings", "Medium Holdings", "High Holdings"]
    idle = _one_col(spark, [None, 90, 91, 180, 181, 365, 366], "int")
    assert [r.b for r in idle.select(band("v", IDLE4).alias("b")).collect()] == [
        "Active", "Active", "Cooling", "Cooling", "At Risk", "At Risk", "Churned"]
    assert [r.b for r in idle.select(band("v", IDLE3).alias("b")).collect()] == [
        "Active", "Active", "At Risk", "At Risk", "At Risk", "At Risk", "Churned"]
    sizes = _one_col(spark, ["-600.00", None, "99.99", "100.00", "499.99", "500.00"], "string").select(
        F.col("v").cast("decimal(12,2)").alias("v"))
    assert [r.b for r in sizes.select(band("v", SIZE).alias("b")).collect()] == [
        "Low Value", "Low Value", "Low Value", "Medium Value", "Medium Value", "High Value"]


def test_currency_text_rounds_half_up(spark):
    vals = _one_col(spark, ["1234.565", "-1234.5", "0.005", None], "string").select(
        F.col("v").cast("decimal(20,3)").alias("v"))
    got = [r.t for r in vals.select(currency_text("v").alias("t")).collect()]
    assert got == ["$1,234.57", "$-1,234.50", "$0.01", None]


def test_week_number_matches_sunday_weeks(spark):
    import datetime as dt
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_number_sunday("d").alias("w")).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_generic_money_and_zip_cleaners_keep_other_columns(spark):
    from cardlens.plans.normalize import clean_money_columns, clean_zip_column
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "$1,234.50", " 501. ", "x")], "id int, limit string, zip string, note string")
    out = clean_zip_column(clean_money_columns(df, ["limit", "missing"]), "zip").first()
    assert (out.id, out.limit, out.zip, out.note) == (1, Decimal("1234.50"), "00501", "x")
