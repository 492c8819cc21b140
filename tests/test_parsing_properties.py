"""Money and zip parsing against a direct Python statement of each rule, on random texts."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cardlens.functions import money_value, zip_value

MONEY_ALPHABET = "$,() .-+0123456789a\t"
ZIP_ALPHABET = " .-0123456789AB"
NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def money_rule(text):
    if text is None:
        return None
    s = "".join(ch for ch in text if ch not in "$, \t\n\r\f\v")
    if s.startswith("(") and s.endswith(")") and len(s) >= 2:
        s = "-" + s[1:-1]
    if not NUMERAL.fullmatch(s):
        return None
    value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("1e10") else None


def zip_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if "-" in t:
        cut = t[:5]
    elif t.endswith(".0"):
        cut = t[:-2]
    elif t.endswith("."):
        cut = t[:-1]
    else:
        cut = t
    if cut.isdigit() and cut.isascii() and len(cut) < 5:
        cut = cut.rjust(5, "0")
    return cut or None


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(MONEY_ALPHABET, max_size=14)), min_size=150, max_size=150))
def test_money_value_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.m for r in df.select("i", money_value("v").alias("m")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == money_rule(t), repr(t)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ZIP_ALPHABET, max_size=12)), min_size=150, max_size=150))
def test_zip_value_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.z for r in df.select("i", zip_value("v").alias("z")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == zip_rule(t), repr(t)
