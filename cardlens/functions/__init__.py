"""Column expressions shared by the jobs."""

from cardlens.functions.money import money_value
from cardlens.functions.zipcode import zip_value
from cardlens.functions.bands import (
    AGE3, AGE4, AGE6, CREDIT3, CREDIT5, HOLDINGS, IDLE3, IDLE4, RFM, SIZE,
    Band, band,
)
from cardlens.functions.text import currency_text, canonical_spelling
from cardlens.functions.numeric import rounded_ratio, pct_change
from cardlens.functions.calendar import month_text, week_number_sunday, month_index

__all__ = [
    "money_value", "zip_value", "Band", "band",
    "AGE3", "AGE4", "AGE6", "CREDIT3", "CREDIT5", "HOLDINGS", "IDLE3", "IDLE4", "RFM", "SIZE",
    "currency_text", "canonical_spelling", "rounded_ratio", "pct_change",
    "month_text", "week_number_sunday", "month_index",
]
