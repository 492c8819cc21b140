"""Readers and writers: raw inputs, merchant categories and stored tables."""

from cardlens.sources.raw import RAW_TABLES, read_raw, read_raw_csv
from cardlens.sources.merchant_categories import load_merchant_categories
from cardlens.sources.tables import output_root, read_table, write_table

__all__ = ["RAW_TABLES", "read_raw", "read_raw_csv", "load_merchant_categories", "output_root",
           "read_table", "write_table"]
