"""cardlens: payment-card transaction analytics on Spark DataFrames.

The package turns raw customer, card, merchant-category and transaction
tables into typed, de-duplicated tables and offers analytics over them:
customer profiles, spending breakdowns and rankings, fraud signals,
monthly and year-over-year trends, RFM segmentation and churn analysis.
Every job is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst prunes columns, pushes filters to the
Parquet scan and plans partial aggregation; nothing is collected to the
driver except bounded samples and per-partition counts.

Layout:

* ``cardlens.functions`` - column expressions (money and zip parsing,
  bands, currency text, calendar helpers, exact rounded means).
* ``cardlens.sources`` - raw table readers, the merchant-category loader
  and table writers.
* ``cardlens.operators`` - reusable DataFrame operators (key
  de-duplication, distributed ranking and tiling, top-k, audits).
* ``cardlens.plans`` - the jobs themselves, grouped by subject.
* ``cardlens.streaming`` - Structured Streaming versions of the load and
  of the incremental reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
