"""The dashboard's figures as one table, published as one edition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.operators.dedupe import tasks_for
from cardlens.plans import lifecycle, profile, spending, trends
from cardlens.plans.load import save_and_read
from cardlens.sources.tables import temporary_tables

NO_VALUE = "none"


def as_measures(result: DataFrame, section: str, keys: list[str]) -> DataFrame:
    """One row per row of ``result`` and column outside ``keys``: section, item, measure, number, label.

    ``item`` joins the key values; a number goes to ``number``, anything else to
    ``label``.  Null values keep their row.
    """
    item = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit(NO_VALUE)) for k in keys])
    measures = []
    for field in result.schema:
        if field.name not in keys:
            value, nothing = F.col(field.name), F.lit(None)
            number, label = (value, nothing) if isinstance(field.dataType, T.NumericType) else (nothing, value)
            measures.append(F.struct(F.lit(field.name).alias("measure"), number.cast("double").alias("number"),
                                     label.cast("string").alias("label")))
    return (result.select(F.lit(section).alias("section"), item.alias("item"), F.explode(F.array(*measures)).alias("m"))
            .select("section", "item", "m.*"))


def publish(tx: DataFrame, cards: DataFrame, users: DataFrame, mcc: DataFrame, path: str) -> DataFrame:
    """Compute every section, write them to ``path`` as its new edition and return that as read back.

    Transactions and users are cleaned once for all sections.  The edition is one
    table that takes the last one's place when it is complete, so readers see
    one or the other, and a failed run leaves the old one.
    """
    with temporary_tables(tx.sparkSession) as keep:
        tx, cards, users = keep(tx), keep(cards), keep(users)
        tasks = tasks_for(tx)
        by_year = trends.year_over_year(tx, cards, tasks=tasks)
        sections = [
            (profile.debt_by_credit_side(users), "debt_by_credit_side", ["credit_score_group"]),
            (profile.credit_tiers_by_age(users), "credit_tiers_by_age", ["age_group", "credit_tier"]),
            (profile.card_brand_counts(cards), "card_brand_counts", ["card_brand"]),
            (spending.top_spenders_by_segment(tx, cards, users), "top_spenders_by_segment", ["user_id"]),
            (trends.year_over_year_for(tx, cards, tasks=tasks), "year_over_year_for", ["month"]),
            (trends.yearly_kpis(by_year), "yearly_kpis", ["year"]),
            (lifecycle.churn_summary(lifecycle.churn_detail(tx, cards, users)), "churn_summary", ["activity_status"]),
            (trends.monthly_gross_spend(tx), "monthly_gross_spend", ["month"]),
            (spending.top_categories_gross(tx, mcc), "top_categories_gross", ["category"]),
        ]
        edition = reduce(DataFrame.unionByName, [as_measures(*section) for section in sections])
        return save_and_read(edition.repartition(1).sortWithinPartitions("section", "item", "measure"), path)
