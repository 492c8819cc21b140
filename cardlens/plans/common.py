"""Shared building blocks of the analytics jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.numeric import rounded_ratio

# Type of a sum of amounts, as a SQL sum of decimal(12,2) values.
SUM_TYPE = "decimal(22,2)"


def with_client(tx: DataFrame, cards: DataFrame, card_columns: list[str] | None = None) -> DataFrame:
    """Transactions joined to their card; ``client_id`` is the card's owner.

    Rows with a null or unknown card drop out.  Spark picks the join
    strategy: adaptive execution broadcasts the card side when its
    measured size is small and falls back to a sort-merge join (with skew
    splitting) when cards grow with the data.
    """
    cols = ["id", "client_id"] + [c for c in (card_columns or []) if c not in ("id", "client_id")]
    owners = cards.select(*cols).withColumnRenamed("id", "card_id")
    return tx.where(F.col("card_id").isNotNull()).join(owners, "card_id")


def mean_2(total: str, count: str) -> Column:
    """Mean rounded half-up to cents as ``decimal(16,2)``."""
    return rounded_ratio(total, count, 2, "decimal(16,2)")


def amount_stats(prefix: str = "") -> list[Column]:
    """Row count, sum of amounts and count of non-null amounts."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}total_transactions"),
        F.sum("amount").alias(f"{prefix}total_spending"),
        F.count("amount").alias(f"{prefix}_n_amount"),
    ]


def order_by_list(c: Column | str, values: list[str]) -> Column:
    """Sort key placing ``values`` in the given order (unlisted values first)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), c), F.lit(0))
