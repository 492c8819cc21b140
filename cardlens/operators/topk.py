"""Top-k selections with a deterministic order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as ``TakeOrderedAndProject``.

    Each task keeps only its own best ``k`` rows, so at most
    ``k * partitions`` rows reach the final merge.  ``order`` should end
    with a unique key so that ties are decided the same way every run.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows numbered ``1..k`` within each group under ``order``.

    The filter on ``row_number`` is planned as a ``WindowGroupLimit``, which
    keeps only ``k`` rows per group in each task before the shuffle, so a
    group holding a third of all rows still ships just ``k`` rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
