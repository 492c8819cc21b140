"""Key de-duplication of inputs whose repeated rows are exact copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Rows that one task should hold at most: some 200 MB in a hash table.
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame) -> list[int]:
    """First argument of ``repartition`` for a table of this size; none if Spark's own choice will do.

    Adaptive execution sizes tasks by compressed bytes, and narrow rows that
    compress well then fill a task with millions of them.  Counting the rows
    of stored tables reads only file footers.  All cores get the same number
    of tasks, so none waits for a last few.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    each = -(-df.count() // (ROWS_PER_TASK * cores))
    return [each * cores] if each > 1 else []


def dealt(df: DataFrame, tasks: Sequence[int], *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to that many tasks; as it is if :func:`tasks_for` named none.

    Joins and groups on these keys, or on more columns than these, then need no
    shuffle of their own, whose tasks would grow with the table.
    """
    return df.repartition(*tasks, *keys) if tasks else df


def one_row_per_key(df: DataFrame, keys: list[str], shuffle_on: str | None = None, large: bool = False) -> DataFrame:
    """One row per key value, for inputs whose rows with equal keys are copies.

    Rows are hash-shuffled on ``shuffle_on`` (default: the first key) and
    de-duplicated after the exchange.  Keys are near-unique, so a
    map-side partial aggregate would reduce nothing and only cost a hash
    table per task.  The shuffle on a near-unique column is never skewed,
    and columns not used downstream are pruned before it.  A ``large`` table is
    counted first and dealt to as many tasks as :func:`tasks_for` says, so
    that no task's memory grows with the table.
    """
    return df.repartition(*(tasks_for(df) if large else []), shuffle_on or keys[0]).dropDuplicates(keys)
