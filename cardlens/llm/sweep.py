"""Sorted streams of nested keys, cut into ranges that tasks can walk apart.

A key that others begin with stands right before them in sorted order, so one
walk with a stack knows at every key which shorter ones enclose it.  To walk a
large table in many tasks it is cut at sampled keys.  A key that encloses a cut
is needed behind it too: such keys go to each range that begins inside them,
marked as guests.  There are few, since only the beginnings of a cut enclose it.
Keys are texts or arrays of texts.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000
#: Keys looked at for each cut.
SAMPLED = 20


def comparable(key: str | list[str]) -> str | tuple[str, ...]:
    return key if isinstance(key, str) else tuple(key)


def ranges_of(key: str | tuple[str, ...], cuts: list) -> list[int]:
    """The range that holds ``key``, then those it visits: ranges that begin inside it, and the one that ends at it."""
    home = bisect_right(cuts, key)
    found, at = [home], home
    while at < len(cuts) and cuts[at][:len(key)] == key:
        at += 1
        found.append(at)
    if home and cuts[home - 1] == key:
        found.append(home - 1)
    return found


def choose_cuts(rows: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE) -> list:
    """Keys at which to cut a stored table: at most one fewer than the session's shuffle partitions."""
    n = rows.count()
    ranges = min(math.ceil(n / rows_per_range), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if ranges < 2:
        return []
    keys = sorted(comparable(r[0]) for r in rows.select(key).sample(min(1.0, SAMPLED * ranges / n), seed=3).collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def sorted_ranges(rows: DataFrame, key: str, cuts: list, visits: Column | None = None) -> DataFrame:
    """``rows`` dealt into ranges and sorted by ``key``, with ``range`` and ``guest``.

    Only rows for which ``visits`` is true are repeated as guests in further ranges.
    """
    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        return pa.array([ranges_of(comparable(k), cuts) for k in keys.to_pylist()], pa.list_(pa.int32()))

    dealt = rows.withColumn("_places", places(key))
    mine = F.col("_places") if visits is None else F.when(visits, F.col("_places")).otherwise(F.slice("_places", 1, 1))
    return (dealt.select(*rows.columns, F.posexplode(mine).alias("_visit", "range"))
            .select(*rows.columns, "range", (F.col("_visit") > 0).alias("guest"))
            .repartitionById(len(cuts) + 1, "range").sortWithinPartitions("range", key))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, a few thousand in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            yield from batch.slice(start, 4096).to_pylist()


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``size``."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
