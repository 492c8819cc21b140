"""Global row positions, tiles and ranks without a single-partition window.

A window with no ``partitionBy`` (``ntile`` over all customers) or with a
handful of partitions (rank within four age bands) makes Spark move every
row to one task.  Here Spark range-partitions the rows on the sort key,
sorts each partition and writes them once to shared storage with their
partition and place in it.  A table with one row per partition holds how
much lies before each, so a position is a sum of two numbers.  The same
steps run at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.sources.tables import staged

#: ``monotonically_increasing_id`` keeps the partition above these bits and the row's place below.
PLACE_BITS = 33


def global_positions(df: DataFrame, keys: list[str], pos_col: str = "pos",
                     weight: str | None = None) -> tuple[DataFrame, int]:
    """Add ``pos_col``, the 0-based position of each row in ascending ``keys`` order.

    ``keys`` should together be unique, or nearly so: rows with equal keys
    share a partition and get neighbouring positions in any order.  With
    ``weight`` the position is the sum of the weights of all earlier rows
    instead of their number.  Returns the frame and its row count.
    """
    ordered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn("_place", F.monotonically_increasing_id()))
    placed = (staged(ordered, "positions")
              .withColumn("_range", F.shiftright("_place", PLACE_BITS)))
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), amount.alias("_amount"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted copy, however many rows it holds.
    offsets = ranges.select("_range", F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_offset"))
    if weight:
        in_range = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        local = F.coalesce(F.sum(weight).over(in_range), F.lit(0))
    else:
        local = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    out = (placed.withColumn("_local", local).join(offsets, "_range")
           .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
           .drop("_range", "_place", "_local", "_offset"))
    return out, placed.count()


def ntile_from_position(pos: Column, n: int, tiles: int) -> Column:
    """Tile (1-based) of a 0-based position among ``n`` rows cut into ``tiles`` tiles.

    Matches SQL ``NTILE``: sizes differ by at most one and the first
    ``n mod tiles`` tiles hold the extra rows.
    """
    q, r = divmod(n, tiles)
    big = r * (q + 1)
    if q == 0:
        return (pos + 1).cast("int")
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        F.floor((pos - big) / q) + r + 1).cast("int")


def ntile(df: DataFrame, keys: list[str], tiles: int, out_col: str) -> DataFrame:
    """Add ``out_col``, the ``NTILE(tiles)`` of each row in ascending ``keys`` order."""
    pos_name = f"_pos_{out_col}"
    ranked, n = global_positions(df, keys, pos_name)
    return ranked.withColumn(out_col, ntile_from_position(F.col(pos_name), n, tiles)).drop(pos_name)


def tile_edges(df: DataFrame, keys: list[str], tiles: int) -> list[tuple]:
    """The key values with which tiles 2, 3, ... begin in ascending ``keys`` order.

    Only ``keys``, which must together be unique, are sorted and stored.  The
    sizes of the sorted ranges, one row each, tell where a tile begins.
    """
    placed = staged(df.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_place", F.monotonically_increasing_id()), "positions")
    sizes = sorted(placed.groupBy(F.shiftright("_place", PLACE_BITS)).count().collect())
    q, r = divmod(sum(n for _, n in sizes), tiles)
    places = []
    for start in (t * q + min(t, r) for t in range(1, tiles)):
        for part, n in sizes:
            if start < n:
                places.append((part << PLACE_BITS) + start)
                break
            start -= n
    rows = placed.where(F.col("_place").isin(places)).orderBy("_place").collect() if places else []
    return [tuple(row[k] for k in keys) for row in rows]


def tile_from_edges(df: DataFrame, keys: list[str], edges: list[tuple]) -> Column:
    """Tile (1-based) of a row of ``df`` among the tiles that begin at ``edges``."""
    def at_or_after(edge: tuple) -> Column:
        reached = F.lit(True)
        for key, value in reversed(list(zip(keys, edge))):
            bound = F.lit(value).cast(df.schema[key].dataType)
            reached = (F.col(key) > bound) | ((F.col(key) == bound) & reached)
        return reached

    return (F.lit(1) + sum((at_or_after(edge).cast("int") for edge in edges), F.lit(0))).cast("int")


def ranked_within_groups(df: DataFrame, groups: list[str], keys: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``, SQL ``RANK`` within ``groups`` in ascending ``keys`` order.

    Equal keys share a rank and the next rank skips.  Rows are first
    collapsed to one row per distinct ``(groups, keys)`` with its count
    (partially aggregated before the shuffle), positions are taken over
    that table weighted by the counts, and ranks are joined back.  A
    group holding a third of all rows is spread over many ranges.
    ``groups`` and ``keys`` must be non-null.  ``df`` is read twice; pass a
    stored table if it is costly to compute.
    """
    ties = df.groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias("_w"))
    placed, _ = global_positions(ties, groups + keys, "_before", weight="_w")
    starts = placed.groupBy(*groups).agg(F.min("_before").alias("_start"))
    ranks = (placed.join(starts, groups)
             .select(*groups, *keys, (F.col("_before") - F.col("_start") + 1).cast("int").alias(out_col)))
    return df.join(ranks, groups + keys)
