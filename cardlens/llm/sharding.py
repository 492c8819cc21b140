"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

A partial partition is a tuple of shard loads with the groups behind each.
The method starts with one partial partition per group and keeps combining
the two with the largest spread between their loads, the heaviest shard of
one with the lightest of the other, until one is left.

Partial partitions combine the same way whoever made them, so the work is
spread: each task differences a bounded number of groups to one partial
partition, these are differenced again, and so on until one remains.  A
level's placements are joined back to the groups, never collected.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.positions import global_positions
from cardlens.sources.tables import staged

#: Partial partitions that one task combines.
FAN_IN = 20_000


def difference(loads: list[list[int]], shards: int) -> list[list[int]]:
    """For each partial partition, the shard that each of its own shards goes to.

    ``loads`` holds up to ``shards`` loads each; missing ones are zero.
    Equal spreads combine in the order given, so the result is repeatable.
    """
    heap = []
    for i, given in enumerate(loads):
        tuples = sorted([(load, (i, j)) for j, load in enumerate(given)] +
                        [(0, None)] * (shards - len(given)), key=lambda t: t[0])
        heap.append((tuples[0][0] - tuples[-1][0], i, tuples))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        joined = [(x + y, m if n is None else n if m is None else (m, n, True))
                  for (x, m), (y, n) in zip(a, reversed(b))]
        joined.sort(key=lambda t: t[0])
        heapq.heappush(heap, (joined[0][0] - joined[-1][0], made, joined))
        made += 1
    placed = [[0] * len(given) for given in loads]
    for shard, (_, members) in enumerate(heap[0][2] if heap else []):
        open_members = [members] if members else []
        while open_members:
            member = open_members.pop()
            if len(member) == 3:
                open_members += member[:2]
            else:
                placed[member[0]][member[1]] = shard
    return placed


def balance(groups: DataFrame, shards: int, fan_in: int = FAN_IN) -> DataFrame:
    """Place each group in a shard: columns ``item`` and ``size`` in, ``item`` and ``shard`` out.

    ``item`` is unique.  The spread of the shard sizes ends far below the
    typical group size unless a single group exceeds a shard's share.
    """
    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["item", "part"], ignore_index=True)
        loads = [part.tolist() for _, part in rows.groupby("item", sort=False)["load"]]
        return rows.assign(shard=[s for placed in difference(loads, shards) for s in placed])

    level = groups.select("item", F.lit(0).alias("part"), F.col("size").alias("load"))
    n, placements = groups.count(), None
    while True:
        buckets = max(1, math.ceil(n / fan_in))
        bucket = F.pmod(F.xxhash64("item"), F.lit(buckets)).cast("long")
        kind = level.schema["item"].dataType.simpleString()
        placed = staged(level.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(
            place, f"item {kind}, part int, load long, bucket long, shard int"), "shards")
        here = placed.select("item", "bucket", "part", "shard")
        placements = (here.drop("part") if placements is None else
                      placements.join(here.select(F.col("item").alias("bucket"), F.col("part").alias("shard"),
                                                  F.col("bucket").alias("_b"), F.col("shard").alias("_s")),
                                      ["bucket", "shard"])
                      .select("item", F.col("_b").alias("bucket"), F.col("_s").alias("shard")))
        if buckets == 1:
            return placements.select("item", "shard")
        level = (placed.groupBy(F.col("bucket").alias("item"), F.col("shard").alias("part"))
                 .agg(F.sum("load").alias("load")))
        n = buckets


def shard_documents(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document with its size, text checksum, shard and slot, shards near equal in bytes.

    Documents with equal texts stay together.  A document's size is its
    text's UTF-8 bytes plus 8; a null text counts as an empty one.  Slots
    number a shard's documents from 0 in ``doc_id`` order without gaps.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = staged(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + 8).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"), F.unhex(F.sha2(whole, 256)).alias("item")), "sized_documents")
    groups = sized.groupBy("item").agg(F.sum("size").alias("size"))
    placed = sized.join(balance(groups, shards), "item").drop("item")
    numbered, _ = global_positions(placed, ["shard", "doc_id"], "_pos")
    firsts = numbered.groupBy("shard").agg(F.min("_pos").alias("_first"))
    return (numbered.join(firsts, "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_pos") - F.col("_first")).alias("slot")))
