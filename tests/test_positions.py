"""Distributed positions, tiles and ranks against single-window brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.operators.positions import (
    global_positions, ntile, ranked_within_groups, tile_edges, tile_from_edges,
)


def _rows(n, seed=3):
    rnd = random.Random(seed)
    # Heavy ties on k so that ranges must split runs of equal keys.
    return [(i, rnd.choice([1, 2, 2, 2, 3, 5, 8]), rnd.choice(["a", "b", "b"])) for i in range(n)]


def test_positions_match_row_number(spark):
    df = spark.createDataFrame(_rows(997), "id long, k int, g string")
    placed, n = global_positions(df, ["k", "id"])
    assert n == 997
    want = df.withColumn("pos", F.row_number().over(Window.orderBy("k", "id")) - 1)
    assert sorted(placed.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


def test_ntile_matches_window_ntile(spark):
    for n in (3, 7, 100, 503):
        df = spark.createDataFrame(_rows(n, seed=n), "id long, k int, g string")
        got = ntile(df, ["k", "id"], 5, "t").select("id", "t")
        want = df.select("id", F.ntile(5).over(Window.orderBy("k", "id")).alias("t"))
        assert sorted(got.collect()) == sorted(want.collect())


def test_rank_within_groups_matches_window_rank(spark):
    df = spark.createDataFrame(_rows(640, seed=11), "id long, k int, g string")
    got = ranked_within_groups(df, ["g"], ["k"], "r").select("id", "r")
    want = df.select("id", F.rank().over(Window.partitionBy("g").orderBy("k")).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_a_hot_group_is_spread_over_many_ranges(spark):
    # One group holds nearly all rows; sorting must cut it into several partitions.
    rows = [(i, 1, "hot") for i in range(900)] + [(900 + i, 2, "cold") for i in range(10)]
    df = spark.createDataFrame(rows, "id long, k int, g string")
    placed, n = global_positions(df, ["g", "k", "id"])
    assert n == 910
    got = sorted((r.id, r.pos) for r in placed.collect())
    want = sorted((r.id, r.pos) for r in df.select(
        "id", (F.row_number().over(Window.orderBy("g", "k", "id")) - 1).alias("pos")).collect())
    assert got == want


def test_positions_of_an_empty_table(spark):
    placed, n = global_positions(spark.createDataFrame([], "id long"), ["id"])
    assert (n, placed.collect()) == (0, [])


def test_tile_edges_match_ntile(spark):
    rows = [(i % 3 == 0, Decimal(i * 7 % 11), i) for i in range(103)]
    for n in (0, 3, 5, 103):
        df = spark.createDataFrame(rows[:n], "a boolean, b decimal(22,2), c long")
        edges = tile_edges(df, ["a", "b", "c"], 5)
        tiles = {r.c: r.t for r in df.withColumn("t", tile_from_edges(df, ["a", "b", "c"], edges)).collect()}
        wanted = [t for t in range(1, 6) for _ in range(n // 5 + (t <= n % 5))]
        assert [tiles[c] for _, _, c in sorted(rows[:n])] == wanted
