"""Removal of repeated runs of lines, from a suffix array over the corpus's line sequence.

All documents form one sequence of lines with a gap after each document.
Prefix doubling ranks the suffixes by their first line, then their first two,
four, and so on: a suffix's rank over twice the lines follows from its rank
and that of the suffix as many lines further on.  Suffixes whose beginning
occurs nowhere else drop out of every later round.

Suffixes that share their first lines are neighbours in the suffix array, an
interval with that longest common prefix.  The ranks of two overlapping
stretches name the interval of any length between two rounds.  A run counts
as repeated from 50 words on, so what is asked of each line are the shortest
such runs that start and end there; overlapping ones add up to the longest
repeated run.  Its first occurrence stays and later copies are deleted.

Everything is joins, aggregates and array functions.  A line that a third of
all documents share is one row after partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.positions import global_positions
from cardlens.sources.tables import staged

LEAST_WORDS = 50
SPACE = "[\\x20\\x09-\\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    """The lines that hold a word: index in the text, number of words, two hashes as identity."""
    def described(line: Column, i: Column) -> Column:
        return F.struct(i.alias("index"), F.size(F.array_remove(F.split(line, SPACE), "")).alias("words"),
                        F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))
    return F.filter(F.transform(F.split(text, "\n"), described), lambda line: line["words"] > 0)


def _shortest_runs(lines: Column, least_words: int) -> Column:
    """For each line the shortest runs of ``least_words`` words that start and that end there: (line, length)."""
    def length(stretch: Column) -> Column:
        def add(so_far: Column, line: Column) -> Column:
            more = F.struct((so_far["words"] + line["words"]).alias("words"), (so_far["n"] + 1).alias("n"))
            return F.when(so_far["words"] >= least_words, so_far).otherwise(more)
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"))
        return F.aggregate(stretch, start, add, lambda run: F.when(run["words"] >= least_words, run["n"]))

    def forward(_: Column, i: Column) -> Column:
        return F.struct(i.alias("line"), length(F.slice(lines, i + 1, least_words)).alias("length"))

    def backward(_: Column, i: Column) -> Column:
        first = F.greatest(i - (least_words - 1), F.lit(0))
        return _let(length(F.reverse(F.slice(lines, first + 1, i - first + 1))),
                    lambda n: F.struct((i - n + 1).alias("line"), n.alias("length")))

    both = F.array_union(F.transform(lines, forward), F.transform(lines, backward))
    return F.filter(both, lambda run: run["length"].isNotNull())


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """(pos, rank) of the suffixes whose ``keys`` occur more than once, ranked in the order of the keys."""
    repeated = suffixes.groupBy(*keys).count().where("count > 1").drop("count")
    ranks, _ = global_positions(repeated, keys, "place")
    return staged(suffixes.join(ranks, keys).select("pos", F.col("place").alias("rank")), "suffix_ranks")


def repeated_runs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Those of ``runs`` (pos, length, ...) whose lines already occur at an earlier position.

    ``lines`` has each line's position ``pos`` and identity ``a``, ``b``;
    positions are consecutive within a document and not between documents.
    """
    later = None
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks, span = _ranked(lines, ["a", "b"]), 1
    while span <= longest:
        tail = ranks.select(F.col("pos").alias("tail"), F.col("rank").alias("tail_rank"))
        named = staged(runs.where(F.col("length").between(span, 2 * span - 1)).join(ranks, "pos")
                       .withColumn("tail", F.col("pos") + F.col("length") - span).join(tail, "tail"), "named_runs")
        interval = ["length", "rank", "tail_rank"]
        first = named.groupBy(*interval).agg(F.min("pos").alias("first")).where("first is not null")
        found = named.join(first, interval).where("pos > first").select(*runs.columns)
        later = found if later is None else later.union(found)
        span *= 2
        if span <= longest:
            next_rank = ranks.select((F.col("pos") - span // 2).alias("pos"), F.col("rank").alias("next_rank"))
            ranks = _ranked(ranks.join(next_rank, "pos"), ["rank", "next_rank"])
    return runs.limit(0) if later is None else later


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          carry: list[str] | None = None, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document: ``row`` with its ``carry`` columns, the remaining ``text`` and line counts.

    A run of lines with ``least_words`` words or more that occurred before,
    in ``doc_id`` order, is deleted; lines count as equal if all their
    characters are.  Copies within a document count too.  Lines without words
    are neither compared nor deleted.  ``n_lines`` counts the lines with
    words and ``n_deleted`` those that went.  Null and empty texts stay as
    they are, documents without an id come first, and documents that repeat
    an id keep their order in the table.
    """
    stored = staged(docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(doc_id).alias("id"),
                                F.col(text).alias("text"), F.monotonically_increasing_id().alias("place")), "texts")
    described = staged(stored.select("id", "place", _lines(F.coalesce("text", F.lit(""))).alias("lines"))
                       .withColumn("weight", F.size("lines") + 1), "lines")
    starts, _ = global_positions(described.select("id", "place", "weight"), ["id", "place"], "start", weight="weight")
    placed = staged(described.select("place", "lines").join(starts.select("place", "start"), "place"), "placed_lines")
    lines = placed.select("start", F.posexplode("lines").alias("line", "l")).select(
        (F.col("start") + F.col("line")).alias("pos"), "l.a", "l.b")
    runs = placed.select("place", "start", F.explode(_shortest_runs(F.col("lines"), least_words)).alias("r")).select(
        (F.col("start") + F.col("r.line")).alias("pos"), "r.length", "place", "r.line")
    gone = (repeated_runs(lines, staged(runs, "runs"))
            .select("place", F.explode(F.sequence("line", F.col("line") + F.col("length") - 1)).alias("line"))
            .groupBy("place").agg(F.sort_array(F.collect_set("line")).alias("gone")))

    def remaining(whole: Column, deleted: Column) -> Column:
        def without(all_lines: Column) -> Column:
            # What stays lies between neighbouring deleted lines, the ends of the text included.
            at = F.concat(F.array(F.lit(-1)), deleted, F.array(F.size(all_lines)))
            return _let(at, lambda cuts: F.array_join(F.flatten(F.transform(
                F.slice(cuts, 2, F.size(cuts) - 1),
                lambda cut, i: F.slice(all_lines, F.get(cuts, i) + 2, cut - F.get(cuts, i) - 1))), "\n"))
        return _let(F.split(whole, "\n"), without)

    indexes = _let(_lines(F.col("text")), lambda all_lines: F.transform("gone", lambda j: F.get(all_lines, j)["index"]))
    return (stored.join(gone, "place", "left").join(described.select("place", "weight"), "place")
            .select("row", F.when(F.col("gone").isNull(), F.col("text"))
                    .otherwise(remaining(F.col("text"), indexes)).alias("text"),
                    (F.col("weight") - 1).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_deleted")))
