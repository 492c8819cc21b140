"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark
items; an item with fewer words is one pattern.  For patterns of one length
the search keeps a shift table: how far the window may move on, given the
pair of words at its end.  A pair that no pattern holds lets it jump almost a
whole pattern length, so most words of a clean text are never looked at.
Where the shift is zero, the pair names a bucket of patterns, and comparing
the words confirms each occurrence.

The benchmark's size is measured first.  Its items are searched in blocks of
a bounded size, one broadcast each; with more than one block the findings are
stored between passes, so a task never holds more than one block's tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.segments import once_per_worker
from cardlens.sources.tables import staged

WINDOW = 10
#: Benchmark text searched in one pass; its tables take about forty times that memory in a worker.
BLOCK_BYTES = 8_000_000
#: ASCII letters and digits and everything beyond ASCII make words; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

FOUND = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"


def words_of(text: str | None) -> list[str]:
    """Words of a text as the search compares them; a null text has none."""
    return WORD.findall(text.translate(LOWER)) if text else []


class Patterns:
    """Shift table and buckets for word patterns of one length."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[str, ...], int] = {}
        self.buckets: dict[tuple[str, ...], dict[tuple[str, ...], set[str]]] = defaultdict(dict)

    def add(self, pattern: tuple[str, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            pair, left = pattern[end - self.block:end], self.length - end
            self.shift[pair] = min(left, self.shift.get(pair, self.furthest))
        self.buckets[pattern[-self.block:]].setdefault(pattern, set()).add(item)

    def search(self, words: list[str]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, word after the last, and items of every occurrence."""
        end, shift, furthest, block = self.length, self.shift.get, self.furthest, self.block
        while end <= len(words):
            pair = tuple(words[end - block:end])
            step = shift(pair, furthest)
            if step == 0:
                start = end - self.length
                if items := self.buckets[pair].get(tuple(words[start:end])):
                    yield start, end, items
                step = 1
            end += step


def build_patterns(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[Patterns]:
    """Search tables for the items' windows, one per pattern length."""
    by_length: dict[int, Patterns] = {}
    for item, text in items:
        words = words_of(text)
        if words:
            length = min(window, len(words))
            patterns = by_length.setdefault(length, Patterns(length))
            for start in range(len(words) - length + 1):
                patterns.add(tuple(words[start:start + length]), item)
    return list(by_length.values())


def find(text: str | None, tables: list[Patterns]) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, merged word spans inside any occurrence, and the items that occur."""
    words = words_of(text)
    items: set[str] = set()
    spans: list[tuple[int, int]] = []
    for start, end, found in sorted((f for t in tables for f in t.search(words)), key=lambda f: f[:2]):
        items |= found
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return len(words), spans, sorted(items)


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    for i in range(n):
        yield [(r.item, r.text) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).collect()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, found: str = "found", text: str = "text",
                   item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with column ``found``: n_words, word spans that occur in the benchmark, and the items' ids.

    ``first`` of a span is its first word's number from 0 and ``last`` the
    number after its last word.  Null and empty texts have no words, items
    without words never occur, an item without an id goes by an empty one,
    repeated items count once, and an input column named like ``found`` is replaced.
    """
    result = docs
    for i, items in enumerate(_blocks(benchmark, item, item_text, block_bytes)):
        if i:
            result = staged(result, "decontamination")
        block = docs.sparkSession.sparkContext.broadcast(json.dumps(items).encode())
        result = result.withColumn(found, _search(block, text, found if i else None))
    return result


def _search(block: Broadcast, text: str, earlier: str | None) -> Column:
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = once_per_worker("benchmark", block.value, lambda content: build_patterns(json.loads(content)))
        for batch in batches:
            yield pd.DataFrame([find(t, tables) for t in batch], columns=["n_words", "spans", "items"])

    here = search(F.col(text))
    return here if earlier is None else F.struct(
        here["n_words"].alias("n_words"), F.concat(F.col(earlier)["spans"], here["spans"]).alias("spans"),
        F.array_union(F.col(earlier)["items"], here["items"]).alias("items"))


def words_inside(spans: Column) -> Column:
    """Number of words in the union of ``spans``, which may overlap when several passes found them."""
    def add(so_far: Column, span: Column) -> Column:
        return F.struct(F.greatest(so_far["end"], span["last"]).alias("end"),
                        (so_far["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], so_far["end"])))
                        .alias("n"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(spans), start, add, lambda total: total["n"]).cast("long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Only the documents in which no benchmark window occurs, with their own columns."""
    whole = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (find_benchmark(whole, benchmark, **options).where(F.size("found.spans") == 0).select("row.*"))
