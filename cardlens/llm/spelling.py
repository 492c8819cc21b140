"""Groups of spellings of one word: rare words lead to the frequent word one letter away.

Whether two words are one letter apart is asked of many words at once.  An index
holds, for each place in a word and each letter, the set of words with that
letter there, as the bits of one number.  Reading a word letter by letter, a few
shifted-place operations on such sets keep track of all words that agree so far
without an error, and with one letter replaced, added or missing.

The vocabulary is indexed in parts.  Two words one letter apart agree in their
first or in their last half, so a word is indexed with those that share its
first half, and, read backwards, with those that share its last half.  A half
that very many words share has several indexes, each over some of its words,
and each word asks all of them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.sweep import batches_of, rows_of
from cardlens.sources.tables import staged

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times more frequent than a variant its form must be.
FACTOR = 10
#: Different words that a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000
#: Words in one index; the numbers that stand for their sets have as many bits.
INDEXED_AT_ONCE = 20_000


def count_words(texts: DataFrame, text: str = "text", letters: str = LETTERS, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): words of ``least_letters`` letters or more, A-Z as a-z, with ``least_count`` occurrences or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_runs = re.compile(f"[{letters}]{{{least_letters},}}").findall
        counts: Counter[str] = Counter()
        schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

        def counted() -> Iterator[pa.RecordBatch]:
            yield from batches_of(((word.encode().lower(), n) for word, n in counts.items()), schema, 10_000)
            counts.clear()

        for batch in batches:
            for t in batch.column(0).to_pylist():
                counts.update(long_runs(t or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield from counted()
        yield from counted()

    return (texts.select(text).mapInArrow(count, "word binary, n long")
            .groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


class Index:
    """Sets of words by place and letter.  All words have ``length`` letters or one more and share the first half."""

    def __init__(self, words: list[str], length: int) -> None:
        self.words, self.length, self.half = words, length, length // 2
        self.all = (1 << len(words)) - 1
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.other_half: dict[str, int] = defaultdict(int)
        self.longer = 0
        for i, word in enumerate(words):
            bit = 1 << i
            self.other_half[word[-self.half:]] |= bit
            if len(word) > length:
                self.longer |= bit
            for place in range(self.half, len(word)):
                self.at[place, word[place]] |= bit

    def near(self, word: str) -> int:
        """The words one letter apart from ``word``; of two that are both longer than ``length``, none."""
        at = self.at.get
        exact, replaced, added, missing = self.all, 0, 0, 0
        if len(word) == self.length:
            for place in range(self.half, len(word)):
                here = exact & at((place, word[place]), 0)
                added = (added | exact) & at((place + 1, word[place]), 0)
                replaced = replaced & at((place, word[place]), 0) | exact ^ here
                exact = here
                if not (exact or replaced or added):
                    return 0
            return replaced & ~self.longer | (added | exact) & self.longer
        for place in range(self.half, len(word)):
            missing = missing & at((place - 1, word[place]), 0) | exact
            exact &= at((place, word[place]), 0)
            if not (exact or missing):
                return 0
        return missing & ~self.longer


def _nearest(group: Iterator[dict], length: int, backwards: bool) -> Iterator[tuple]:
    """(word, near words, the first of them and its count) of all words of one group that have near ones here.

    Indexed words come first; the others pass by one at a time.
    """
    indexed, others = [], []
    for r in group:
        if not r["indexed"]:
            others.append(r)
            break
        indexed.append(r)
    # The most frequent word comes first, so the lowest bit of a set is its best word.
    indexed.sort(key=lambda r: (-r["n"], r["word"]))
    turn = -1 if backwards else 1
    index = Index([r["word"][::turn] for r in indexed], length)
    for r in chain(indexed, others, group):
        word = r["word"][::turn]
        near = index.near(word)
        if backwards:  # pairs that share both halves are found reading forwards
            near &= ~index.other_half.get(word[-index.half:], 0)
        if near:
            best = indexed[(near & -near).bit_length() - 1]
            yield r["word"], near.bit_count(), best["word"], best["n"]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) for the words (word, n) that have others one letter apart.

    ``best`` is the most frequent of these, on ties the first in code-point order.
    """
    length, sides = F.char_length("word"), [F.lit(False), F.lit(True)]
    # A word meets words of its own length and longer ones in one group, shorter ones in another.
    groups = F.array(*(F.struct((length - less).alias("length"), side.alias("backwards"))
                       for less in (0, 1) for side in sides))
    half = F.floor(F.col("g.length") / 2).cast("int")
    shared = F.when(F.col("g.backwards"), F.expr("right(word, cast(floor(g.length / 2) as int))")).otherwise(
        F.substring(F.col("word"), F.lit(1), half))
    members = words.select("word", "n", F.explode(groups).alias("g")).select("word", "n", "g.*", shared.alias("half"))
    keys = ["length", "backwards", "half"]
    large = (members.groupBy(*keys).count().where(F.col("count") > INDEXED_AT_ONCE)
             .select(*keys, F.ceil(F.col("count") / INDEXED_AT_ONCE).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (members.join(large, keys, "left")
             .select("word", "n", *keys, F.pmod(F.xxhash64("word"), parts).cast("int").alias("own"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select("word", "n", *keys, "part", (F.col("own") == F.col("part")).alias("indexed"))
             .repartition(*keys, "part").sortWithinPartitions(*keys, "part", F.desc("indexed")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows_of(batches), itemgetter(*keys, "part"))
        found = (row for key, group in groups for row in _nearest(group, key[0], key[1]))
        yield from batches_of(found, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.string()),
                                                ("best_n", pa.int64())]))

    found = dealt.mapInArrow(search, "word string, n_near long, best string, best_n long")
    first = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", "first.best", (-F.col("first.less")).alias("best_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), following forms to the last.

    Each step at least multiplies the count, so chains are short; each round doubles the stretch that is known.
    """
    known = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = staged(known.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if known.where("moved").isEmpty():
            return known.select("word", "root")
        known = known.drop("moved")


def group_variants(texts: DataFrame, text: str = "text", letters: str = LETTERS, least_letters: int = LEAST_LETTERS,
                   least_count: int = LEAST_COUNT, factor: int = FACTOR) -> DataFrame:
    """One row per word of the texts: form, root, n, n_near and form_n.

    Words are whole runs of ``letters`` with A-Z as a-z, ``least_letters`` long
    or more, found ``least_count`` times or more (``n``).  ``n_near`` counts the
    words that differ by exactly one added, missing or replaced letter.  The
    most frequent of these, on ties the first in code-point order, is the
    word's ``form`` if it occurs at least ``factor`` times as often; ``form_n``
    is its count.  ``root`` is reached by following forms to the last, and is
    the word itself without one.  ``factor`` must be above 1.  Null and empty
    texts have no words, repeated rows count each time, and an empty table
    gives no rows.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    words = staged(count_words(texts, text, letters, least_letters, least_count), "words")
    is_form = F.col("best_n") >= F.col("n") * factor
    judged = staged(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best")).alias("form"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "near_words")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
