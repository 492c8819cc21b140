"""Phrases whose words stand together more often than their parts would by chance.

Phrases are counted by length, from single words up.  A phrase can only be
frequent if the two phrases without its last and without its first word are, so
each pass over the texts counts those alone.  Which ones they are is marked in
a bitmap of limited size; a mark set by another phrase costs a row, not a count.

The frequent phrases then form one sorted stream.  In prefix order a phrase
follows all its beginnings, in suffix order all its endings.  One walk through
each order, with the counts of the enclosing phrases on a stack, merges the
streams of all lengths in step: it gives the counts of both parts of every
cut, and shows a phrase that is only ever part of a longer one, since that one
comes next with the same count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.segments import Remembered
from cardlens.llm.sweep import batches_of, choose_cuts, comparable, rows_of, sorted_ranges
from cardlens.sources.tables import staged

LONGEST = 5
LEAST = 100
#: Characters that end a piece of text, all turned into line ends.
PARTING = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: Different phrases that a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000
#: Largest bitmap: 32 MB.  A fuller one lets more infrequent phrases be counted.
MOST_MARKS = 1 << 28
MARKS_A_ROW = 1 << 15
TURN = 11


def words_of(text: str) -> list[bytes]:
    """Words with A-Z as a-z; an empty one after each piece."""
    words: list[bytes] = []
    for piece in text.encode().lower().translate(PARTING).split(b"\n"):
        words += piece.split()
        words.append(b"")
    return words


def _turned(hashes: Column, bits: int) -> Column:
    return F.shiftleft(hashes, bits).bitwiseOR(F.shiftrightunsigned(hashes, 64 - bits)) if bits else hashes


def phrase_marks(phrases: DataFrame, length: int) -> np.ndarray:
    """Bitmap of the hashes of all phrases of ``length`` words (column ``path``, after the group)."""
    size = min(MOST_MARKS, max(MARKS_A_ROW, 1 << (16 * phrases.count()).bit_length()))
    mixed = F.xxhash64(F.col("path")[1])
    for i in range(1, length):
        mixed = mixed.bitwiseXOR(_turned(F.xxhash64(F.col("path")[i + 1]), TURN * i))
    rows = (phrases.select(mixed.bitwiseAND(F.lit(size - 1)).alias("mark"))
            .groupBy(F.shiftright("mark", 15).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("mark").bitwiseAND(F.lit(MARKS_A_ROW - 1))).alias("bits")).collect())
    marks = np.zeros((size // MARKS_A_ROW, MARKS_A_ROW // 8), np.uint8)
    for r in rows:
        marks[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return marks.reshape(-1)


def _possible(words: list[bytes], hashes: Remembered, length: int, marks: np.ndarray) -> Iterator[bytes]:
    """Phrases of ``length`` words both of whose shorter parts are marked."""
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    part = each[:len(each) - length + 2]
    for i in range(1, length - 1):
        later = each[i:len(each) - length + 2 + i]
        part = part ^ (later << np.uint64(TURN * i) | later >> np.uint64(64 - TURN * i))
    at = (part & np.uint64(8 * len(marks) - 1)).astype(np.int64)
    marked = marks[at >> 3] >> (at & 7).astype(np.uint8) & 1
    for i in np.flatnonzero(marked[:-1] & marked[1:]).tolist():
        phrase = words[i:i + length]
        if b"" not in phrase:
            yield b" ".join(phrase)


def _count_length(docs: DataFrame, length: int, marks: np.ndarray | None) -> DataFrame:
    """Counts of the possible phrases of one length by group; those of single words include their total as ''."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Remembered(lambda word: xxhash.xxh64_intdigest(word, 42))
        counts: dict[str, Counter] = defaultdict(Counter)
        schema = pa.schema([("group", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])

        def counted() -> Iterator[pa.RecordBatch]:
            rows = ((group, phrase, n) for group, found in counts.items() for phrase, n in found.items())
            yield from batches_of(rows, schema, 10_000)
            counts.clear()

        for batch in batches:
            for group, text in zip(*(column.to_pylist() for column in batch.columns)):
                words, found = words_of(text), counts[group]
                if length == 1:
                    pieces = words.count(b"")
                    found.update(words)
                    found[b""] += len(words) - 2 * pieces  # the empty word stands for all words of the group
                elif len(words) > length:
                    found.update(_possible(words, hashes, length, shared.value))
                if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                    yield from counted()
        yield from counted()

    return (docs.mapInArrow(count, "group string, phrase binary, n long")
            .groupBy("group", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(path, n): every phrase of up to ``longest`` words found ``least`` times or more in a group.

    ``docs`` has columns ``group`` and ``text``, neither null.  A path is the
    group followed by the words; the group alone carries its number of words.
    """
    words = F.when(F.col("phrase") == "", F.array("group")).otherwise(
        F.concat(F.array("group"), F.split("phrase", " ", -1)))
    found, marks = None, None
    for length in range(1, longest + 1):
        counted = _count_length(docs, length, marks).where((F.col("n") >= least) | (F.col("phrase") == ""))
        rows = staged(counted.select(words.alias("path"), "n"), "phrases")
        found = rows if found is None else found.union(rows)
        of_length = rows.where(F.size("path") > length)
        if length == longest or of_length.isEmpty():
            return staged(found, "frequent_phrases")
        marks = phrase_marks(of_length, length)
    raise ValueError("longest must be 1 or more")


def _with_enclosing_counts(phrases: DataFrame, path: str, cuts: list, counts: str, part: str) -> DataFrame:
    """Walk the phrases in the order of ``path``.

    ``counts`` gets the counts of all shorter beginnings of the path, and
    ``part`` whether the next longer phrase takes up every occurrence.
    """
    ordered = sorted_ranges(phrases, path, cuts)
    result = phrases.withColumn(counts, F.array().cast("array<bigint>")).withColumn(part, F.lit(False))
    names = phrases.columns

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([*(first.schema.field(n) for n in names), pa.field(counts, pa.list_(pa.int64())),
                            pa.field(part, pa.bool_())])

        def finished() -> Iterator[tuple]:
            around: list[tuple[tuple, int]] = []
            held, place = None, None
            for row in (r for some in (iter([first]), batches) for r in rows_of(some)):
                key = comparable(row[path])
                if row["range"] != place:
                    if held and not held["guest"]:
                        yield (*(held[n] for n in names), held[counts], False)
                    around, held, place = [], None, row["range"]
                while around and key[:len(around[-1][0])] != around[-1][0]:
                    around.pop()
                if held and not held["guest"]:
                    taken = comparable(held[path]) == key[:-1] and held["n"] == row["n"]
                    yield (*(held[n] for n in names), held[counts], taken)
                row[counts] = [n for _, n in around]
                around.append((key, row["n"]))
                held = row
            if held and not held["guest"]:
                yield (*(held[n] for n in names), held[counts], False)

        yield from batches_of(finished(), schema)

    return ordered.mapInArrow(walk, result.schema)


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Scores of all phrases of two words or more that are not always part of a longer one."""
    cuts = choose_cuts(phrases, "path")
    before = _with_enclosing_counts(phrases, "path", cuts, "before", "begins")
    backwards = F.concat(F.slice("path", 1, 1), F.reverse(F.slice("path", 2, F.size("path"))))
    reversed_cuts = sorted({(*cut[:1], *reversed(cut[1:])) for cut in cuts})
    both = _with_enclosing_counts(before.withColumn("ending", backwards), "ending", reversed_cuts, "after", "ends")
    # Whole numbers of 38 digits keep the product exact; of equal scores the shortest first part counts.
    lowest = F.expr("""array_min(transform(sequence(1, size(path) - 2), k -> named_struct(
        'score', cast(1000 * cast(n as decimal(38, 0)) * before[0]
                      div (cast(before[k] as decimal(19, 0)) * after[size(path) - 1 - k]) as bigint),
        'k', k, 'l', before[k], 'r', after[size(path) - 1 - k])))""")
    return (both.where((F.size("path") > 2) & ~F.col("begins") & ~F.col("ends")).withColumn("cut", lowest)
            .select(F.col("path")[0].alias("group"),
                    F.array_join(F.slice("path", 2, F.size("path")), " ").alias("phrase"), F.col("n").alias("a"),
                    "cut.l", "cut.r", F.col("before")[0].alias("n"), "cut.score"))


def mine_collocations(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = LONGEST,
                      least: int = LEAST, no_group: str = "und") -> DataFrame:
    """Scored phrases of two to ``longest`` words that occur ``least`` times or more in a group.

    A-Z count as a-z; spaces and tabs part words, and the marks ``. , ; : ! ?``
    and line ends part pieces that no phrase crosses.  ``a`` is the phrase's
    count, ``l`` and ``r`` those of its two parts at the cut with the lowest
    score, ``n`` the group's number of words, and the score is 1000 a n / (l r),
    rounded down.  A phrase that only occurs inside one longer phrase found here
    is left out.  Null texts have no words; a null group is ``no_group``.
    Repeated rows count each time; an empty table gives no rows.  ``docs`` is
    read once for each length: pass a stored table if it is costly to compute.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(no_group)).alias("group"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return score_phrases(frequent_phrases(rows, longest, least))
