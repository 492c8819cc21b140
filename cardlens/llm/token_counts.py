"""Token counts of whole texts for a tokenizer that drops white space.

Such a tokenizer splits at white space first, so a text has as many tokens
as its words together.  Word lengths come from two tiers, both on the map
side: a small table of frequent words, made once from a few texts and
broadcast, and for the rest a cache in each Python worker in front of the
tokenizer itself.  The corpus's words are never shuffled.  Which words are in
the table changes the speed only.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm.segments import WORD, Remembered, once_per_worker, vocabulary

#: Texts looked at for frequent words, and words in the broadcast table: under a megabyte.
TEXTS_FOR_TABLE = 2_000
FREQUENT_WORDS = 20_000


def _load(content: bytes) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Tokenizer.from_buffer(content)


def _lengths(content: bytes) -> Remembered:
    tokenizer = _load(content)
    return Remembered(lambda word: len(tokenizer.encode(word, add_special_tokens=False).ids))


def frequent_lengths(docs: DataFrame, tokenizer_file: str, text: str = "text") -> dict[str, int]:
    """Token counts of the most frequent words in a few texts, spread over the table by a hash."""
    n = docs.count()
    few = docs.select(F.col(text).alias("t")).sample(min(1.0, TEXTS_FOR_TABLE / max(n, 1)), seed=7)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(w for t in batch["t"] if t for w in WORD.findall(t) if len(w) <= 32)
            yield pd.DataFrame(found.most_common(FREQUENT_WORDS), columns=["word", "n"])

    top = (few.mapInPandas(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
    with open(tokenizer_file, "rb") as file:
        lengths = _lengths(file.read())
    return {r.word: lengths[r.word] for r in top}


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """Number of tokens of each whole text, as the tokenizer gives them without begin and end tokens.

    A null or empty text has none.  A special token's string inside a text
    counts as that token, the tokenizer's default.
    """
    content = vocabulary(docs.sparkSession, tokenizer_file)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer_file, text))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, rest = frequent.value, once_per_worker("lengths", content.value, _lengths)
        for batch in batches:
            yield pd.Series([_total(t, table, rest) if t else 0 for t in batch], dtype="int64")

    return lengths(F.col(text))


def _total(text: str, table: dict[str, int], rest: Remembered) -> int:
    words = WORD.findall(text)
    known = list(map(table.get, words))
    total = sum(filter(None, known))
    if None in known:
        total += sum(rest[w] for w, n in zip(words, known) if n is None)
    return total
