"""Byte-level BPE encoding and decoding with a local rank file.

Ids are kept as packed little-endian unsigned 32-bit integers in a binary
column: half the size of a list column in memory, and hashable as they are.
Decoding gives the raw bytes, so a token that ends within a character, or a
text that is no valid UTF-8, survives the round trip.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.segments import PATTERN, PackedIds, once_per_worker, vocabulary


def read_ranks(content: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """An encoding without special tokens from the content of a ``.tiktoken`` file."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


class Codec:
    """Packed ids of texts and the bytes of packed ids, from one encoding."""

    def __init__(self, content: bytes) -> None:
        self.encoding = read_ranks(content)
        self.encode = PackedIds(lambda s: np.asarray(self.encoding.encode_ordinary(s), dtype="<u4").tobytes())

    def decode(self, ids: bytes | None) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) if ids else b""


def encode(texts: DataFrame, text: str, rank_file: str) -> Column:
    """Packed ids of the whole of column ``text``; a null or empty text has none.

    ``texts`` only supplies the session that ships the rank file.
    """
    ranks = vocabulary(texts.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = once_per_worker("ranks", ranks.value, Codec)
        for batch in batches:
            yield pd.Series([codec.encode(t) for t in batch], dtype=object)

    return packed(F.col(text))


def decode(texts: DataFrame, ids: str, rank_file: str) -> Column:
    """The bytes that the packed ids in column ``ids`` stand for; null stands for none."""
    ranks = vocabulary(texts.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = once_per_worker("ranks", ranks.value, Codec)
        for batch in batches:
            yield pd.Series([codec.decode(i) for i in batch], dtype=object)

    return raw(F.col(ids))


def encode_and_decode(texts: DataFrame, text: str, rank_file: str) -> Column:
    """Struct of ``ids``, as :func:`encode` gives them, and ``decoded``, the bytes decoded from these ids.

    Both steps share a worker and its encoding, so the ids travel once.
    """
    ranks = vocabulary(texts.sparkSession, rank_file)

    @F.pandas_udf("struct<ids: binary, decoded: binary>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = once_per_worker("ranks", ranks.value, Codec)
        for batch in batches:
            ids = [codec.encode(t) for t in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    return both(F.col(text))


def n_ids(ids: str) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the packed ids of each whole text in column ``ids`` (replacing one of that name)."""
    return docs.withColumn(ids, encode(docs, text, rank_file))
