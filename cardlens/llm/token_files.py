"""Token ids as Parquet files that allow reading parts of them.

A row holds a document's id, its place in the order, its token count and its
ids as a list column.  Ids are dictionary-encoded, which packs them into as
many bits as the distinct ids of a row group need, and fall back to delta
encoding; the number columns are delta-encoded.  Row groups and pages have a
set size and carry minimum and maximum values, so a reader of some documents,
or of the counts alone, skips the rest.  Files follow the document order.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm.segments import PATTERN, PackedIds, once_per_worker, vocabulary
from cardlens.operators.positions import PLACE_BITS
from cardlens.sources.tables import output_root

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
END_ID = 2


#: Bytes as the characters that stand for them in a byte-level vocabulary: printable ones as
#: themselves, the others in order from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_CHARACTERS = [chr(byte if byte in _PRINTABLE else 0x100 + _OTHERS.index(byte)) for byte in range(256)]
PUNCTUATION = frozenset(".,;:!?")


def _packed_ids(content: bytes) -> PackedIds:
    """Ids from the tokenizer's own BPE model, which is asked once for each piece of the split pattern.

    A segment that holds an added token goes through the whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_buffer(content)
    added = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)")
    tokenize, split, character = tokenizer.model.tokenize, regex.compile(PATTERN).findall, BYTE_CHARACTERS.__getitem__
    space = BYTE_CHARACTERS[0x20]

    def piece_ids(piece: str) -> bytes:
        return array("i", [token.id for token in tokenize("".join(map(character, piece.encode())))]).tobytes()

    def ids_after_space(rest: str) -> bytes:
        if rest.isalpha():
            if rest.isascii():
                return array("i", [token.id for token in tokenize(space + rest)]).tobytes()
            return piece_ids(" " + rest)
        if rest[-1:] in PUNCTUATION and rest[:-1].isalpha():
            return packed.after_space[rest[:-1]] + packed.segments[rest[-1]]
        return segment_ids(" " + rest)

    def segment_ids(segment: str) -> bytes:
        if added.search(segment):
            return array("i", tokenizer.encode(segment, add_special_tokens=False).ids).tobytes()
        pieces = split(segment)
        return piece_ids(segment) if len(pieces) == 1 else b"".join(map(packed.piece, pieces))

    packed = PackedIds(segment_ids, ids_after_space)
    return packed


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, text: str = "text", doc_id: str = "doc_id",
                 end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Texts are dealt into ranges of ``doc_id`` first and encoded after that
    shuffle, once.  A null or empty text gives ``end_id`` alone; rows without
    an id come first; rows that share an id are kept, next to each other, in
    the order of their texts.
    """
    content = vocabulary(docs.sparkSession, tokenizer_file)
    end = np.asarray([end_id], "<i4").tobytes()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = once_per_worker("token file ids", content.value, _packed_ids)
        for batch in batches:
            packed = [ids(t) + end for t in batch.to_pylist()]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
            # The lists are views of one buffer that holds the ids of all texts of the batch.
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.select("doc_id", F.monotonically_increasing_id().alias("place"), encode("text").alias("ids"))
     .select("doc_id", "place", F.size("ids").cast("long").alias("n_tokens"), "ids")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "true")
     .option("compression", "zstd").parquet(folder))


def write_to_new_folder(docs: DataFrame, tokenizer_file: str, **options) -> str:
    """:func:`write_tokens` into a new folder on the session's shared storage; returns the folder."""
    folder = f"{output_root(docs.sparkSession)}/token_files/{uuid.uuid4().hex}"
    write_tokens(docs, tokenizer_file, folder, **options)
    return folder


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The written documents: doc_id, place, n_tokens, ids.  Select the columns you need; others are not read."""
    return spark.read.schema("doc_id long, place long, n_tokens long, ids array<int>").parquet(folder)


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each one.

    Sums run within a file's rows; a table with one row per file holds what
    lies before it.
    """
    ranged = tokens.withColumn("_range", F.shiftright("place", PLACE_BITS))
    sums = ranged.groupBy("_range").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_range = Window.partitionBy("_range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum("n_tokens").over(in_range), F.lit(0))
    return (ranged.withColumn("_local", local).join(offsets, "_range")
            .withColumn("start", F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset"))


def crc32_of_ids(ids: str = "ids") -> Column:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc(F.col(ids))
