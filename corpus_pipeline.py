"""From raw documents to token ids, in stages that each write their result.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` under ``folder``
and passes the documents through ``STAGES``.  All stages but the last return
the columns of ``documents``; each result is written to shared storage and
read again, so a lost executor or a later failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from cardlens.llm.queries import tokenizer
from cardlens.sources.tables import staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the firm limits and the voting rules."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; one that was all copies goes."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    others = [c for c in docs.columns if c not in new]  # the text itself is stored and shuffled once
    cleaned = line_dedup.remove_repeated_lines(docs, carry=others).where(
        (F.col("n_deleted") == 0) | (F.col("n_deleted") < F.col("n_lines")))
    return cleaned.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no passage of the benchmark occurs."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed as little-endian unsigned 32-bit integers, and their number."""
    encoded = byte_bpe.encode_documents(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", byte_bpe.n_ids("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass ``documents`` through all stages and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
