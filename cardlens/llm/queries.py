"""The text operators applied to a folder of tables, one row per document or page.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark``, runs its operator over the whole
table, and returns short columns to store or compare: counts, checksums and
verdicts instead of texts.  Tokenizer files come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (
    byte_bpe, collocations, decontamination, html_extraction, line_dedup, quality_classifier, quality_rules, sharding,
    simhash, token_counts, token_files, url_rules,
)
from cardlens.operators.topk import top_k_per_group

SHARDS = 24
TOKEN_LIMIT = 2048
PHRASES = 2000
#: Web addresses to leave out of a corpus, with the exceptions: host, beginning of the path, verdict.
ADDRESS_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good, by its text, by its metadata and by both."""
    docs = _read(spark, folder, "documents")
    scored = quality_classifier.score_documents(docs, _read(spark, folder, "labels"), ["lang", "source", "n_chars"])
    return scored.select("doc_id", "quality.*").withColumn("kept", F.col("probability") >= 0.5)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, the firm limits' and the voting rules' verdict."""
    judged = quality_rules.judge(_read(spark, folder, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "good_probability")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and checksums of its ids and of the bytes decoded from them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    both = byte_bpe.encode_and_decode(docs, "text", tokenizer("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", both.alias("both")).select(
        "doc_id", byte_bpe.n_ids("both.ids").alias("n_tokens"), F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, _read(spark, folder, "benchmark")).select("doc_id", "found")
    n_hit = decontamination.words_inside(F.col("found.spans"))
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"))


def token_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back each one's start, length and checksum."""
    docs = _read(spark, folder, "documents")
    written = token_files.write_to_new_folder(docs, tokenizer("byte_bpe_50k.json"))
    rows = token_files.read_tokens(spark, written).select(
        "doc_id", "place", "n_tokens", token_files.crc32_of_ids().alias("ids_crc32"))
    return token_files.with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many were later copies of a run, and the text that remains."""
    cleaned = line_dedup.remove_repeated_lines(_read(spark, folder, "documents"), carry=["doc_id"])
    return cleaned.select("row.doc_id", "n_lines", "n_deleted", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its near-duplicate group."""
    grouped = simhash.group_near_duplicates(_read(spark, folder, "documents"), carry=["doc_id"])
    return grouped.select("row.doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page and its length."""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", html_extraction.main_text(pages).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot; equal texts share a shard and shards are near equal in bytes."""
    return sharding.shard_documents(_read(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most beyond chance."""
    mined = collocations.mine_collocations(_read(spark, folder, "documents").select("lang", "text"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_k_per_group(mined, ["group"], order, PHRASES).select(
        F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def page_address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host and path of each page's address, and whether the rules allow it."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_addresses(_read(spark, folder, "pages"), rules, carry=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
