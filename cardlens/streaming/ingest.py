"""Exactly-once streaming ingest of raw transactions into an append-only table.

Arriving raw rows are cleaned exactly as the batch load cleans them.  Each
micro-batch drops the ids the table already holds (an anti join against
the stored id column) and ids repeated inside the batch, then is written
as an attempt of its own (:mod:`cardlens.streaming.batches`), partitioned by
month.  A batch that is already published is skipped and an unfinished
attempt is never read, so a restart neither loses nor doubles rows.  The
de-duplication state is the table itself, not a state store that would have
to hold every id ever seen in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.calendar import month_text
from cardlens.plans.load import TRANSACTIONS_SCHEMA
from cardlens.plans.normalize import typed_transactions
from cardlens.streaming.batches import merge_batches, publish, published, read_published

#: Files taken into one batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000

STORED_SCHEMA = T.StructType(TRANSACTIONS_SCHEMA.fields + [
    T.StructField("month", T.StringType()), T.StructField("batch_id", T.LongType())])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """All published rows of a streamed transactions table (empty if none yet)."""
    return read_published(spark, table, STORED_SCHEMA)


def raw_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw transaction files under ``source`` (a file, folder or glob) as a stream."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if not source.rstrip("/").endswith("*") and _is_file(spark, source):
        # A single file: stream it through a glob on its own name in its folder.
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        source = f"{folder}/{name}*"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)


def new_rows(batch: DataFrame, table: str) -> DataFrame:
    """Cleaned rows of a micro-batch whose ids the table does not hold yet.

    A repeated row is an exact copy, so it carries its original's date
    and the original sits in the same month folder.  Only the stored ids
    of the batch's months are read (partition pruning), not the whole table.
    """
    spark = batch.sparkSession
    # Copies are exact, so de-duplicating on every column is one row per id (hash aggregate, no sort).
    typed = typed_transactions(batch)
    cleaned = typed.dropDuplicates(typed.columns).withColumn("month", month_text("date"))
    # One value per calendar month present in the batch: bounded by the calendar span.
    months = [r.month for r in cleaned.select("month").distinct().collect()]
    known = [m for m in months if m is not None]
    in_months = F.col("month").isin(known) if known else F.lit(False)
    if len(known) < len(months):
        in_months = in_months | F.col("month").isNull()
    stored_ids = read_stored(spark, table).where(in_months).select("id")
    return cleaned.join(stored_ids, "id", "left_anti")


def append_batch(batch: DataFrame, batch_id: int, table: str,
                 after: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append one micro-batch to ``table`` once; replays of a committed batch do nothing."""
    spark = batch.sparkSession
    if batch_id not in published(spark, table):
        merge_batches(spark, table, STORED_SCHEMA, batch_id, "month")
        publish(new_rows(batch, table).repartitionByRange("month", "card_id", "date", "id"), table, batch_id, "month")
    if after is not None:
        after(read_published(spark, table, STORED_SCHEMA, batch_id), batch_id)


def run_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
               after: Callable[[DataFrame, int], None] | None = None,
               files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every file currently under ``source`` and stop (``availableNow``).

    Progress is recorded in ``checkpoint``; running again later picks up
    only files that arrived since.
    """
    query = (raw_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: append_batch(df, bid, table, after))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def append_transactions_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream raw rows under ``source`` into ``table``; return the table's rows, one per id."""
    run_ingest(spark, source, table, checkpoint, files_per_batch=files_per_batch)
    return read_stored(spark, table).drop("month", "batch_id")
