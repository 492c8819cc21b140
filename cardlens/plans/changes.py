"""A stored transactions table kept up to date with deliveries of changes.

Rows lie in one folder per month.  A small versioned list says which folder
holds each month now.  A delivery writes new folders for the months it touches
and then a new list, so readers see the whole delivery or nothing of it, and
months it does not touch are neither read beyond their ids nor written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.calendar import month_text
from cardlens.plans.load import TRANSACTIONS_SCHEMA
from cardlens.sources.tables import read_table, temporary_tables, write_table

#: Spark's folder name for rows without a partition value.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
LIST_SCHEMA = "month string, run string"


def _month_folders(spark: SparkSession, root: str) -> dict[str | None, str]:
    """The run whose folder holds each month's rows; one entry per calendar month."""
    return {r.month: r.run for r in read_table(spark, f"{root}/months").collect()}


def _rows_of_months(spark: SparkSession, root: str, folders: dict[str | None, str]) -> DataFrame:
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TRANSACTIONS_SCHEMA)}, {LIST_SCHEMA}"
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/rows/run={run}/month={month or NO_MONTH}" for month, run in folders.items()]
    return spark.read.schema(schema).option("basePath", f"{root}/rows").parquet(*paths)


def _write_months(rows: DataFrame, root: str, kept: dict[str | None, str]) -> None:
    """Write ``rows`` as a new run and list its months beside those in ``kept``."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    (rows.select(*TRANSACTIONS_SCHEMA.names, month_text("date").alias("month"))
     .repartitionByRange("month", "card_id", "date", "id").sortWithinPartitions("month", "card_id", "date", "id")
     .write.partitionBy("month").parquet(f"{root}/rows/run={run}"))
    written = spark.read.schema("id long, month string").parquet(f"{root}/rows/run={run}").select("month").distinct()
    months = kept | {r.month: run for r in written.collect()}
    write_table(spark.createDataFrame(list(months.items()), LIST_SCHEMA).coalesce(1), f"{root}/months")


def store_transactions(transactions: DataFrame, root: str) -> None:
    """Write cleaned transactions as the whole table under ``root``."""
    _write_months(transactions, root.rstrip("/"), {})


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The table as the last complete delivery left it."""
    root = root.rstrip("/")
    return _rows_of_months(spark, root, _month_folders(spark, root)).select(*TRANSACTIONS_SCHEMA.names)


def apply_changes(changes: DataFrame, root: str) -> list[str | None]:
    """Apply a delivery to the table under ``root`` by id; return the months that were rewritten.

    ``changes`` has the table's columns and ``cancelled``.  A row whose id is stored
    replaces the stored one, in whichever month that lies; another is new; a
    cancelled one removes it.  Repeated rows count once, so a delivery can be
    applied again.  Of different rows with one id, a cancellation wins, then the
    latest date.  One delivery at a time may write to a table.
    """
    spark, root = changes.sparkSession, root.rstrip("/")
    columns = TRANSACTIONS_SCHEMA.names
    latest = F.max_by(F.struct(*columns, "cancelled"), F.struct("cancelled", "date", "amount"))
    with temporary_tables(spark) as keep:
        last = keep(changes.groupBy(F.col("id").alias("_id")).agg(latest.alias("last")).select("last.*"))
        folders = _month_folders(spark, root)
        stored = _rows_of_months(spark, root, folders)
        old = stored.select("id", "month").join(last.select("id"), "id", "left_semi").select("month")
        new = last.where(~F.col("cancelled")).select(*columns)
        touched = [r.month for r in old.union(new.select(month_text("date"))).distinct().collect()]
        if not touched:
            return []
        before = _rows_of_months(spark, root, {m: run for m, run in folders.items() if m in touched})
        rows = before.select(*columns).join(last.select("id"), "id", "left_anti").union(new)
        _write_months(rows, root, {m: run for m, run in folders.items() if m not in touched})
        return touched
