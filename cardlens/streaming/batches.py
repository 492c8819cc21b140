"""Batch outputs that survive a stop at any point and stay few.

Every attempt to write a batch gets a folder of its own,
``batch_id=N/attempt=<id>``.  Spark puts ``_SUCCESS`` there when the write is
complete, which publishes the attempt.  Readers list published attempts only,
so what a killed write leaves behind is never read, and a restart writes the
batch anew beside it.

Once ``MOST_BATCHES`` have come together, their rows are written as one table,
``from=M/merged/attempt=<id>``, before batch ``M``.  When that is complete, batches
from ``M`` on go to ``from=M`` and readers look nowhere else.  Until then the
earlier folders count, so a stop during the merge changes nothing.  The library
deletes no rows: earlier folders may expire once no reader that started before
the merge is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_BATCHES = 50


@dataclass
class Stored:
    """What readers of a table see: the merged rows of batches before ``start``, and each later batch."""

    start: int
    base: str
    merged: str | None
    batches: dict[int, str]

    def __contains__(self, batch_id: int) -> bool:
        return batch_id < self.start or batch_id in self.batches


def _complete(spark: SparkSession, folders: str, key: str) -> dict[int, str]:
    """The first complete attempt for each number after ``key`` in the folders that match a glob pattern."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folders}/attempt=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    found: dict[int, str] = {}
    for folder in sorted(file.getPath().getParent().toString() for file in files):
        found.setdefault(int(folder.rsplit(f"/{key}=", 1)[1].split("/")[0]), folder)
    return found


def published(spark: SparkSession, root: str) -> Stored:
    """The current state of the table under ``root``; a batch is ``in`` it once it is published."""
    root = root.rstrip("/")
    merged = _complete(spark, f"{root}/from=*/merged", "from")
    start = max(merged, default=0)
    base = f"{root}/from={start}" if merged else root
    return Stored(start, base, merged.get(start), _complete(spark, f"{base}/batch_id=*", "batch_id"))


def publish(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write a batch as a new attempt."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{published(df.sparkSession, root).base}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def merge_batches(spark: SparkSession, root: str, schema: T.StructType, batch_id: int, partition_by: str | None = None,
                  shorten: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Before batch ``batch_id`` is written, put the table's rows together if it has many batches.

    ``shorten`` may replace the rows by fewer that say the same; they keep their
    columns, with ``batch_id`` that of the latest row they stand for.
    """
    if len(published(spark, root).batches) < MOST_BATCHES:
        return
    rows = read_published(spark, root, schema)
    rows = shorten(rows).select(*schema.names) if shorten else rows
    if partition_by:  # few files for each value, yet a value with very many rows is written by several tasks
        rows = rows.repartitionByRange(partition_by, F.xxhash64(*rows.columns))
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(f"{root.rstrip('/')}/from={batch_id}/merged/attempt={uuid.uuid4().hex}")


def read_published(spark: SparkSession, root: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """Rows of all published batches, or of one, with their ``batch_id``; empty if there are none."""
    stored = published(spark, root)
    folders = [folder for batch, folder in stored.batches.items() if batch_id in (None, batch)]
    found = spark.createDataFrame([], schema)
    if folders:
        base = folders[0].rsplit("/batch_id=", 1)[0]
        found = spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.names)
    if stored.merged and (batch_id is None or batch_id < stored.start):
        merged = spark.read.schema(schema).parquet(stored.merged).select(*schema.names)
        merged = merged if batch_id is None else merged.where(F.col("batch_id") == batch_id)
        found = found.union(merged) if folders else merged
    return found
