"""Writing and reading stored tables under a shared output folder."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: ``<spark.checkpoint.dir>/cardlens``.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can
    reach, so tables written there survive the loss of any executor.  In local
    mode without that setting, this process uses one new temporary folder;
    any other session must set it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.partition("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a shared folder for written tables")
        root = _local_folder()
    return f"{root.rstrip('/')}/cardlens"


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="cardlens-")


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest finished version of a table; ``path`` itself if it holds no versions."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((file.getPath().getParent().toString() for file in found), default=path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet under ``path``, to be read with :func:`read_table`.

    ``mode='overwrite'`` writes a new version beside the earlier ones.  It
    becomes the table once it is complete, so readers see the old rows or the
    new ones, a killed write changes nothing, and no file is removed.
    ``mode='append'`` adds files to the current version without key checks.

    With ``partition_by`` the rows are range-partitioned on the partition
    columns followed by ``sort_by``: each output folder is written by few
    tasks (few, large files), yet a folder holding a third of all rows is
    still split over many tasks.  ``sort_by`` also orders rows inside files
    so row-group statistics prune range filters on read.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    folder = current_version(df.sparkSession, path)
    if mode == "overwrite" or folder == path:
        folder = f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out = df
    if partition_by:
        out = out.repartitionByRange(*(list(partition_by) + list(sort_by or [])))
    if sort_by:
        out = out.sortWithinPartitions(*((partition_by or []) + sort_by))
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan the current version of a table; partition columns are discovered."""
    return spark.read.parquet(current_version(spark, path))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new shared folder and read back.

    Cuts the lineage before a table is read several times: a lost executor
    re-reads files from shared storage instead of recomputing the plan.
    """
    path = f"{output_root(df.sparkSession)}/staged/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a table once, like :func:`staged`, until the block ends.

    The tables lie in one new shared folder, which is deleted at the end of the
    block, so nothing that is returned from it may still read them.  After a
    killed run the folder stays, under ``staged/run-*``.
    """
    folder = f"{output_root(spark)}/staged/run-{uuid.uuid4().hex}"

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
