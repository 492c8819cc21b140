"""Merchant category codes, from the two-column table or the JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_merchant_categories(raw: DataFrame, fmt: str = "csv") -> DataFrame:
    """Typed ``(mcc_code int, description string)`` rows, one per code.

    ``fmt='csv'`` expects the two-column table ``(mcc_code, description)``;
    ``fmt='json'`` expects rows with a ``body`` column, each holding one JSON
    object that maps code text to description.  Descriptions are kept as
    written; codes that share a description stay separate rows.
    """
    if fmt == "csv":
        out = raw.select(
            F.trim(F.col("mcc_code")).try_cast("int").alias("mcc_code"),
            F.col("description"),
        )
    elif fmt == "json":
        pairs = raw.select(F.explode(F.from_json("body", "map<string,string>")).alias("code", "description"))
        out = pairs.select(
            F.trim(F.col("code")).try_cast("int").alias("mcc_code"),
            F.col("description"),
        )
    else:
        raise ValueError("fmt must be 'csv' or 'json'")
    return out.where(F.col("mcc_code").isNotNull()).dropDuplicates(["mcc_code"])


def read_categories_json(spark: SparkSession, path: str) -> DataFrame:
    """Code and description texts of a JSON file that maps one to the other, as the raw two-column table."""
    bodies = spark.read.text(path, wholetext=True)
    return bodies.select(F.explode(F.from_json("value", "map<string,string>")).alias("mcc_code", "description"))
