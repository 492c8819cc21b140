"""Bulk load of the raw inputs into seven typed, normalised tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.calendar import month_text
from cardlens.plans import audits, normalize
from cardlens.plans.cleaning_sql import with_clean
from cardlens.plans.normalize import BUILD_TRANSACTION_ERRORS_SQL, BUILD_USER_LOCATIONS_SQL
from cardlens.sources.merchant_categories import load_merchant_categories, read_categories_json
from cardlens.sources.raw import read_csv_records
from cardlens.sources.tables import current_version, read_table, temporary_tables, write_table

TABLE_ORDER = ["user_locations", "users", "cards", "merchant_categories", "zip_codes", "transactions",
               "transaction_errors"]

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.TimestampNTZType()),
    T.StructField("card_id", T.LongType()), T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("use_chip", T.StringType()), T.StructField("merchant_id", T.LongType()),
    T.StructField("zip", T.StringType()), T.StructField("mcc", T.IntegerType()),
])


def save_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of what was written."""
    write_table(df, path, mode)
    return read_table(df.sparkSession, path)


def write_transactions_by_month(transactions: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write cleaned transactions partitioned by ``yyyy-MM`` month and scan the folder back.

    Rows are range-partitioned by (month, card, date, id) before the write,
    so each month folder holds a few large files sorted by card and date,
    and a date filter on read prunes both folders and row groups.  Rows with
    a null date go to the null-month folder.  ``mode='append'`` adds rows
    without key checks.
    """
    with_month = transactions.withColumn("month", month_text("date"))
    write_table(with_month, path, mode, partition_by=["month"], sort_by=["card_id", "date", "id"])
    return read_transactions_by_month(transactions.sparkSession, path)


def read_transactions_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Scan a month-partitioned transactions folder; ``month`` stays text."""
    schema = T.StructType(TRANSACTIONS_SCHEMA.fields + [T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(current_version(spark, path))


def transactions_in_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= date <= end`` from a month-partitioned folder.

    The month bounds prune partition folders; the date bounds prune row
    groups inside them.
    """
    stored = read_transactions_by_month(spark, path)
    return stored.where((F.col("month") >= start[:7]) & (F.col("month") <= end[:7])
                        & F.col("date").between(F.lit(start).cast("timestamp_ntz"),
                                                F.lit(end).cast("timestamp_ntz")))


def load_card_database(raw_users: DataFrame, raw_cards: DataFrame, raw_tx: DataFrame, raw_mcc: DataFrame,
                       out_root: str, audit: bool = True, quarantine: bool = False) -> DataFrame:
    """Build and write the seven tables under ``out_root``, replacing earlier copies.

    Each raw input is read once and copied to shared storage for the time of the
    load; the tables and the audits read the copies.  Returns ``(table_name, row_count)`` read from
    the written tables.  With ``audit`` the key, reference and domain audits
    of the raw inputs are written under ``out_root/audits``.  With
    ``quarantine`` the raw transactions are checked against the load rules;
    failing rows and their reasons go to ``out_root/quarantine`` and only
    passing rows reach the three transaction tables.  The audits still see
    all raw rows.
    """
    with temporary_tables(raw_tx.sparkSession) as keep:
        return _load(*map(keep, (raw_users, raw_cards, raw_tx, raw_mcc)), out_root.rstrip("/"), audit, quarantine)


def _load(raw_users: DataFrame, raw_cards: DataFrame, raw_tx: DataFrame, raw_mcc: DataFrame, root: str,
          audit: bool, quarantine: bool) -> DataFrame:
    """:func:`load_card_database` from stored inputs."""
    from cardlens.plans.validate import quarantine_raw_transactions

    spark = raw_tx.sparkSession
    passing = quarantine_raw_transactions(raw_tx, raw_cards, raw_mcc, f"{root}/quarantine") if quarantine else raw_tx
    built = {
        "user_locations": normalize.build_user_locations(raw_users),
        "users": normalize.build_users(raw_users),
        "cards": normalize.build_cards(raw_cards),
        "merchant_categories": load_merchant_categories(raw_mcc, "csv"),
        "zip_codes": normalize.build_zip_codes(passing),
        "transactions": normalize.build_transactions(passing),
        "transaction_errors": normalize.build_transaction_errors(passing),
    }
    for name in TABLE_ORDER:
        if name == "transactions":
            write_transactions_by_month(built[name], f"{root}/{name}")
        else:
            write_table(built[name], f"{root}/{name}")
    if audit:
        for name, job in (("primary_keys", audits.audit_primary_keys),
                          ("foreign_keys", audits.audit_foreign_keys),
                          ("domains", audits.audit_domains)):
            write_table(job(raw_users, raw_cards, raw_tx, raw_mcc), f"{root}/audits/{name}")
    counts = [read_table(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_card_files(spark: SparkSession, users: str, cards: str, transactions: str, categories: str,
                    out_root: str, audit: bool = True, quarantine: bool = False) -> DataFrame:
    """:func:`load_card_database` from three CSV files or folders and the JSON file of category codes.

    Records with too few or too many fields are loaded nowhere; their text is
    stored in ``out_root/malformed_records`` as ``(table_name, record)``.
    """
    root, paths = out_root.rstrip("/"), {"users_data": users, "cards_data": cards, "transactions_data": transactions}
    with temporary_tables(spark) as keep:
        records = {name: keep(read_csv_records(spark, path, name)) for name, path in paths.items()}
        malformed = [rows.where("malformed IS NOT NULL").select(F.lit(name).alias("table_name"),
                                                                F.col("malformed").alias("record"))
                     for name, rows in records.items()]
        write_table(reduce(DataFrame.union, malformed), f"{root}/malformed_records")
        good = [rows.where("malformed IS NULL").drop("malformed") for rows in records.values()]
        return _load(*good, read_categories_json(spark, categories), root, audit, quarantine)


def loaded_columns(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows and nulls of every column of the seven tables under ``out_root``.

    Each table is read once; one row per task leaves the scan.
    """
    reports = []
    for name in TABLE_ORDER:
        table = read_table(spark, f"{out_root.rstrip('/')}/{name}")
        columns = [c for c in table.columns if (name, c) != ("transactions", "month")]  # names the folders only
        counts = table.agg(F.count(F.lit(1)).alias("row_count"),
                           *(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        each = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns))
        reports.append(counts.select("row_count", F.explode(each).alias("column")).select(
            F.lit(name).alias("table_name"), "column.column_name", "row_count", "column.null_count"))
    return reduce(DataFrame.union, reports)


# --- DuckDB statements of the same results, used by the tests --------------
WRITE_TRANSACTIONS_BY_MONTH_SQL = with_clean("""SELECT *, strftime("date", '%Y-%m') AS month FROM tx""")

LOAD_MERCHANT_CATEGORIES_SQL = """
SELECT DISTINCT TRY_CAST(trim(mcc_code) AS INTEGER) AS mcc_code, description FROM mcc_codes
WHERE TRY_CAST(trim(mcc_code) AS INTEGER) IS NOT NULL
"""

LOAD_CARD_DATABASE_SQL = with_clean(f"""
SELECT 'user_locations' AS table_name, count(*) AS row_count FROM ({BUILD_USER_LOCATIONS_SQL})
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'cards', count(*) FROM cards
UNION ALL SELECT 'merchant_categories', count(*) FROM ({LOAD_MERCHANT_CATEGORIES_SQL})
UNION ALL SELECT 'zip_codes', count(*) FROM zips
UNION ALL SELECT 'transactions', count(*) FROM tx
UNION ALL SELECT 'transaction_errors', count(*) FROM ({BUILD_TRANSACTION_ERRORS_SQL})
""")
