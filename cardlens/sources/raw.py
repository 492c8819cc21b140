"""Raw input tables, one Parquet file (or folder) per table under a root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw inputs as they arrive before any load.
RAW_TABLES = ("users_data", "cards_data", "transactions_data", "mcc_codes", "mcc_json")


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Column types of the raw tables as they arrive (texts that hold numbers stay texts).
RAW_SCHEMAS = {
    "users_data": "id bigint, current_age int, retirement_age int, birth_year int, birth_month int, gender string, "
                  "address string, latitude string, longitude string, per_capita_income string, "
                  "yearly_income string, total_debt string, credit_score int, num_credit_cards int",
    "cards_data": "id bigint, client_id bigint, card_brand string, card_type string, card_number bigint, "
                  "expires string, cvv int, has_chip string, num_cards_issued int, credit_limit string, "
                  "acct_open_date string, year_pin_last_changed int, card_on_dark_web string",
    "transactions_data": "id bigint, date timestamp_ntz, client_id bigint, card_id bigint, amount string, "
                         "use_chip string, merchant_id bigint, merchant_city string, merchant_state string, "
                         "zip string, mcc int, errors string",
    "mcc_codes": "mcc_code string, description string",
    "mcc_json": "body string",
}


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one raw table with its declared schema.

    Catalyst prunes its columns and pushes filters; the declared schema
    spares a footer-reading job per scan.
    """
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Positional CSV scan of a file or folder, every field read as a string.

    Each file has a header line, which is skipped.  Fields are separated by
    commas and may be quoted with ``"``; a quoted field can hold commas, line
    breaks and doubled quotes.  Nothing between two commas is null, ``""`` is an
    empty text.  Lines end in LF or CRLF, the same in all files of ``path``; in
    CRLF files a CR that ends the last field of a line counts to the line end.
    ``columns`` names the fields in file order.  Records with too few or too many
    fields keep their text in ``_corrupt_record``.  One task reads a file from
    start to end, since only that tells which line breaks are quoted: large
    tables should come in several files.
    """
    empty = uuid.uuid4().hex  # stands for "" while the reader turns both forms into null
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_corrupt_record"]])
    rows = (spark.read.schema(schema)
            .options(header=True, quote='"', escape='"', mode="PERMISSIVE", emptyValue=empty, lineSep="\n",
                     columnNameOfCorruptRecord="_corrupt_record", multiLine=True, columnPruning=False)
            .csv(path))
    fields = {c: F.col(c) for c in columns}
    header = spark.read.text(path, lineSep="\n").first()
    if header and header[0].endswith("\r"):
        fields[columns[-1]] = F.nullif(F.regexp_replace(columns[-1], r"\r\z", ""), F.lit(""))
    return rows.select(*(F.when(c == empty, "").otherwise(c).alias(name) for name, c in fields.items()),
                       "_corrupt_record")


def read_csv_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw table from CSV files, typed as its Parquet form, with each malformed record's text in ``malformed``.

    A field that does not fit its type becomes null.
    """
    fields = T.StructType.fromDDL(RAW_SCHEMAS[name]).fields
    rows = read_raw_csv(spark, path, [f.name for f in fields])
    return rows.select(*[rows[f.name].try_cast(f.dataType).alias(f.name) for f in fields],
                       F.col("_corrupt_record").alias("malformed"))
