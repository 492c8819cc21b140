"""Cleaning and normalisation of the raw inputs into typed tables.

Each builder is a lazy transformation of one raw table.  Raw rows that
share a key are exact copies, so "one row per key" is a key
de-duplication (one shuffle on a near-unique key, never skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import money_value
from cardlens.plans.cleaning_sql import money_sql as _money, with_clean as _with, zip_sql as _zip
from cardlens.functions.text import canonical_spelling
from cardlens.functions.zipcode import zip_value
from cardlens.operators.dedupe import one_row_per_key

# Allowed spellings of the enumerated columns.
CARD_BRANDS = ["Visa", "Mastercard", "Amex", "Discover"]
CARD_TYPES = ["Credit", "Debit", "Debit (Prepaid)"]
CHIP_FLAGS = ["YES", "NO"]
DARK_WEB_FLAGS = ["Yes", "No"]
USE_CHIP_VALUES = ["Swipe Transaction", "Online Transaction", "Chip Transaction"]
# Known transaction error labels.
ERROR_LABELS = ["Bad Card Number", "Bad CVV", "Bad Expiration", "Bad PIN", "Bad Zipcode",
                "Insufficient Balance", "Technical Glitch"]

TX_COLUMNS = ["id", "date", "card_id", "amount", "use_chip", "merchant_id", "zip", "mcc"]

USER_MONEY_COLUMNS = ["per_capita_income", "yearly_income", "total_debt"]
COORDINATE_TYPE = "decimal(9,6)"


def clean_money_values(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """``key`` plus each named money column replaced by its exact value; one row per input row.

    Names that are not columns of ``df`` are skipped.
    """
    present = [c for c in columns if c in df.columns]
    return df.select(F.col(key), *[money_value(c).alias(c) for c in present])


def clean_money_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each named money-text column replaced by its exact value; other columns kept.

    Names that are not columns of ``df`` are skipped.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: money_value(c) for c in present})


def clean_zip_column(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the named raw zip column replaced by its 5-character zip value."""
    return df.withColumn(column, zip_value(column))


def clean_zip_values(raw_tx: DataFrame) -> DataFrame:
    """``id`` and the 5-character zip value of every raw transaction row."""
    return raw_tx.select("id", zip_value("zip").alias("zip"))


def build_users(raw_users: DataFrame) -> DataFrame:
    """Users table: one row per id, address dropped, coordinates and money typed.

    Rows are typed before the de-duplication so the shuffle carries
    fixed-width values (hash aggregation) instead of raw texts.
    """
    return one_row_per_key(raw_users.select(
        F.col("id").cast("bigint").alias("id"),
        "current_age", "retirement_age", "birth_year", "birth_month", "gender",
        F.trim("latitude").try_cast(COORDINATE_TYPE).alias("latitude"),
        F.trim("longitude").try_cast(COORDINATE_TYPE).alias("longitude"),
        *[money_value(c).alias(c) for c in USER_MONEY_COLUMNS],
        "credit_score", "num_credit_cards",
    ), ["id"])


def build_user_locations(raw_users: DataFrame) -> DataFrame:
    """One address per coordinate pair: that of the lowest user id having the pair.

    ``min_by`` over ``(id, address)`` is a partial aggregate, so a pair shared
    by a third of all users still ships one row per task.
    """
    typed = raw_users.select(
        "id", "address",
        F.trim("latitude").try_cast(COORDINATE_TYPE).alias("latitude"),
        F.trim("longitude").try_cast(COORDINATE_TYPE).alias("longitude"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return typed.groupBy("latitude", "longitude").agg(
        F.min_by("address", "id").alias("address"))


def build_cards(raw_cards: DataFrame) -> DataFrame:
    """Cards table: one row per id, enumerations in their listed spelling, limit in whole dollars."""
    return one_row_per_key(raw_cards.select(
        "id", "client_id",
        canonical_spelling("card_brand", CARD_BRANDS).alias("card_brand"),
        canonical_spelling("card_type", CARD_TYPES).alias("card_type"),
        "card_number", "expires", "cvv",
        canonical_spelling("has_chip", CHIP_FLAGS).alias("has_chip"),
        "num_cards_issued",
        money_value("credit_limit").try_cast("int").alias("credit_limit"),
        "acct_open_date", "year_pin_last_changed",
        canonical_spelling("card_on_dark_web", DARK_WEB_FLAGS).alias("card_on_dark_web"),
    ), ["id"])


def typed_transactions(raw_tx: DataFrame) -> DataFrame:
    """Row-wise typing of the transaction columns that ``raw_tx`` has, without de-duplication."""
    typed = {"amount": money_value, "use_chip": lambda c: canonical_spelling(c, USE_CHIP_VALUES), "zip": zip_value}
    return raw_tx.select(*[typed.get(c, F.col)(c).alias(c) for c in TX_COLUMNS if c in raw_tx.columns])


def build_transactions(raw_tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Transactions fact table: one row per id, amount and zip parsed.

    Client id, city, state and errors are dropped (they live in cards,
    zip codes and transaction errors).  Orphan cards and codes and late
    rows are kept.

    ``columns`` names what the caller reads besides ``id``; nothing else
    leaves the scan or is shuffled.  Raw rows with equal ids are exact
    copies, so distinct rows of any columns with the id are one per id.
    Filters on them pass below the shuffle (one on the parsed amount is
    rewritten onto the raw text), those on date and card into the Parquet
    scan.  Parsing runs after the shuffle, once per distinct row.
    """
    wanted = [c for c in TX_COLUMNS if columns is None or c == "id" or c in columns]
    return typed_transactions(one_row_per_key(raw_tx.select(*wanted), wanted, large=True))


def build_zip_codes(raw_tx: DataFrame) -> DataFrame:
    """One city and state per zip value: those of the lowest transaction id with it.

    The lowest id is a number, so it is found by hash aggregation with one
    row per zip text and task; only distinct texts are parsed.  The few ids
    found then fetch their places.
    """
    texts = raw_tx.where(F.col("zip").isNotNull()).groupBy("zip").agg(F.min("id").alias("id"))
    zips = texts.select("id", zip_value("zip").alias("zip"))
    first = zips.where(F.col("zip").isNotNull()).groupBy("zip").agg(F.min("id").alias("id"))
    places = raw_tx.select("id", F.col("merchant_city").alias("city"), F.col("merchant_state").alias("state"))
    return places.join(first, "id").select("zip", "city", "state").distinct()


def error_pieces(errors: str = "errors") -> "F.Column":
    """Trimmed, non-blank, distinct pieces of a comma-separated error list."""
    pieces = F.transform(F.split(F.col(errors), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def build_transaction_errors(raw_tx: DataFrame) -> DataFrame:
    """One row per distinct ``(transaction_id, error)`` label of the error lists.

    Only rows that carry an error list are exploded, and the de-duplication
    runs on the exploded ``(id, error)`` pairs, which is all it needs.
    """
    exploded = (raw_tx.where(F.col("errors").isNotNull())
                .select(F.col("id").alias("transaction_id"), F.explode(error_pieces()).alias("error")))
    return exploded.dropDuplicates(["transaction_id", "error"])


def transaction_sample(transactions: DataFrame, modulus: int = 133, cap: int = 100_000) -> DataFrame:
    """Deterministic sample: ids that are multiples of ``modulus``, the ``cap`` smallest.

    A plain ``orderBy('id').limit(cap)`` keeps up to ``cap`` rows in every
    task and merges them all in one task.  Instead the qualifying rows get
    their exact position in id order from the distributed range-numbering
    operator, and rows at positions below ``cap`` are kept: no task ever
    holds more than one id range.
    """
    from cardlens.operators.positions import global_positions

    qualifying = transactions.where(F.col("id") % modulus == 0)
    placed, _ = global_positions(qualifying, ["id"], "_pos")
    return placed.where(F.col("_pos") < cap).drop("_pos")


# --- DuckDB statements of the same results, used by the tests --------------

BUILD_USERS_SQL = _with("SELECT * FROM users")
BUILD_CARDS_SQL = _with("SELECT * FROM cards")
BUILD_TRANSACTIONS_SQL = _with("SELECT * FROM tx")
BUILD_ZIP_CODES_SQL = _with("SELECT * FROM zips")
BUILD_USER_LOCATIONS_SQL = """
SELECT lat AS latitude, lon AS longitude, arg_min({'a': address}, id).a AS address FROM (
  SELECT id, address, TRY_CAST(trim(latitude) AS DECIMAL(9,6)) AS lat, TRY_CAST(trim(longitude) AS DECIMAL(9,6)) AS lon
  FROM users_data) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon
"""
BUILD_TRANSACTION_ERRORS_SQL = """
SELECT DISTINCT id AS transaction_id, e AS error FROM (
  SELECT id, regexp_replace(unnest(string_split(errors, ',')), '^\\s+|\\s+$', '', 'g') AS e
  FROM transactions_data WHERE errors IS NOT NULL) WHERE e <> ''
"""
CLEAN_MONEY_VALUES_SQL = f"""
SELECT id, {_money('per_capita_income')} AS per_capita_income, {_money('yearly_income')} AS yearly_income,
  {_money('total_debt')} AS total_debt FROM users_data
"""
CLEAN_ZIP_VALUES_SQL = f"SELECT id, {_zip('zip')} AS zip FROM transactions_data"
TRANSACTION_SAMPLE_SQL = _with("SELECT * FROM tx WHERE id % 133 = 0 ORDER BY id LIMIT 100000")
