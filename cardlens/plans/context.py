"""Cleaned tables built lazily from a folder of raw inputs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators.dedupe import tasks_for
from cardlens.plans import normalize
from cardlens.sources.merchant_categories import load_merchant_categories
from cardlens.sources.raw import read_raw
from cardlens.sources.tables import read_table


@dataclass
class CardTables:
    """Raw inputs under ``root`` and the cleaned tables derived from them.

    Every property is a lazy DataFrame; a job that uses two of them reads
    each raw file once per action and Catalyst prunes the columns it does
    not need.  Build one with :meth:`from_raw`, or pass already-loaded
    tables to the job functions directly.
    """

    spark: SparkSession
    root: str

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str) -> "CardTables":
        return cls(spark, root)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def users(self) -> DataFrame:
        return normalize.build_users(self.raw("users_data"))

    @cached_property
    def cards(self) -> DataFrame:
        return normalize.build_cards(self.raw("cards_data"))

    @cached_property
    def transactions(self) -> DataFrame:
        return normalize.build_transactions(self.raw("transactions_data"))

    def transactions_with(self, *columns: str) -> DataFrame:
        """Transactions with their id and these columns only; no others are read or shuffled."""
        return normalize.build_transactions(self.raw("transactions_data"), list(columns))

    @cached_property
    def tasks(self) -> list[int]:
        """How many tasks should share what is grouped from the transactions; see ``tasks_for``."""
        return tasks_for(self.raw("transactions_data"))

    @cached_property
    def merchant_categories(self) -> DataFrame:
        return load_merchant_categories(self.raw("mcc_codes"), "csv")

    @cached_property
    def zip_codes(self) -> DataFrame:
        return normalize.build_zip_codes(self.raw("transactions_data"))

    @cached_property
    def user_locations(self) -> DataFrame:
        return normalize.build_user_locations(self.raw("users_data"))

    @cached_property
    def transaction_errors(self) -> DataFrame:
        return normalize.build_transaction_errors(self.raw("transactions_data"))


class LoadedTables(CardTables):
    """Cleaned tables read back from a folder written by ``load_card_database``.

    Analytics over these skip the raw parsing and de-duplication: load once,
    then run any number of jobs.  ``transactions`` keeps its ``month``
    partition column, so a filter on month prunes whole folders.
    """

    @classmethod
    def from_loaded(cls, spark: SparkSession, root: str) -> "LoadedTables":
        return cls(spark, root)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.root.rstrip('/')}/{name}")

    @cached_property
    def users(self) -> DataFrame:
        return self._table("users")

    @cached_property
    def cards(self) -> DataFrame:
        return self._table("cards")

    @cached_property
    def transactions(self) -> DataFrame:
        from cardlens.plans.load import read_transactions_by_month
        return read_transactions_by_month(self.spark, f"{self.root.rstrip('/')}/transactions")

    def transactions_with(self, *columns: str) -> DataFrame:
        return self.transactions

    @cached_property
    def tasks(self) -> list[int]:
        return tasks_for(self.transactions)

    @cached_property
    def merchant_categories(self) -> DataFrame:
        return self._table("merchant_categories")

    @cached_property
    def zip_codes(self) -> DataFrame:
        return self._table("zip_codes")

    @cached_property
    def user_locations(self) -> DataFrame:
        return self._table("user_locations")

    @cached_property
    def transaction_errors(self) -> DataFrame:
        return self._table("transaction_errors")


def register_views(tables: CardTables, for_text: str | None = None) -> list[str]:
    """Name the seven cleaned tables and three saved views for any ``spark.sql`` text, whatever the case.

    The sample's rows are numbered when it is named; all others read nothing
    until queried.  With ``for_text`` only names that occur in that text are
    registered.  Returns the registered names.
    """
    from cardlens.plans import anomaly, spending

    views = {
        "Users": lambda: tables.users,
        "Cards": lambda: tables.cards,
        "Transactions": lambda: tables.transactions.select(*normalize.TX_COLUMNS),
        "TransactionErrors": lambda: tables.transaction_errors,
        "MerchantCategories": lambda: tables.merchant_categories,
        "ZipCodes": lambda: tables.zip_codes,
        "UserLocations": lambda: tables.user_locations,
        "Transactions_Sample": lambda: normalize.transaction_sample(tables.transactions.select(*normalize.TX_COLUMNS)),
        "UserSpendingSummaryMonthly": lambda: spending.user_period_summary(
            tables.transactions_with("date", "card_id", "amount"), tables.cards, tables.users),
        "Rapid_Transaction_Alerts": lambda: anomaly.rapid_alerts(
            tables.transactions_with("date", "card_id", "amount", "merchant_id")),
    }
    named = [name for name in views if for_text is None or name.lower() in for_text.lower()]
    for name in named:
        views[name]().createOrReplaceTempView(name)
    return named


#: Who spent in the month of the summary, and how many rapid uses their cards had in the year.
ALERTS_OF_SPENDERS = """
SELECT s.id, s.total_transactions, s.total_spent, coalesce(a.alerts, 0) AS alerts
FROM UserSpendingSummaryMonthly s
LEFT JOIN (SELECT c.client_id, count(*) AS alerts
           FROM Rapid_Transaction_Alerts r JOIN Cards c ON c.id = r.card_id GROUP BY c.client_id) a
  ON a.client_id = s.id
ORDER BY alerts DESC, s.id
"""


def answer_sql(tables: CardTables, text: str = ALERTS_OF_SPENDERS) -> DataFrame:
    """The answer to any SQL text over the named tables and views of :func:`register_views`."""
    register_views(tables, text)
    return tables.spark.sql(text)
