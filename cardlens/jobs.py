"""Ready-to-run jobs: each takes a session and the folder of raw inputs.

Every function reads the raw tables under ``root`` (``users_data``,
``cards_data``, ``transactions_data``, ``mcc_codes``, ``mcc_json``), cleans
them lazily and returns the job's result as a DataFrame.  Jobs that write
tables put them in a fresh folder of this run under
``<spark.checkpoint.dir>/cardlens`` (shared storage on a cluster), so no
earlier output is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans import (
    anomaly, audits, card_risk, categories, dashboard, errors, lifecycle, load, normalize, profile, reports, retention,
    spending, summaries, trends, validate,
)
from cardlens.plans.context import CardTables, answer_sql
from cardlens.sources.merchant_categories import load_merchant_categories as categories_from
from cardlens.sources.tables import output_root, read_table


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for this run of ``job`` under the shared output root."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def _t(spark: SparkSession, root: str) -> CardTables:
    return CardTables.from_raw(spark, root)


def _written(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    return load.save_and_read(df, f"{run_folder(spark, job)}/{table}")


# --- load and cleaning ----------------------------------------------------

def build_users(spark, root):
    return _written(spark, _t(spark, root).users, "build_users", "users")


def build_cards(spark, root):
    return _written(spark, _t(spark, root).cards, "build_cards", "cards")


def build_user_locations(spark, root):
    t = _t(spark, root)
    return _written(spark, normalize.build_user_locations(t.raw("users_data")), "build_user_locations",
                    "user_locations")


def build_zip_codes(spark, root):
    return _written(spark, _t(spark, root).zip_codes, "build_zip_codes", "zip_codes")


def build_transaction_errors(spark, root):
    t = _t(spark, root)
    return _written(spark, normalize.build_transaction_errors(t.raw("transactions_data")),
                    "build_transaction_errors", "transaction_errors")


def build_transactions(spark, root):
    return _written(spark, _t(spark, root).transactions, "build_transactions", "transactions")


def clean_money_values(spark, root):
    return normalize.clean_money_values(_t(spark, root).raw("users_data"), normalize.USER_MONEY_COLUMNS)


def clean_zip_values(spark, root):
    return normalize.clean_zip_values(_t(spark, root).raw("transactions_data"))


def load_merchant_categories(spark, root, fmt="csv"):
    t = _t(spark, root)
    raw = t.raw("mcc_codes" if fmt == "csv" else "mcc_json")
    return _written(spark, categories_from(raw, fmt), "load_merchant_categories", "merchant_categories")


def load_card_database(spark, root):
    t = _t(spark, root)
    return load.load_card_database(t.raw("users_data"), t.raw("cards_data"), t.raw("transactions_data"),
                                   t.raw("mcc_codes"), run_folder(spark, "load_card_database"))


def write_transactions_by_month(spark, root):
    return load.write_transactions_by_month(_t(spark, root).transactions,
                                            f"{run_folder(spark, 'write_transactions_by_month')}/transactions")


def transaction_sample(spark, root):
    return _written(spark, normalize.transaction_sample(_t(spark, root).transactions), "transaction_sample",
                    "transaction_sample")


def validate_raw_transactions(spark, root):
    t = _t(spark, root)
    folder = run_folder(spark, "validate_raw_transactions")
    passing = validate.quarantine_raw_transactions(t.raw("transactions_data"), t.raw("cards_data"), t.raw("mcc_codes"),
                                                   f"{folder}/quarantine")
    load.write_transactions_by_month(normalize.build_transactions(passing), f"{folder}/transactions")
    return validate.read_quarantine(spark, f"{folder}/quarantine")


def sql_over_named_views(spark, root):
    return answer_sql(_t(spark, root))


# --- streaming ------------------------------------------------------------

def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    return folder, f"{folder}/_checkpoint"


def append_transactions_stream(spark, root):
    from cardlens.streaming import ingest
    folder, checkpoint = _stream_folders(spark, "append_transactions_stream")
    return ingest.append_transactions_stream(spark, f"{root}/transactions_data.parquet", f"{folder}/transactions",
                                             checkpoint)


def monthly_summary_stream(spark, root):
    from cardlens.streaming import monthly
    folder, checkpoint = _stream_folders(spark, "monthly_summary_stream")
    return monthly.monthly_summary_stream(spark, f"{root}/transactions_data.parquet", _t(spark, root).cards,
                                          f"{folder}/transactions", f"{folder}/summary", checkpoint)


def rapid_transactions_stream(spark, root):
    from cardlens.streaming import rapid
    folder, checkpoint = _stream_folders(spark, "rapid_transactions_stream")
    return rapid.rapid_transactions_stream(spark, f"{root}/transactions_data.parquet", f"{folder}/transactions",
                                           f"{folder}/alerts", checkpoint)


# --- audits ---------------------------------------------------------------

def _raw4(spark, root):
    t = _t(spark, root)
    return t.raw("users_data"), t.raw("cards_data"), t.raw("transactions_data"), t.raw("mcc_codes")


def audit_primary_keys(spark, root):
    return audits.audit_primary_keys(*_raw4(spark, root))


def audit_foreign_keys(spark, root):
    return audits.audit_foreign_keys(*_raw4(spark, root))


def audit_domains(spark, root):
    return audits.audit_domains(*_raw4(spark, root))


def audit_dependencies(spark, root):
    t = _t(spark, root)
    return audits.audit_dependencies(t.raw("users_data"), t.raw("transactions_data"))


def merchant_location_history(spark, root):
    return audits.merchant_location_history(_t(spark, root).raw("transactions_data"))


# --- profile --------------------------------------------------------------

def income_debt_by_gender(spark, root):
    return profile.income_debt_by_gender(_t(spark, root).users)


def debt_by_credit_side(spark, root):
    return profile.debt_by_credit_side(_t(spark, root).users)


def credit_tiers_by_age(spark, root):
    return profile.credit_tiers_by_age(_t(spark, root).users)


def risky_users(spark, root):
    return profile.risky_users(_t(spark, root).users)


def top_debt_to_income(spark, root):
    return profile.top_debt_to_income(_t(spark, root).users)


def high_income_low_debt(spark, root):
    return profile.high_income_low_debt(_t(spark, root).users)


def holdings_by_credit_tier(spark, root):
    t = _t(spark, root)
    return profile.holdings_by_credit_tier(t.users, t.cards)


def card_brand_counts(spark, root):
    return profile.card_brand_counts(_t(spark, root).cards)


# --- spending -------------------------------------------------------------

def spend_rank_in_age_group(spark, root):
    t = _t(spark, root)
    return spending.spend_rank_in_age_group(t.transactions_with("card_id", "amount"), t.cards, t.users)


def top_spenders_by_segment(spark, root):
    t = _t(spark, root)
    return spending.top_spenders_by_segment(t.transactions_with("card_id", "amount"), t.cards, t.users)


def user_period_summary(spark, root):
    t = _t(spark, root)
    return spending.user_period_summary(t.transactions_with("date", "card_id", "amount"), t.cards, t.users)


def frequent_low_spenders(spark, root):
    return spending.frequent_low_spenders(user_period_summary(spark, root))


def transactions_between(spark, root):
    return spending.transactions_between(_t(spark, root).transactions_with("date", "amount"))


def top_zip_codes(spark, root):
    t = _t(spark, root)
    return spending.top_zip_codes(t.transactions_with("amount", "zip"), t.zip_codes)


def last_large_debt_free_transaction(spark, root):
    t = _t(spark, root)
    return spending.last_large_debt_free_transaction(t.transactions_with("date", "card_id", "amount"), t.cards, t.users)


def large_transactions(spark, root):
    t = _t(spark, root)
    return spending.large_transactions(t.transactions_with("date", "card_id", "amount"), t.cards)


def spend_by_age_bracket(spark, root):
    t = _t(spark, root)
    return spending.spend_by_age_bracket(t.transactions_with("card_id", "amount"), t.cards, t.users)


def avg_amount_by_brand(spark, root):
    t = _t(spark, root)
    return spending.avg_amount_by_brand(t.transactions_with("card_id", "amount"), t.cards)


def spend_by_gender(spark, root):
    t = _t(spark, root)
    return spending.spend_by_gender(t.transactions_with("card_id", "amount"), t.cards, t.users)


def brand_spend_rank(spark, root):
    t = _t(spark, root)
    return spending.brand_spend_rank(t.transactions_with("card_id", "amount"), t.cards)


def size_tiers_by_card_type(spark, root):
    t = _t(spark, root)
    return spending.size_tiers_by_card_type(t.transactions_with("card_id", "amount"), t.cards)


def top_categories_per_brand(spark, root):
    t = _t(spark, root)
    return spending.top_categories_per_brand(t.transactions_with("card_id", "amount", "mcc"), t.cards,
                                             t.merchant_categories)


def brand_spend_at_least(spark, root):
    t = _t(spark, root)
    return spending.brand_spend_at_least(t.transactions_with("card_id", "amount"), t.cards)


def top_categories_gross(spark, root):
    t = _t(spark, root)
    return spending.top_categories_gross(t.transactions_with("amount", "mcc"), t.merchant_categories)


# --- anomalies ------------------------------------------------------------

def outsized_transactions(spark, root):
    t = _t(spark, root)
    return anomaly.outsized_transactions(t.transactions_with("date", "card_id", "amount", "zip"), t.cards, t.zip_codes)


def rapid_transactions(spark, root):
    return anomaly.rapid_transactions(_t(spark, root).transactions_with("date", "card_id", "amount", "merchant_id"))


def weekly_count_outliers(spark, root):
    t = _t(spark, root)
    return anomaly.weekly_count_outliers(t.transactions_with("date", "card_id"), t.cards, tasks=t.tasks)


def activity_change_points(spark, root):
    t = _t(spark, root)
    return anomaly.activity_change_points(t.transactions_with("date", "card_id"), t.cards, t.tasks)


def habitual_high_spenders(spark, root):
    t = _t(spark, root)
    return anomaly.habitual_high_spenders(t.transactions_with("card_id", "amount"), t.cards, t.users)


def error_label_trend(spark, root):
    return errors.error_label_trend(_t(spark, root).raw("transactions_data"))


def client_fraud_signals(spark, root):
    t = _t(spark, root)
    return anomaly.client_fraud_signals(t.transactions_with("date", "card_id", "amount", "merchant_id"), t.cards)


# --- trends ---------------------------------------------------------------

def month_over_month(spark, root):
    t = _t(spark, root)
    return trends.month_over_month(t.transactions_with("date", "card_id", "amount"), t.cards, tasks=t.tasks)


def year_over_year_for(spark, root):
    t = _t(spark, root)
    return trends.year_over_year_for(t.transactions_with("date", "card_id", "amount"), t.cards, tasks=t.tasks)


def year_over_year(spark, root):
    t = _t(spark, root)
    return trends.year_over_year(t.transactions_with("date", "card_id", "amount"), t.cards, tasks=t.tasks)


def rolling_and_cumulative_spend(spark, root):
    t = _t(spark, root)
    return trends.rolling_and_cumulative_spend(t.transactions_with("date", "card_id", "amount"), t.cards,
                                               tasks=t.tasks)


def monthly_gross_spend(spark, root):
    return trends.monthly_gross_spend(_t(spark, root).transactions_with("date", "amount"))


def monthly_active_customers_approx(spark, root):
    t = _t(spark, root)
    return trends.monthly_active_customers_approx(t.transactions_with("date", "card_id"), t.cards)


def stored_activity_summaries(spark, root):
    t = _t(spark, root)
    path = f"{run_folder(spark, 'stored_activity_summaries')}/months"
    summaries.store_summaries(summaries.summarise_months(t.transactions_with("date", "card_id", "amount"), t.cards), path)
    return (summaries.activity_of_spans(summaries.read_summaries(spark, path))
            .withColumnRenamed("last_month", "month").drop("first_month"))


def _yoy(spark, root):
    t = _t(spark, root)
    return trends.year_over_year(t.transactions_with("date", "card_id", "amount"), t.cards, tasks=t.tasks)


def yearly_kpis(spark, root):
    return trends.yearly_kpis(_yoy(spark, root))


def metric_series(spark, root):
    return trends.metric_series(_yoy(spark, root))


def available_years(spark, root):
    return trends.available_years(_yoy(spark, root))


def dark_web_card_activity(spark, root):
    t = _t(spark, root)
    return trends.dark_web_card_activity(t.transactions_with("date", "card_id", "amount"), t.cards)


def breach_source_merchants(spark, root):
    t = _t(spark, root)
    return card_risk.breach_source_merchants(t.raw("transactions_data"), t.cards)


def credit_limit_usage(spark, root):
    t = _t(spark, root)
    return card_risk.credit_limit_usage(t.transactions_with("date", "card_id", "amount"), t.cards, t.tasks)


def distant_card_uses(spark, root):
    return card_risk.distant_card_uses(_t(spark, root).raw("transactions_data"))


def shared_card_groups(spark, root):
    t = _t(spark, root)
    return card_risk.shared_card_groups(t.raw("transactions_data"), t.cards)


# --- merchant categories --------------------------------------------------

def categories_bought_together(spark, root):
    t = _t(spark, root)
    return categories.categories_bought_together(t.transactions_with("date", "card_id", "amount", "mcc"), t.cards,
                                                 t.merchant_categories)


def category_spend_forecast(spark, root):
    t = _t(spark, root)
    return categories.category_spend_forecast(t.transactions_with("date", "amount", "mcc"), t.merchant_categories)


# --- lifecycle ------------------------------------------------------------

def cohort_retention(spark, root):
    t = _t(spark, root)
    return retention.cohort_retention(t.raw("transactions_data"), t.cards)


def churn_forecast(spark, root):
    t = _t(spark, root)
    return retention.churn_forecast(t.raw("transactions_data"), t.cards, t.users)


def rfm_segments(spark, root):
    t = _t(spark, root)
    return lifecycle.rfm_segments(t.transactions_with("date", "card_id", "amount"), t.cards, t.users)


def rfm_segments_approx(spark, root):
    t = _t(spark, root)
    return lifecycle.rfm_segments_approx(t.transactions_with("date", "card_id", "amount"), t.cards, t.users)


def activity_status(spark, root):
    t = _t(spark, root)
    return lifecycle.activity_status(t.transactions_with("date", "card_id", "amount"), t.cards, t.users)


def churn_detail(spark, root):
    t = _t(spark, root)
    return lifecycle.churn_detail(t.transactions_with("date", "card_id", "amount"), t.cards, t.users)


def churn_summary(spark, root):
    return lifecycle.churn_summary(churn_detail(spark, root))


def churn_action_plan(spark, root):
    return lifecycle.churn_action_plan(churn_detail(spark, root))


def win_back_list(spark, root):
    return lifecycle.win_back_list(churn_detail(spark, root))


def customer_profile(spark, root):
    t = _t(spark, root)
    return lifecycle.customer_profile(t.transactions_with("date", "card_id", "amount"), t.cards, t.users)


# --- reports --------------------------------------------------------------

def credit_tier_matrix(spark, root):
    return reports.credit_tier_matrix(credit_tiers_by_age(spark, root))


def segment_leaderboards(spark, root):
    return reports.segment_leaderboards(top_spenders_by_segment(spark, root))


def publish_dashboard(spark, root):
    t = _t(spark, root)
    return dashboard.publish(t.transactions_with("date", "card_id", "amount", "mcc"), t.cards, t.users,
                             t.merchant_categories, f"{run_folder(spark, 'publish_dashboard')}/dashboard")
