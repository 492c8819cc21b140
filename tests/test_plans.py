"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from cardlens import jobs
from cardlens.operators import dedupe
from cardlens.plans import normalize
from cardlens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_fact_job(spark, sf0001):
    for name in ("large_transactions", "rapid_transactions", "month_over_month", "weekly_count_outliers",
                 "spend_by_gender", "top_categories_per_brand", "audit_domains", "validate_raw_transactions"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "Python" not in plan, name


def test_date_slice_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.transactions_between(spark, sf0001))
    scan = [line for line in plan.splitlines() if "transactions_data" in line][0]
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date", scan)
    assert "ReadSchema: struct<id:bigint,date:timestamp_ntz,amount:string>" in scan


@pytest.mark.parametrize("job, columns", [
    ("month_over_month", "id:bigint,date:timestamp_ntz,card_id:bigint,amount:string"),
    ("size_tiers_by_card_type", "id:bigint,card_id:bigint,amount:string"),
    ("weekly_count_outliers", "id:bigint,date:timestamp_ntz,card_id:bigint"),
])
def test_only_the_columns_a_job_needs_are_read(spark, sf0001, job, columns):
    plan = _plan(getattr(jobs, job)(spark, sf0001))
    assert f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize("job", ["month_over_month", "top_zip_codes", "outsized_transactions", "audit_domains"])
def test_transactions_are_not_sorted_to_aggregate_them(spark, sf0001, job):
    for aggregate in re.findall(r"SortAggregate\(key=\[([^\]]*)", _plan(getattr(jobs, job)(spark, sf0001))):
        assert aggregate.startswith("id#") and "current_age" not in aggregate  # users or cards, one row each


def test_domain_audit_reads_each_table_once(spark, sf0001):
    assert _plan(jobs.audit_domains(spark, sf0001)).count("FileScan") == 4


def test_amount_filter_runs_before_the_dedup_shuffle(spark, sf0001):
    plan = _plan(jobs.brand_spend_at_least(spark, sf0001))
    below = plan.split("Exchange hashpartitioning(id", 1)[1]
    assert ">= 100" in below.split("Exchange", 1)[0] or ">= 100.00" in below


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_spenders_by_segment(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_rapid_windows_are_partitioned_by_card_and_hour(spark, sf0001):
    plan = _plan(jobs.rapid_transactions(spark, sf0001))
    assert "SinglePartition" not in plan
    assert re.search(r"hashpartitioning\(_cnull#\d+, _ccard#\d+L, _slot#\d+", plan)


@pytest.mark.parametrize("job", ["client_fraud_signals", "customer_profile"])
def test_signals_and_profiles_share_one_pass_over_the_transactions(spark, sf0001, job):
    # What they need of the transactions is stored first; the result reads that copy alone.
    assert "transactions_data" not in _plan(getattr(jobs, job)(spark, sf0001))


@pytest.mark.parametrize("job", [
    "error_label_trend", "distant_card_uses", "top_categories_per_brand", "activity_change_points",
    "weekly_count_outliers", "credit_limit_usage", "rolling_and_cumulative_spend", "yearly_kpis",
])
def test_large_tables_are_dealt_to_more_tasks(spark, sf0001, monkeypatch, job):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    rows = spark.read.parquet(f"{sf0001}/transactions_data.parquet").count()
    cores = spark.sparkContext.defaultParallelism
    plan = _plan(getattr(jobs, job)(spark, sf0001))
    assert re.search(rf", {-(-rows // (100 * cores)) * cores}\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("job, shuffles", [
    ("activity_change_points", 4),
    ("weekly_count_outliers", 4),
    ("credit_limit_usage", 3),
    ("rolling_and_cumulative_spend", 4),
    ("yearly_kpis", 4),
])
def test_what_is_grouped_from_large_tables_is_dealt_to_more_tasks(spark, sf0001, monkeypatch, job, shuffles):
    want = getattr(jobs, job)(spark, sf0001).collect()
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    result = getattr(jobs, job)(spark, sf0001)
    assert _plan(result).count("REPARTITION_BY_NUM") == shuffles
    assert result.collect() == want


def test_zip_texts_are_parsed_once_each(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/transactions_data.parquet")
    assert _plan(normalize.build_zip_codes(raw)).count("partial_min(id") == 2  # by text, then by zip


def test_stored_steps_are_packed_tightly(spark):
    assert all(".zstd." in file for file in tables.staged(spark.range(9), "numbers").inputFiles())
