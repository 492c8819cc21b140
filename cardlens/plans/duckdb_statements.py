"""DuckDB statements of job results, keyed by job name.

Each statement is defined beside its job and restates the job's result
independently, over the raw tables registered as views under their own
names.  Tests run both and compare the rows.
"""

from cardlens.plans import (
    anomaly, errors, lifecycle, load, normalize, profile, reports, spending, trends,
)

DUCKDB_SQL: dict[str, str] = {
    "build_users": normalize.BUILD_USERS_SQL,
    "build_cards": normalize.BUILD_CARDS_SQL,
    "build_transactions": normalize.BUILD_TRANSACTIONS_SQL,
    "build_zip_codes": normalize.BUILD_ZIP_CODES_SQL,
    "build_user_locations": normalize.BUILD_USER_LOCATIONS_SQL,
    "build_transaction_errors": normalize.BUILD_TRANSACTION_ERRORS_SQL,
    "clean_money_values": normalize.CLEAN_MONEY_VALUES_SQL,
    "clean_zip_values": normalize.CLEAN_ZIP_VALUES_SQL,
    "transaction_sample": normalize.TRANSACTION_SAMPLE_SQL,
    "income_debt_by_gender": profile.INCOME_DEBT_BY_GENDER_SQL,
    "debt_by_credit_side": profile.DEBT_BY_CREDIT_SIDE_SQL,
    "credit_tiers_by_age": profile.CREDIT_TIERS_BY_AGE_SQL,
    "risky_users": profile.RISKY_USERS_SQL,
    "high_income_low_debt": profile.HIGH_INCOME_LOW_DEBT_SQL,
    "holdings_by_credit_tier": profile.HOLDINGS_BY_CREDIT_TIER_SQL,
    "card_brand_counts": profile.CARD_BRAND_COUNTS_SQL,
    "spend_rank_in_age_group": spending.SPEND_RANK_IN_AGE_GROUP_SQL,
    "top_spenders_by_segment": spending.TOP_SPENDERS_BY_SEGMENT_SQL,
    "user_period_summary": spending.USER_PERIOD_SUMMARY_SQL,
    "transactions_between": spending.TRANSACTIONS_BETWEEN_SQL,
    "large_transactions": spending.LARGE_TRANSACTIONS_SQL,
    "last_large_debt_free_transaction": spending.LAST_LARGE_DEBT_FREE_TRANSACTION_SQL,
    "top_zip_codes": spending.TOP_ZIP_CODES_SQL,
    "avg_amount_by_brand": spending.AVG_AMOUNT_BY_BRAND_SQL,
    "brand_spend_rank": spending.BRAND_SPEND_RANK_SQL,
    "brand_spend_at_least": spending.BRAND_SPEND_AT_LEAST_SQL,
    "spend_by_gender": spending.SPEND_BY_GENDER_SQL,
    "size_tiers_by_card_type": spending.SIZE_TIERS_BY_CARD_TYPE_SQL,
    "top_categories_per_brand": spending.TOP_CATEGORIES_PER_BRAND_SQL,
    "top_categories_gross": spending.TOP_CATEGORIES_GROSS_SQL,
    "spend_by_age_bracket": spending.SPEND_BY_AGE_BRACKET_SQL,
    "rapid_transactions": anomaly.RAPID_TRANSACTIONS_SQL,
    "weekly_count_outliers": anomaly.WEEKLY_COUNT_OUTLIERS_SQL,
    "outsized_transactions": anomaly.OUTSIZED_TRANSACTIONS_SQL,
    "habitual_high_spenders": anomaly.HABITUAL_HIGH_SPENDERS_SQL,
    "activity_status": lifecycle.ACTIVITY_STATUS_SQL,
    "churn_detail": lifecycle.CHURN_DETAIL_SQL,
    "rfm_segments": lifecycle.RFM_SEGMENTS_SQL,
    "month_over_month": trends.MONTH_OVER_MONTH_SQL,
    "year_over_year": trends.YEAR_OVER_YEAR_SQL,
    "year_over_year_for": trends.YEAR_OVER_YEAR_FOR_SQL,
    "rolling_and_cumulative_spend": trends.ROLLING_AND_CUMULATIVE_SPEND_SQL,
    "monthly_gross_spend": trends.MONTHLY_GROSS_SPEND_SQL,
    "available_years": trends.AVAILABLE_YEARS_SQL,
    "dark_web_card_activity": trends.DARK_WEB_CARD_ACTIVITY_SQL,
    "top_debt_to_income": profile.TOP_DEBT_TO_INCOME_SQL,
    "frequent_low_spenders": spending.FREQUENT_LOW_SPENDERS_SQL,
    "churn_summary": lifecycle.CHURN_SUMMARY_SQL,
    "churn_action_plan": lifecycle.CHURN_ACTION_PLAN_SQL,
    "win_back_list": lifecycle.WIN_BACK_LIST_SQL,
    "client_fraud_signals": anomaly.CLIENT_FRAUD_SIGNALS_SQL,
    "error_label_trend": errors.ERROR_LABEL_TREND_SQL,
    "yearly_kpis": trends.YEARLY_KPIS_SQL,
    "metric_series": trends.METRIC_SERIES_SQL,
    "credit_tier_matrix": reports.CREDIT_TIER_MATRIX_SQL,
    "segment_leaderboards": reports.SEGMENT_LEADERBOARDS_SQL,
    "customer_profile": lifecycle.CUSTOMER_PROFILE_SQL,
    "write_transactions_by_month": load.WRITE_TRANSACTIONS_BY_MONTH_SQL,
    "load_merchant_categories": load.LOAD_MERCHANT_CATEGORIES_SQL,
    "load_card_database": load.LOAD_CARD_DATABASE_SQL,
    "append_transactions_stream": normalize.BUILD_TRANSACTIONS_SQL,
    "monthly_summary_stream": trends.MONTHLY_TOTALS_SQL,
    "rapid_transactions_stream": anomaly.RAPID_TRANSACTIONS_SQL,
}
