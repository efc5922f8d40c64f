"""Card, basket, travel, lifecycle, forecast and stream jobs against their reference SQL."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from helpers import assert_matches_sql
from ordermill.plans import baskets as B, cards as C, recovery, reports as R, travel as T
from ordermill.sources.store import TableStore
from ordermill.streaming import daily_orders, new_buyers

CASES = [
    ("decode_payment_times", C.decode_payment_times, C.DECODE_PAYMENT_TIMES_SQL),
    ("load_card_payments", C.load_card_payments, C.LOAD_CARD_PAYMENTS_SQL),
    ("client_transaction_summary", C.client_transaction_summary, C.CLIENT_TRANSACTION_SUMMARY_SQL),
    ("limit_utilisation", C.limit_utilisation, C.LIMIT_UTILISATION_SQL),
    ("card_limit_report", C.card_limit_report, C.CARD_LIMIT_REPORT_SQL),
    ("card_payment_refunds", C.card_payment_refunds, C.CARD_PAYMENT_REFUNDS_SQL),
    ("correct_travellers", T.correct_travellers, T.CORRECT_TRAVELLERS_SQL),
    ("cohort_coefficients_by_orders", R.cohort_coefficients_by_orders, R.COHORT_COEFFICIENTS_BY_ORDERS_SQL),
    ("order_weights", B.order_weights, B.ORDER_WEIGHTS_SQL),
    ("heavy_order_users", B.heavy_order_users, B.HEAVY_ORDER_USERS_SQL),
    ("basket_integrity", B.basket_integrity, B.BASKET_INTEGRITY_SQL),
    ("weight_value_profile", B.weight_value_profile, B.WEIGHT_VALUE_PROFILE_SQL),
    ("key_uniqueness", T.key_uniqueness, T.KEY_UNIQUENESS_SQL),
    ("missing_values", T.missing_values, T.MISSING_VALUES_SQL),
    ("key_violations", T.key_violations, T.KEY_VIOLATIONS_SQL),
    ("orphan_rows", T.orphan_rows, T.ORPHAN_ROWS_SQL),
    ("pattern_violations", T.pattern_violations, T.PATTERN_VIOLATIONS_SQL),
    ("domain_violations", T.domain_violations, T.DOMAIN_VIOLATIONS_SQL),
    ("traveller_dedup", T.traveller_dedup, T.TRAVELLER_DEDUP_SQL),
    ("fill_defaults", T.fill_defaults, T.FILL_DEFAULTS_SQL),
    ("cascade_changes", T.cascade_changes, T.CASCADE_CHANGES_SQL),
    ("load_travel_bookings", T.load_travel_bookings, T.LOAD_TRAVEL_BOOKINGS_SQL),
    ("channel_sales", T.channel_sales, T.CHANNEL_SALES_SQL),
    ("merge_travellers", T.merge_travellers, T.MERGE_TRAVELLERS_SQL),
    ("also_bought", B.also_bought, B.ALSO_BOUGHT_SQL),
    ("double_charges", C.double_charges, C.DOUBLE_CHARGES_SQL),
    ("recommend_products", B.recommend_products, B.RECOMMEND_PRODUCTS_SQL),
    ("build_product_catalog", B.build_product_catalog, B.BUILD_PRODUCT_CATALOG_SQL),
    ("monthly_correction_factors", R.monthly_correction_factors, R.MONTHLY_CORRECTION_FACTORS_SQL),
    ("lifecycle_reconciliation", R.lifecycle_reconciliation, R.LIFECYCLE_RECONCILIATION_SQL),
    ("lifecycle_transitions", R.lifecycle_transitions, R.LIFECYCLE_TRANSITIONS_SQL),
    ("lifecycle_month_end_history", R.lifecycle_month_end_history, R.LIFECYCLE_MONTH_END_HISTORY_SQL),
    ("lifecycle_trend", R.lifecycle_trend, R.LIFECYCLE_TREND_SQL),
    ("lifecycle_report", R.lifecycle_report, R.LIFECYCLE_REPORT_SQL),
    ("impute_period", R.impute_period, R.IMPUTE_PERIOD_SQL),
    ("monthly_buyer_mix", R.monthly_buyer_mix, R.MONTHLY_BUYER_MIX_SQL),
    ("quarterly_new_share", R.quarterly_new_share, R.QUARTERLY_NEW_SHARE_SQL),
    ("apply_corrections", R.apply_corrections, R.APPLY_CORRECTIONS_SQL),
    ("reload_archive_after_stop", recovery.reload_archive_after_stop, R.RELOAD_ARCHIVE_AFTER_STOP_SQL),
    ("next_month_forecast", R.next_month_forecast, R.NEXT_MONTH_FORECAST_SQL),
    ("forecast_backtest", R.forecast_backtest, R.FORECAST_BACKTEST_SQL),
    ("light_buyer_run_rate", R.light_buyer_run_rate, R.LIGHT_BUYER_RUN_RATE_SQL),
    ("linear_trend_forecast", R.linear_trend_forecast, R.LINEAR_TREND_FORECAST_SQL),
    ("cohort_coefficients", R.cohort_coefficients, R.COHORT_COEFFICIENTS_SQL),
    ("lifecycle_revenue", R.lifecycle_revenue, R.LIFECYCLE_REVENUE_SQL),
    ("basket_value_check", B.basket_value_check, B.BASKET_VALUE_CHECK_SQL),
    ("stream_daily_orders", daily_orders.stream_daily_orders, R.STREAM_DAILY_ORDERS_SQL),
    ("stream_new_buyers", new_buyers.stream_new_buyers, R.STREAM_NEW_BUYERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql, name)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in {
    "client_transaction_summary", "order_weights", "basket_integrity", "key_violations", "domain_violations",
    "traveller_dedup", "monthly_buyer_mix", "forecast_backtest", "apply_corrections", "orphan_rows",
    "load_travel_bookings", "channel_sales", "merge_travellers", "also_bought",
    "double_charges", "recommend_products", "build_product_catalog", "monthly_correction_factors",
}], ids=lambda x: x if isinstance(x, str) else "")
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    from conftest import duck_for

    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql, f"{name} (odd rows)")


def test_every_broken_key_is_quarantined(spark, odd_dir):
    summary = T.travel_schema_audit(spark, odd_dir).where("rule in ('primary_key', 'unique') and n_bad_rows > 0").collect()
    for r in summary:
        rows = TableStore(spark).read(f"{r.table_name}_quarantine")
        assert rows.where(F.array_contains("broken_rules", f"{r.rule}:{r.column_name}")).count() == r.n_bad_rows


def test_lifecycle_counts_of_two_inputs_stay_apart(spark, sf0001, odd_dir):
    first = R.lifecycle_report(spark, sf0001)
    before = sorted(first.collect())
    R.lifecycle_report(spark, odd_dir)
    assert sorted(first.collect()) == before
