"""Each order-table job against its reference SQL, run by DuckDB over the same extracts."""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql
from ordermill.plans import analysis, order_loads, reports as R

CASES = [
    ("load_order_dump", order_loads.load_order_dump, R.LOAD_ORDER_DUMP_SQL),
    ("load_order_archive", order_loads.load_order_archive, R.LOAD_ORDER_ARCHIVE_SQL),
    ("build_analysis_orders", analysis.build_analysis_orders, R.BUILD_ANALYSIS_ORDERS_SQL),
    ("parse_orders", R.parse_orders, R.PARSE_ORDERS_SQL),
    ("drop_invalid_orders", R.drop_invalid_orders, R.DROP_INVALID_ORDERS_SQL),
    ("filter_price_band", R.filter_price_band, R.FILTER_PRICE_BAND_SQL),
    ("future_dated_orders", R.future_dated_orders, R.FUTURE_DATED_ORDERS_SQL),
    ("drop_top_orders", R.drop_top_orders, R.DROP_TOP_ORDERS_SQL),
    ("drop_heavy_users", R.drop_heavy_users, R.DROP_HEAVY_USERS_SQL),
    ("row_count_check", R.row_count_check, R.ROW_COUNT_CHECK_SQL),
    ("order_totals", R.order_totals, R.ORDER_TOTALS_SQL),
    ("monthly_revenue", R.monthly_revenue, R.MONTHLY_REVENUE_SQL),
    ("daily_revenue_by_year", R.daily_revenue_by_year, R.DAILY_REVENUE_BY_YEAR_SQL),
    ("average_check_by_year", R.average_check_by_year, R.AVERAGE_CHECK_BY_YEAR_SQL),
    ("orders_per_user", R.orders_per_user, R.ORDERS_PER_USER_SQL),
    ("top_users", R.top_users, R.TOP_USERS_SQL),
    ("churned_users", R.churned_users, R.CHURNED_USERS_SQL),
    ("daily_order_counts", R.daily_order_counts, R.DAILY_ORDER_COUNTS_SQL),
    ("order_date_lists", R.order_date_lists, R.ORDER_DATE_LISTS_SQL),
    ("second_order_gap", R.second_order_gap, R.SECOND_ORDER_GAP_SQL),
    ("second_order_gap_stats", R.second_order_gap_stats, R.SECOND_ORDER_GAP_STATS_SQL),
    ("second_purchase_curve", R.second_purchase_curve, R.SECOND_PURCHASE_CURVE_SQL),
    ("price_profile", R.price_profile, R.PRICE_PROFILE_SQL),
    ("period_coverage", R.period_coverage, R.PERIOD_COVERAGE_SQL),
    ("missing_days", R.missing_days, R.MISSING_DAYS_SQL),
    ("sample_per_period", R.sample_per_period, R.SAMPLE_PER_PERIOD_SQL),
    ("user_history", R.user_history, R.USER_HISTORY_SQL),
    ("monthly_vs_annual", R.monthly_vs_annual, R.MONTHLY_VS_ANNUAL_SQL),
    ("yearly_growth", R.yearly_growth, R.YEARLY_GROWTH_SQL),
    ("seasonality_index", R.seasonality_index, R.SEASONALITY_INDEX_SQL),
    ("returning_orders", R.returning_orders, R.RETURNING_ORDERS_SQL),
    ("new_buyer_share", R.new_buyer_share, R.NEW_BUYER_SHARE_SQL),
    ("customer_profile", R.customer_profile, R.CUSTOMER_PROFILE_SQL),
    ("cohort_revenue", R.cohort_revenue, R.COHORT_REVENUE_SQL),
    ("cohort_active_users", R.cohort_active_users, R.COHORT_ACTIVE_USERS_SQL),
    ("rfm_scores", R.rfm_scores, R.RFM_SCORES_SQL),
    ("rfm_report", R.rfm_report, R.RFM_REPORT_SQL),
    ("rfm_reconciliation", R.rfm_reconciliation, R.RFM_RECONCILIATION_SQL),
    ("lifecycle_segments", R.lifecycle_segments, R.LIFECYCLE_SEGMENTS_SQL),
    ("lifecycle_counts", R.lifecycle_counts, R.LIFECYCLE_COUNTS_SQL),
    ("period_revenue", R.period_revenue, R.PERIOD_REVENUE_SQL),
    ("frequent_buyer_revenue", R.frequent_buyer_revenue, R.FREQUENT_BUYER_REVENUE_SQL),
    ("active_light_buyers", R.active_light_buyers, R.ACTIVE_LIGHT_BUYERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql, name)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in {
    "load_order_dump", "load_order_archive", "order_totals", "monthly_revenue", "second_order_gap",
    "new_buyer_share", "rfm_report", "lifecycle_segments", "active_light_buyers", "yearly_growth",
}], ids=lambda x: x if isinstance(x, str) else "")
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    from conftest import duck_for

    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql, f"{name} (odd rows)")
