"""Physical-plan checks: jobs stay in the JVM, prune columns, push filters, and
snapshot jobs do not re-scan orders per snapshot."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ordermill.operators import forecast, retention, segments
from ordermill.plans import baskets, cards, reports, travel
from ordermill.plans.analysis import analysis_user_days, build_analysis_orders, clean_user_days


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    reports.monthly_revenue, reports.rfm_scores, reports.lifecycle_segments, reports.forecast_backtest,
    reports.second_order_gap_stats, reports.cohort_active_users, reports.monthly_buyer_mix, cards.client_transaction_summary,
    baskets.order_weights, travel.domain_violations, travel.key_violations,
], ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.monthly_revenue(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("user_id" not in s and "id_o" not in s for s in schemas), schemas


@pytest.mark.parametrize("job", [
    lambda orders: forecast.period_revenue(orders, "2017-05-01", "2017-05-31"),
    lambda orders: forecast.active_light_buyers(orders, "2017-05"),
    lambda orders: forecast.frequent_buyer_revenue(orders, "2017-04"),
    lambda orders: forecast.annual_forecast(orders, 2017),
], ids=["period revenue", "light buyers", "frequent buyers", "annual forecast"])
def test_date_range_is_pushed_to_the_scan(spark, sf001, job):
    plan = plan_of(job(build_analysis_orders(spark, sf001)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(o_date", plan), plan


def test_snapshot_count_does_not_multiply_scans(spark, sf001):
    orders = build_analysis_orders(spark, sf001)
    six = plan_of(segments.lifecycle_segments(orders, reports.SNAPSHOTS))
    many = plan_of(segments.lifecycle_segments(orders, reports.month_ends("2016-01", "2017-12")))
    assert six.count("FileScan") == many.count("FileScan") == 1
    for plan in (six, many):
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [
    lambda spark, base: retention.second_order_gap(None, days=clean_user_days(spark, base)),
    lambda spark, base: segments.rfm_scores(None, "2017-12-31", days=analysis_user_days(spark, base)),
    lambda spark, base: segments.customer_profile(None, "2017-12-31", analysis_user_days(spark, base)),
    lambda spark, base: retention.user_months_of_days(analysis_user_days(spark, base)),
], ids=["second order gap", "rfm scores", "customer profile", "cohort months"])
def test_per_user_jobs_do_not_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "Exchange" not in plan and "Bucketed: true" in plan, plan


def test_a_heavy_account_has_one_row_a_day_in_its_bucket(spark, sf001):
    days = clean_user_days(spark, sf001)
    heaviest = days.groupBy("user_id").agg(F.count("*").alias("rows"), F.sum("n").alias("orders"), F.count_distinct("o_date").alias("days")).orderBy(F.desc("orders")).first()
    assert heaviest["rows"] == heaviest["days"] < heaviest["orders"]


def test_another_session_finds_the_buckets(spark, sf001):
    rows = analysis_user_days(spark, sf001).count()
    for table in spark.catalog.listTables():
        if table.name.startswith("analysis_user_days"):
            spark.sql(f"DROP TABLE {table.name}")  # of a table with a path of its own only the name is forgotten
    again = analysis_user_days(spark, sf001)
    assert again.count() == rows and "Bucketed: true" in plan_of(again.groupBy("user_id").count())
