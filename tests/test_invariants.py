"""Invariants that must hold whatever the data: totals add up and partitioning does not change results."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from ordermill.operators import forecast, kpi, retention, segments
from ordermill.plans.analysis import build_analysis_orders
from ordermill.plans.order_loads import clean_archive
from ordermill.plans.reports import SNAPSHOTS


def test_cohorts_add_up_to_total_revenue(spark, sf001):
    orders = build_analysis_orders(spark, sf001)
    total = orders.agg(F.sum("price")).first()[0]
    assert retention.cohort_revenue(orders).agg(F.sum("revenue")).first()[0] == total
    shares = retention.new_buyer_share(orders).agg(F.sum("new_revenue") + F.sum("old_revenue")).first()[0]
    assert shares == total


def test_buyer_mix_new_plus_old_is_all(spark, sf001):
    mix = forecast.monthly_buyer_mix(clean_archive(spark, sf001).clean, "2016-01", 36).collect()
    assert len(mix) == 36
    for r in mix:
        assert r.new_orders + r.old_orders == r.all_orders
        assert r.new_revenue + r.old_revenue == r.all_revenue
    assert [r.quarter for r in mix] == [i // 3 + 1 for i in range(36)]


def test_one_segment_per_buyer_and_snapshot(spark, sf001):
    orders = build_analysis_orders(spark, sf001)
    seg = segments.lifecycle_segments(orders, SNAPSHOTS)
    assert seg.count() == seg.select("as_of", "user_id").distinct().count()
    for as_of in SNAPSHOTS:
        base = orders.where(F.col("o_date") <= F.lit(as_of).cast("date")).select("user_id").distinct().count()
        assert seg.where(F.col("as_of") == F.lit(as_of).cast("date")).count() == base


def test_results_do_not_depend_on_partitioning(spark, sf001):
    orders = build_analysis_orders(spark, sf001)
    shuffled = orders.repartition(13, "price").sortWithinPartitions(F.rand(5))
    for job in (lambda o: segments.rfm_report(segments.rfm_scores(o, "2017-12-31")),
                lambda o: segments.lifecycle_segments(o, SNAPSHOTS),
                lambda o: retention.second_order_gap(o),
                lambda o: kpi.monthly_revenue(o),
                lambda o: forecast.forecast_backtest(o, "2017-02", "2017-12")):
        a, b = job(orders), job(shuffled)
        assert_same_rows(rows_of(a.collect(), a.columns), rows_of(b.collect(), b.columns), "repartitioned input")
