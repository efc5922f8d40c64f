"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ordermill.plans import sketches
from ordermill.plans.order_loads import CLEAN_ARCHIVE_SQL, clean_archive


def test_monthly_buyers_within_two_percent(spark, sf001):
    exact = {r.m: r.n for r in clean_archive(spark, sf001).clean.groupBy(F.trunc("o_date", "month").alias("m"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.month: r.buyers for r in sketches.approx_monthly_buyers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_price_quantiles_within_rank_error(spark, sf001):
    orders = clean_archive(spark, sf001).clean
    prices = {}
    for r in orders.select(F.year("o_date").alias("y"), "price").collect():
        prices.setdefault(r.y, []).append(r.price)
    for r in sketches.approx_price_quantiles(spark, sf001).collect():
        values = sorted(prices[r.year])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_users_cover_heavy_accounts(spark, sf001):
    orders = clean_archive(spark, sf001).clean
    n = orders.count()
    exact = {r.user_id: r.c for r in orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.user_id: r.est_orders for r in sketches.approx_top_users(spark, sf001).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[u] >= 0.005 * n and abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_buyers_of_any_range_are_near_the_exact_number(spark, sf001, duck):
    rows = sketches.buyers_in_range(spark, sf001).collect()
    duck.sql(f"CREATE OR REPLACE TEMP TABLE clean AS {CLEAN_ARCHIVE_SQL}")
    exact = duck.sql("""
        WITH m AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2013-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m)),
        u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', o_date) AS DATE) AS o FROM clean)
        SELECT a.m, last_day(b.m), (SELECT count(DISTINCT user_id) FROM u WHERE o BETWEEN a.m AND b.m) FROM m a JOIN m b ON a.m <= b.m""").fetchall()
    exact = {(a, b): n for a, b, n in exact}
    assert len(rows) == len(exact) == 2628
    assert all(abs(r.buyers - exact[r.range_start, r.range_end]) <= 0.03 * exact[r.range_start, r.range_end] for r in rows)


def test_buyers_between_two_days_read_one_row_a_day(spark, sf001, duck):
    days = sketches.daily_buyer_sketches(spark, sf001)
    assert days.count() == days.select("o_date").distinct().count()
    exact = duck.sql(f"SELECT count(DISTINCT user_id) FROM ({CLEAN_ARCHIVE_SQL}) WHERE o_date BETWEEN '2015-03-07' AND '2016-11-19'").fetchall()[0][0]
    assert abs(sketches.buyers_between(days, "2015-03-07", "2016-11-19") - exact) <= 0.03 * exact
    assert sketches.buyers_between(days, "1999-01-01", "1999-12-31") == 0
