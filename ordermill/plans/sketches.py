"""Approximate summaries of the clean archive, each taking ``(spark, base_dir)``.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``) and price
quantiles the Greenwald-Khanna based ``percentile_approx``: both are
mergeable sketches that Spark combines map-side, so neither a month's buyers
nor a year's prices are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.plans.order_loads import clean_archive
from ordermill.sources.store import TableStore

# Relative standard deviation of the distinct-buyer sketch: 0.5 % keeps a
# 2 % error bound about four standard deviations away in every month.
BUYERS_RSD = 0.005
# Registers of a day's sketch of distinct buyers, as a power of two. The error has a standard deviation of 0.6 %, so 3 % is
# five of them away; a sketch takes up to 32 KB, less on days with few buyers.
DAY_SKETCH = 15
# Accuracy of the quantile sketch: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000


def approx_monthly_buyers(spark: SparkSession, base_dir: str, rsd: float = BUYERS_RSD) -> DataFrame:
    orders = clean_archive(spark, base_dir).clean
    return orders.groupBy(F.trunc("o_date", "month").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
    )


def approx_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    orders = clean_archive(spark, base_dir).clean
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy(F.year("o_date").alias("year")).agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
    return agg.select(
        F.col("year").cast("int"), F.col("n_orders").cast("bigint"),
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_top_users(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all orders.

    Per-user counts are an ordinary partial aggregate (each task pre-counts
    its own rows, so a heavy account arrives at the reducer as a few partial
    counts); the counts are therefore exact, which is within any stated error.
    """
    orders = clean_archive(spark, base_dir).clean
    counts = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("est_orders"))
    total = orders.agg(F.count(F.lit(1)).alias("n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("est_orders") >= F.col("n") * share).select(
        F.col("user_id").cast("bigint"), F.col("est_orders").cast("bigint")
    )


def daily_buyer_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """``o_date`` and ``sketch``: a mergeable summary of each day's buyers. Written once per clean archive."""
    load, store = clean_archive(spark, base_dir), TableStore(spark)
    days = load.clean.groupBy("o_date").agg(F.hll_sketch_agg("user_id", F.lit(DAY_SKETCH)).alias("sketch"))
    return store.publish_and_read(days, "daily_buyer_sketches", load.clean_path.rsplit("/", 1)[1])


def buyers_between(days: DataFrame, start: str, end: str) -> float:
    """Estimated number of different buyers from ``start`` to ``end``, both included, from one row per day in between."""
    between = days.where(F.col("o_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    merged = between.agg(F.hll_union_agg("sketch").alias("sketch"))
    return float(merged.select(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))).first()[0])


def buyers_in_range(spark: SparkSession, base_dir: str, first: str = "2013-01-01", last: str = "2018-12-01") -> DataFrame:
    """Estimated different buyers of every range of whole months from ``first`` to ``last``.

    Days merge into months. For each first month the sketches of the following months are then merged one after the
    other, so a range costs one merge, and the orders are read once however many ranges are asked for.
    """
    days = daily_buyer_sketches(spark, base_dir)
    sketches = days.groupBy(F.trunc("o_date", "month").alias("month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    month = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month")
    months = F.broadcast(spark.range(1).select(month)).join(sketches, "month", "left")
    starts = F.explode(F.sequence(F.lit(first).cast("date"), F.col("month"), F.expr("interval 1 month"))).alias("range_start")
    upto = Window.partitionBy("range_start").orderBy("month")
    merged = months.select(starts, "month", "sketch").withColumn("sketch", F.hll_union_agg("sketch").over(upto))
    buyers = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    return merged.select("range_start", F.last_day("month").alias("range_end"), buyers.alias("buyers"))
