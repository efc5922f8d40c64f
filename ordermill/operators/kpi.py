"""Revenue and customer KPIs over clean orders ``(id_o, user_id, price, o_date)``.

All of these are partial (map-side) aggregates followed by a small shuffle.
Windows only ever run over already aggregated rows whose count is bounded by
the calendar (years or months), never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import SUM_MONEY, ratio


def order_totals(orders: DataFrame) -> DataFrame:
    """Orders, distinct buyers, orders per buyer (2 dp) and revenue, in one row."""
    agg = orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("price").alias("revenue"),
    )
    return agg.select(
        F.col("n_orders").cast("bigint"),
        F.col("n_users").cast("bigint"),
        F.round(ratio("n_orders", "n_users"), 2).cast("decimal(18,2)").alias("orders_per_user"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per calendar month, in whole units."""
    agg = orders.groupBy(F.year("o_date").alias("year"), F.month("o_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("price").alias("_sum")
    )
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("n_orders").cast("bigint"),
        F.round("_sum", 0).cast("bigint").alias("revenue"),
        F.round(ratio("_sum", "n_orders"), 0).cast("bigint").alias("mean_check"),
    )


def monthly_vs_annual(orders: DataFrame) -> DataFrame:
    """Monthly revenue next to the mean monthly revenue of its year (months with orders)."""
    monthly = orders.groupBy(F.year("o_date").alias("year"), F.month("o_date").alias("month")).agg(
        F.sum("price").alias("revenue")
    )
    w = Window.partitionBy("year")
    return monthly.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("revenue").cast(SUM_MONEY),
        F.round(ratio(F.sum("revenue").over(w), F.count(F.lit(1)).over(w)), 2).cast(SUM_MONEY).alias("year_mean_month"),
    )


def daily_revenue_by_year(orders: DataFrame) -> DataFrame:
    """Mean revenue per trading day (days with orders) for each year, whole units."""
    agg = orders.groupBy(F.year("o_date").alias("year")).agg(
        F.count_distinct("o_date").alias("n_days"), F.sum("price").alias("_sum")
    )
    return agg.select(
        F.col("year").cast("int"), F.col("n_days").cast("bigint"),
        F.round(ratio("_sum", "n_days"), 0).cast("bigint").alias("daily_revenue"),
    )


def average_check_by_year(orders: DataFrame) -> DataFrame:
    """Mean order value for each year, whole units."""
    agg = orders.groupBy(F.year("o_date").alias("year")).agg(
        F.count_distinct("id_o").alias("n_orders"), F.sum("price").alias("_sum")
    )
    return agg.select(
        F.col("year").cast("int"), F.col("n_orders").cast("bigint"),
        F.round(ratio("_sum", "n_orders"), 0).cast("bigint").alias("average_check"),
    )


def yearly_growth(orders: DataFrame) -> DataFrame:
    """Year-on-year percent change of revenue, revenue per trading day and mean order value.

    The previous year must be the previous calendar year; a gap gives NULL.
    Changes are computed from unrounded measures.
    """
    agg = orders.groupBy(F.year("o_date").alias("year")).agg(
        F.sum("price").alias("revenue"),
        F.count_distinct("o_date").alias("n_days"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    cur = agg.select("year", "revenue", "n_days", "n_orders")
    prev = agg.select(
        (F.col("year") + 1).alias("year"),
        F.col("revenue").alias("p_revenue"), F.col("n_days").alias("p_days"), F.col("n_orders").alias("p_orders"),
    )
    j = cur.join(prev, "year", "left")

    def pct(r: str, n: str | None, pr: str, pn: str | None):
        # (r/n) / (pr/pn) - 1 as one exact fraction: (r*pn - pr*n) / (pr*n).
        num = F.col(r) * (F.col(pn) if pn else F.lit(1)) - F.col(pr) * (F.col(n) if n else F.lit(1))
        den = F.col(pr) * (F.col(n) if n else F.lit(1))
        return F.round(ratio(num * 100, den), 2).cast("decimal(10,2)")

    return j.select(
        F.col("year").cast("int"),
        F.col("revenue").cast(SUM_MONEY),
        F.round(ratio("revenue", "n_days"), 2).cast(SUM_MONEY).alias("daily_revenue"),
        F.round(ratio("revenue", "n_orders"), 2).cast(SUM_MONEY).alias("average_check"),
        pct("revenue", None, "p_revenue", None).alias("revenue_pct"),
        pct("revenue", "n_days", "p_revenue", "p_days").alias("daily_revenue_pct"),
        pct("revenue", "n_orders", "p_revenue", "p_orders").alias("average_check_pct"),
    )


def orders_per_user(orders: DataFrame) -> DataFrame:
    """Order count of every buyer, busiest first (ties by user id)."""
    return (
        orders.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))
        .orderBy(F.col("n_orders").desc(), F.col("user_id"))
    )


def top_users(orders: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` buyers with most orders; ties go to the smaller user id.

    A distributed top-k: each partition keeps a heap of ``k`` rows, so only
    ``k`` rows per partition reach the final merge.
    """
    counts = orders.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))
    top = counts.orderBy(F.col("n_orders").desc(), F.col("user_id")).limit(k)
    w = Window.orderBy(F.col("n_orders").desc(), F.col("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("place"), "user_id", "n_orders")


def churned_users(orders: DataFrame, year: int = 2016) -> DataFrame:
    """Buyers with an order in ``year`` and none in ``year + 1``, as count and percent of all buyers."""
    flags = orders.groupBy("user_id").agg(
        F.max((F.year("o_date") == year).cast("int")).alias("in_year"),
        F.max((F.year("o_date") == year + 1).cast("int")).alias("in_next"),
    )
    agg = flags.agg(
        F.sum(((F.col("in_year") == 1) & (F.col("in_next") == 0)).cast("long")).alias("n_churned"),
        F.count(F.lit(1)).alias("n_users"),
    )
    return agg.select(
        F.lit(year).cast("int").alias("year"),
        F.coalesce(F.col("n_churned"), F.lit(0)).cast("bigint").alias("n_churned"),
        F.col("n_users").cast("bigint"),
        F.round(ratio(F.col("n_churned") * 100, "n_users"), 0).cast("bigint").alias("pct"),
    )


def seasonality_index(orders: DataFrame, first_year: int = 2013, last_year: int = 2017) -> DataFrame:
    """Seasonal coefficient per calendar month over complete years.

    For each listed year and month, the month's revenue over the year's mean
    month (all 12 months, empty ones as 0); the coefficient is the mean of
    that ratio over the years. The year-by-month spine is built from the
    parameters, so it is bounded by 12 rows per year.
    """
    spark = orders.sparkSession
    spine = (
        spark.range(1).select(F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
        .crossJoin(spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    )
    monthly = (
        orders.where(F.col("o_date").between(F.lit(f"{first_year}-01-01").cast("date"),
                                             F.lit(f"{last_year}-12-31").cast("date")))
        .groupBy(F.year("o_date").alias("year"), F.month("o_date").alias("month"))
        .agg(F.sum("price").alias("revenue"))
    )
    full = F.broadcast(spine).join(monthly, ["year", "month"], "left").fillna(0, ["revenue"])
    w = Window.partitionBy("year")
    ratios = full.select(
        "year", "month",
        ratio(F.col("revenue") * 12, F.sum("revenue").over(w)).alias("r"),
    )
    return ratios.groupBy("month").agg(F.avg("r").cast("double").alias("coefficient")).select(
        F.col("month").cast("int"), "coefficient"
    )
