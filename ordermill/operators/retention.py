"""Repeat purchase, new versus returning buyers, and cohorts.

Per-user work first collapses orders to one row per (user, day) or
(user, month), dealt by both. A user's rows then number at most
the days or months in the data's span, so the windows partitioned by user
that follow are bounded by the calendar, even for an account that holds a
third of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_start, yyyymm
from ordermill.functions.money import SUM_MONEY, ratio
from ordermill.operators.sequences import dealt


def user_days(orders: DataFrame) -> DataFrame:
    """One row per (user, day) with the day's order count and revenue."""
    return dealt(orders.select("user_id", "o_date", "price"), "user_id", "o_date").groupBy("user_id", "o_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")
    )


def user_months(orders: DataFrame) -> DataFrame:
    """One row per (user, month): order count ``n``, ``revenue``, first and last order date, and the
    user's first month over all the input (``first_month``).

    This is the shared intermediate of the cohort, new-buyer and forecast
    jobs; the per-user window runs over at most one row per month.
    """
    dated = orders.select("user_id", month_start("o_date").alias("month"), "o_date", "price")
    um = dealt(dated, "user_id", "month").groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"),
        F.min("o_date").alias("first_date"), F.max("o_date").alias("last_date"),
    )
    return um.withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))


def user_months_of_days(days: DataFrame) -> DataFrame:
    """``user_months`` from ``user_days`` rows. Where these lie in buckets by user, nothing is shuffled."""
    um = days.groupBy("user_id", month_start("o_date").alias("month")).agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue"),
        F.min("o_date").alias("first_date"), F.max("o_date").alias("last_date"),
    )
    return um.withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))


def order_date_lists(orders: DataFrame | None, lo: int = 2, hi: int = 10, days: DataFrame | None = None) -> DataFrame:
    """Users with ``lo``..``hi`` orders and their order dates, ascending, joined by ``', '``.

    A date appears once per order on it. Only users already known to have at
    most ``hi`` orders are gathered, so each list is bounded by ``hi``.
    ``days`` may pass precomputed ``user_days`` rows instead of ``orders``.
    """
    days = days if days is not None else user_days(orders)
    counts = days.groupBy("user_id").agg(F.sum("n").alias("n_orders")).where(F.col("n_orders").between(lo, hi))
    kept = days.join(counts, "user_id")
    lists = kept.groupBy("user_id", "n_orders").agg(F.array_sort(F.collect_list(F.struct("o_date", "n"))).alias("d"))
    dates = F.flatten(F.transform("d", lambda x: F.array_repeat(F.date_format(x["o_date"], "yyyy-MM-dd"), x["n"].cast("int"))))
    return lists.select(
        F.col("user_id").cast("bigint"), F.col("n_orders").cast("bigint"), F.array_join(dates, ", ").alias("dates")
    )


def second_order_gap(orders: DataFrame | None, lo: int = 2, hi: int = 49, days: DataFrame | None = None) -> DataFrame:
    """Days from each repeat buyer's first order to their second (0 for two orders on one day).

    Only users with ``lo``..``hi`` orders are kept. Works on (user, day) rows,
    so the per-user window holds at most one row per calendar day. ``days``
    may pass precomputed ones instead of ``orders``.
    """
    days = days if days is not None else user_days(orders)
    w = Window.partitionBy("user_id").orderBy("o_date")
    ranked = days.select(
        "user_id", "o_date", "n",
        F.row_number().over(w).alias("rn"),
        F.lead("o_date").over(w).alias("next_date"),
        F.sum("n").over(Window.partitionBy("user_id")).alias("n_orders"),
    )
    first = ranked.where((F.col("rn") == 1) & F.col("n_orders").between(lo, hi))
    gap = F.when(F.col("n") >= 2, F.lit(0)).otherwise(F.datediff("next_date", "o_date"))
    return first.select(F.col("user_id").cast("bigint"), gap.cast("int").alias("difference_of_days"))


def second_order_gap_stats(gaps: DataFrame) -> DataFrame:
    """Count, shortest, longest and mean (2 dp) first-to-second order gap."""
    agg = gaps.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.min("difference_of_days").alias("min_days"),
        F.max("difference_of_days").alias("max_days"),
        F.sum("difference_of_days").alias("_sum"),
    )
    return agg.select(
        F.col("n_users").cast("bigint"), F.col("min_days").cast("int"), F.col("max_days").cast("int"),
        F.round(ratio("_sum", "n_users"), 2).cast("decimal(10,2)").alias("mean_days"),
    )


def second_purchase_curve(gaps: DataFrame) -> DataFrame:
    """Share and cumulative share of repeat buyers by days to their second order.

    The running sum runs over one row per distinct gap, a set bounded by the
    number of days in the data's span.
    """
    per_gap = gaps.groupBy(F.col("difference_of_days").alias("gap_days")).agg(F.count(F.lit(1)).alias("n_users"))
    total = F.sum("n_users").over(Window.partitionBy())
    running = F.sum("n_users").over(Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, 0))
    return per_gap.select(
        F.col("gap_days").cast("int"), F.col("n_users").cast("bigint"),
        (F.col("n_users") / total).cast("double").alias("share"),
        (running / total).cast("double").alias("cum_share"),
    )


def returning_orders(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Orders dated in ``[start, end]`` whose user ordered before ``start``."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    period = orders.where(F.col("o_date").between(s, e))
    # Distinct earlier buyers: a heavy account reaches the join as one row.
    earlier = orders.where(F.col("o_date") < s).select("user_id").distinct()
    return period.join(earlier, "user_id", "left_semi").select("id_o", "user_id", "price", "o_date")


def new_buyer_share(orders: DataFrame | None, facts: DataFrame | None = None) -> DataFrame:
    """Orders and revenue of first-month versus returning buyers per month, and the new revenue share.

    An order is new when its user has no order before the first day of the
    order's month, so every order of a user's first month is new. ``facts``
    may pass precomputed ``user_months`` rows instead of ``orders``.
    """
    um = facts if facts is not None else user_months(orders)
    is_new = F.col("month") == F.col("first_month")
    agg = um.groupBy("month").agg(
        F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("new_orders"),
        F.sum(F.when(is_new, F.col("revenue")).otherwise(0)).alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("n")).otherwise(0)).alias("old_orders"),
        F.sum(F.when(~is_new, F.col("revenue")).otherwise(0)).alias("old_revenue"),
    )
    return agg.select(
        "month",
        F.col("new_orders").cast("bigint"), F.col("new_revenue").cast(SUM_MONEY),
        F.col("old_orders").cast("bigint"), F.col("old_revenue").cast(SUM_MONEY),
        F.round(ratio(F.col("new_revenue") * 100, F.col("new_revenue") + F.col("old_revenue")), 0)
        .cast("int").alias("new_share_pct"),
    )


def cohort_revenue(orders: DataFrame | None, facts: DataFrame | None = None) -> DataFrame:
    """Orders and revenue by first-order month cohort and order month (both ``yyyyMM``)."""
    um = facts if facts is not None else user_months(orders)
    agg = um.groupBy("first_month", "month").agg(F.sum("n").alias("n_orders"), F.sum("revenue").alias("revenue"))
    return agg.select(
        yyyymm("first_month").alias("cohort"), yyyymm("month").alias("order_month"),
        F.col("n_orders").cast("bigint"), F.col("revenue").cast(SUM_MONEY),
    )


def cohort_coefficients(cohorts: DataFrame, months: int = 12, measure: str = "revenue") -> DataFrame:
    """Cohort-by-age revenue (or another ``measure``) over the cohort's at age 0, plus per-age means (cohort ``all``).

    Ages run from 0 to ``months - 1`` but stop at the last order month of the
    input; an age without orders has coefficient 0.
    """
    c = cohorts.select(
        "cohort",
        F.to_date(F.col("cohort"), "yyyyMM").alias("c_month"),
        F.to_date(F.col("order_month"), "yyyyMM").alias("o_month"),
        F.col(measure).alias("value"),
    )
    last = c.agg(F.max("o_month").alias("last_month"))
    base = c.where(F.col("c_month") == F.col("o_month")).select("cohort", "c_month", F.col("value").alias("base"))
    ages = base.crossJoin(F.broadcast(last)).select(
        "cohort", "c_month", "base",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(months - 1),
                                               F.months_between("last_month", "c_month").cast("int")))).alias("age"),
    )
    by_age = c.select("cohort", F.months_between("o_month", "c_month").cast("int").alias("age"), "value")
    coef = ages.join(by_age, ["cohort", "age"], "left").select(
        "cohort", F.col("age").cast("int"),
        (F.coalesce(F.col("value"), F.lit(0)) / F.col("base")).cast("double").alias("coefficient"),
    )
    means = coef.groupBy("age").agg(F.avg("coefficient").alias("coefficient")).select(
        F.lit("all").alias("cohort"), "age", F.col("coefficient").cast("double")
    )
    return coef.unionByName(means)


def cohort_active_users(orders: DataFrame | None, facts: DataFrame | None = None) -> DataFrame:
    """Distinct active buyers by cohort and order month, with cohort size and retention."""
    um = facts if facts is not None else user_months(orders)
    active = um.groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("users"))
    sizes = um.where(F.col("month") == F.col("first_month")).groupBy("first_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    j = active.join(sizes, "first_month")
    return j.select(
        yyyymm("first_month").alias("cohort"), yyyymm("month").alias("order_month"),
        F.col("users").cast("bigint"), F.col("cohort_size").cast("bigint"),
        (F.col("users") / F.col("cohort_size")).cast("double").alias("retention"),
    )
