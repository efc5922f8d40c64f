"""Days whose revenue can't be right, and what they do to their month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import SUM_MONEY

#: Days before and after that a day is compared with, all of its own weekday.
NEIGHBOURS = [7, 14, 21, 28]


def day_revenue(orders: DataFrame, first: str, last: str, times: float = 4) -> DataFrame:
    """``revenue`` and ``expected`` revenue of every calendar day from ``first`` to ``last``, and whether it is ``odd``.

    A day is odd if its revenue is less than a ``times``-th or more than ``times`` of the median of its neighbours. After one
    sum per day, all work is on one row per calendar day.
    """
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    totals = orders.groupBy("o_date").agg(F.sum("price").alias("revenue"))
    days = orders.sparkSession.range(1).select(F.explode(span).alias("o_date")).join(totals, "o_date", "left")
    days = days.select("o_date", F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    offset = F.explode(F.array(*[F.lit(sign * n) for n in NEIGHBOURS for sign in (-1, 1)]))
    seen_by = days.select(F.col("revenue").alias("near"), "o_date", offset.alias("offset")).select("near", F.date_add("o_date", F.col("offset")).alias("o_date"))
    expected = seen_by.groupBy("o_date").agg(F.median(F.col("near").cast("double")).alias("expected"))
    revenue = F.col("revenue").cast("double")
    odd = (F.col("expected") > 0) & ((revenue * times < F.col("expected")) | (revenue > F.col("expected") * times))
    return days.join(expected, "o_date", "left").withColumn("odd", F.coalesce(odd, F.lit(False)))


def monthly_correction_factors(days: DataFrame) -> DataFrame:
    """Per month: revenue, odd days, revenue with these replaced by what was expected, and the factor between both."""
    change = F.when(F.col("odd"), F.col("expected") - F.col("revenue").cast("double")).otherwise(0)
    months = days.groupBy(F.trunc("o_date", "month").alias("month")).agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.count_if("odd").cast("int").alias("n_odd_days"), F.sum(change).alias("change"))
    corrected = F.col("revenue").cast("double") + F.col("change")
    return months.select("month", "revenue", "n_odd_days", corrected.alias("corrected_revenue"),
                         F.when(F.col("revenue") != 0, corrected / F.col("revenue").cast("double")).alias("factor"))
