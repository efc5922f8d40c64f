"""Monthly facts of buyers that add up over deliveries, and the lifecycle history that follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import SUM_MONEY
from ordermill.operators.segments import LifecycleRules, running_states


def month_facts(orders: DataFrame) -> DataFrame:
    """One row per (user, month end ``bucket``): orders, revenue, earliest order and last date. At most one a month for any account."""
    return orders.groupBy("user_id", F.last_day("o_date").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("o_date", "id_o", "price")).alias("first"),
        F.max("o_date").alias("last_date"), F.sum("price").cast(SUM_MONEY).alias("rev"))


def summed(facts: DataFrame) -> DataFrame:
    """The facts of several sets of orders as those of all together."""
    return facts.groupBy("user_id", "bucket").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last_date").alias("last_date"),
        F.sum("rev").cast(SUM_MONEY).alias("rev"))


def category_runs(facts: DataFrame, as_of_dates: list[str], rules: LifecycleRules = LifecycleRules()) -> DataFrame:
    """One row per user and unbroken run of snapshots with the same segment: ``first_as_of`` and ``last_as_of``.

    Between two months with orders a segment changes once at most, so a month gives two stretches of snapshots, however many there are.
    """
    days = [F.lit(d).cast("date") for d in sorted(as_of_dates)]
    earlier = lambda day: sum(((d < day).cast("int") for d in days), F.lit(0))  # number of snapshots before a day
    rows = facts.select("user_id", "bucket", "n", F.col("first.o_date").alias("first_date"), "last_date", F.col("first.price").alias("p_first"), "rev")
    states = running_states(rows, rules).select(
        "user_id", "before", "after", earlier(F.col("bucket")).alias("start"), earlier(F.col("turns")).alias("turn"),
        F.coalesce(earlier(F.col("next_bucket")), F.lit(len(days))).alias("stop"))
    stretch = lambda category, start, stop: F.struct(F.col(category).alias("category"), start.alias("start"), stop.alias("stop"))
    start, turn, stop = F.col("start"), F.col("turn"), F.col("stop")
    stretches = states.select("user_id", F.inline(F.array(
        stretch("before", start, F.least(turn, stop)), stretch("after", F.greatest(turn, start), stop)))).where("start < stop")
    by_user = Window.partitionBy("user_id").orderBy("start")
    changed = (~F.col("category").eqNullSafe(F.lag("category").over(by_user))).cast("int")
    runs = stretches.withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_user))
    return runs.groupBy("user_id", "run").agg(
        F.first("category").alias("category"), F.min("start").alias("start"), F.max("stop").alias("stop")).select(
        F.col("user_id").cast("bigint"), "category", F.get(F.array(*days), F.col("start")).alias("first_as_of"),
        F.get(F.array(*days), F.col("stop") - 1).alias("last_as_of"))
