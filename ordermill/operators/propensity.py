"""How likely buyers are to order again soon: a logistic model of their order history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days before the cut in which orders are counted apart.
RECENT = [30, 90, 180, 365]


def _day(cut: str | Column) -> Column:
    return F.lit(cut).cast("date") if isinstance(cut, str) else cut


def history(orders: DataFrame, cut: str | Column) -> DataFrame:
    """One row per buyer with an order before the day ``cut``: features of those orders alone."""
    cut = _day(cut)
    ago = F.datediff(cut, "o_date")
    facts = orders.where(F.col("o_date") < cut).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(ago).alias("last"), F.max(ago).alias("first"), F.avg("price").cast("double").alias("price"),
        *[F.count_if(ago <= days).alias(f"n_{days}") for days in RECENT])
    gap = (F.col("first") - F.col("last")) / F.greatest(F.col("n") - 1, F.lit(1))
    return facts.select(
        "user_id", F.log1p("n").alias("orders"), F.log("last").alias("days_silent"), F.log("first").alias("days_known"),
        F.log1p(F.greatest("price", F.lit(0))).alias("mean_price"), (F.col("n") == 1).cast("double").alias("single"),
        F.when(F.col("n") > 1, F.log1p(F.col("last") / (gap + 1))).otherwise(0).alias("overdue"),
        (F.log1p("n") * F.log("last")).alias("orders_by_silence"), *[F.log1p(f"n_{days}").alias(f"orders_{days}") for days in RECENT])


def with_outcome(known: DataFrame, orders: DataFrame, start: str | Column, months: int) -> DataFrame:
    """``known`` buyers with ``bought``: whether they order in the ``months`` from the day ``start``."""
    start = _day(start)
    later = orders.where((F.col("o_date") >= start) & (F.col("o_date") < F.add_months(start, months))).select("user_id").distinct()
    return known.join(later.withColumn("bought", F.lit(True)), "user_id", "left").fillna(False, ["bought"])


def purchase_propensity(orders: DataFrame, cutoff: str, months: int = 3) -> DataFrame:
    """``user_id``, ``score`` and ``bought`` of every buyer with an order before ``cutoff``.

    The model learns from the same buyers as they stood ``months`` earlier, and from whether they ordered between then and
    ``cutoff``; no later order influences a score. Where all or none of them did, or nobody was known, that share (or one
    half) is everybody's score.
    """
    before = orders.where(F.col("o_date") < _day(cutoff))
    earlier = F.add_months(_day(cutoff), -months)
    taught = with_outcome(history(before, earlier), before, earlier, months).withColumn("label", F.col("bought").cast("double"))
    scored = with_outcome(history(before, cutoff), orders, cutoff, months)
    share = taught.agg(F.avg("label")).first()[0]
    if share in (None, 0, 1):
        return scored.select("user_id", F.lit(0.5 if share is None else share).cast("double").alias("score"), "bought")
    features = VectorAssembler(inputCols=[c for c in scored.columns if c not in ("user_id", "bought")], outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(features.transform(taught))
    return model.transform(features.transform(scored)).select("user_id", vector_to_array("probability")[1].alias("score"), "bought")
