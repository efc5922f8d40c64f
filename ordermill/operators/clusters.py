"""Natural segments of buyers by recency, order count and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.sequences import materialize

#: Fits from different starts, of which the tightest is taken.
STARTS = 4


def buyer_clusters(profile: DataFrame, k: int = 5, starts: int = STARTS) -> tuple[DataFrame, DataFrame]:
    """``user_id`` and ``cluster`` (1 to ``k``, highest mean revenue first) of every profile, and each cluster's size and means.

    The coordinates are ``recency_days`` and the logarithms of ``n_orders`` and ``revenue``, each less its mean and divided by
    its standard deviation. Equal buyers count as one point with their number as weight, so they share a cluster. With
    fewer than ``k`` different points each is a cluster of its own.
    """
    axes = {"a": F.col("recency_days").cast("double"), "b": F.log(F.col("n_orders").cast("double")), "c": F.log(F.col("revenue").cast("double"))}
    raw = profile.select("user_id", "recency_days", "n_orders", "revenue", *[v.alias(c) for c, v in axes.items()])
    stats = raw.agg(*[F.avg(c).alias(f"mean_{c}") for c in axes], *[F.stddev_pop(c).alias(f"sd_{c}") for c in axes]).first()
    scaled = lambda c: (F.col(c) - stats[f"mean_{c}"]) / stats[f"sd_{c}"] if stats[f"sd_{c}"] else F.lit(0.0)
    placed = materialize(raw.select("user_id", "recency_days", "n_orders", "revenue", F.array(*map(scaled, axes)).alias("point")))
    points = materialize(placed.groupBy("point").agg(F.count(F.lit(1)).cast("double").alias("n")).withColumn("features", array_to_vector("point")))
    different = points.limit(k + 1).count()
    if different > k:
        fits = [KMeans(k=k, seed=seed, weightCol="n", maxIter=30).fit(points) for seed in range(starts)]
        best = min(fits, key=lambda fit: fit.summary.trainingCost)
        labelled = best.transform(points).select("point", F.col("prediction").alias("label"))
    else:
        labelled = points.coalesce(1).select("point", F.monotonically_increasing_id().alias("label"))  # at most k rows
    members = materialize(placed.join(labelled, "point"))
    means = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_buyers"), F.avg("recency_days").alias("mean_recency_days"),
        F.avg("n_orders").alias("mean_orders"), F.avg(F.col("revenue").cast("double")).alias("mean_revenue"))
    order = sorted(means.collect(), key=lambda r: (-r["mean_revenue"], r["label"]))  # at most k rows
    number = F.create_map(*[F.lit(x) for i, r in enumerate(order, 1) for x in (r["label"], i)]) if order else F.create_map(F.lit(0), F.lit(0))
    numbered = lambda df: df.withColumn("cluster", number[F.col("label")].cast("int"))
    return numbered(members).select("user_id", "cluster"), numbered(means).drop("label")
