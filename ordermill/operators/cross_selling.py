"""Products bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.sequences import dealt, materialize

#: Products of an order that one task pairs with as many others.
PART = 500


def pair_counts(bought: DataFrame, part: int = PART) -> DataFrame:
    """Orders that hold both products, for every pair ``a < b`` of ``bought`` (distinct ``id_o``, ``id_prod``).

    An order of more than ``part`` products is cut into parts by hash, and every two parts meet under a key of their own, so
    the pairs of a very large order spread over many tasks. Most pairs are rare, so they are dealt before they are counted.
    """
    sizes = bought.groupBy("id_o").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    placed = bought.join(sizes.where("n > 1").drop("n"), "id_o").withColumn("at", F.pmod(F.xxhash64("id_prod"), "parts").cast("int"))
    left = placed.select("id_o", F.col("id_prod").alias("x"), F.col("at").alias("i"), F.explode(F.sequence("at", F.col("parts") - 1)).alias("j"))
    right = placed.select("id_o", F.col("id_prod").alias("y"), F.col("at").alias("j"), F.explode(F.sequence(F.lit(0), "at")).alias("i"))
    pairs = dealt(left, "id_o", "i", "j").join(dealt(right, "id_o", "i", "j"), ["id_o", "i", "j"]).where("i < j or x < y")
    return dealt(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")), "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders"))


def also_bought(lines: DataFrame, top: int = 10, part: int = PART) -> DataFrame:
    """The ``top`` products most often in the same order as each product, with their share of its orders and the lift.

    ``lines`` (``id_o``, ``id_prod``, ``q``): a line counts if ``q`` is above 0; repeated lines add nothing. Ties go to
    the smaller id.
    """
    bought = materialize(dealt(lines.where("q > 0").select("id_o", "id_prod"), "id_o", "id_prod").distinct())
    orders = bought.groupBy("id_prod").agg(F.count(F.lit(1)).alias("n"))
    every = bought.agg(F.count_distinct("id_o").alias("n_all"))
    both_ways = F.array(F.struct(F.col("a").alias("id_prod"), F.col("b").alias("other_id_prod")), F.struct(F.col("b").alias("id_prod"), F.col("a").alias("other_id_prod")))
    counts = pair_counts(bought, part).select("n_orders", F.inline(both_ways))
    order = Window.partitionBy("id_prod").orderBy(F.desc("n_orders"), "other_id_prod")
    best = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    rated = best.join(orders, "id_prod").join(orders.select(F.col("id_prod").alias("other_id_prod"), F.col("n").alias("n_other")), "other_id_prod")
    share = F.col("n_orders") / F.col("n")
    return rated.crossJoin(F.broadcast(every)).select(
        "id_prod", "position", "other_id_prod", "n_orders", share.alias("share"), (share / (F.col("n_other") / F.col("n_all"))).alias("lift"))


def recommendations(bought: DataFrame, together: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` products per buyer that they have not bought, by what goes with their purchases.

    ``bought`` holds distinct ``user_id`` and ``id_prod``; ``together`` the rows of ``also_bought``, whose shares add up to a
    product's score. They are summed as decimals, so the order of rows can't change a ranking. Each purchase takes its
    product's short list to the buyer, where the lists are added up and bought products left out in one grouping.
    """
    goes_with = together.groupBy("id_prod").agg(F.collect_list(F.struct(F.col("other_id_prod").alias("id_prod"), "share")).alias("others"))
    lists = dealt(bought.join(goes_with, "id_prod", "left").select("user_id", F.col("id_prod").alias("own"), "others"), "user_id")
    own = F.array(F.struct(F.col("own").alias("id_prod"), F.lit(None).cast("double").alias("share")))
    entries = lists.select("user_id", F.inline(F.concat(own, F.coalesce("others", F.slice(own, 1, 0)))))
    share = F.sum(F.col("share").cast("decimal(28,18)"))
    scores = entries.groupBy("user_id", "id_prod").agg(
        F.round(share, 9).cast("double").alias("score"), F.count_if(F.col("share").isNull()).alias("_bought"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "id_prod")
    ranked = scores.where("_bought = 0").withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= top).select("user_id", "position", "id_prod", "score")
