"""Basket weights from an entity-attribute-value product catalog.

The catalog holds every attribute as text. Weights are picked out by the
attribute's name, parsed only when they are plain numbers, and summed per
product before they meet the basket lines: the product side of the join then
has one row per product, and the basket lines never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import trimmed
from ordermill.operators.sequences import dealt

# A plain decimal number with "." as separator, e.g. "2" or "2.5".
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def attribute_rows(values: DataFrame, attributes: DataFrame, name: str) -> DataFrame:
    """Catalog rows of the attribute called ``name`` (the attribute list is a small catalog)."""
    ids = attributes.where(F.col("name") == name).select("id_prop")
    return values.join(F.broadcast(ids), "id_prop", "left_semi")


def product_weights(values: DataFrame, attributes: DataFrame) -> DataFrame:
    """Sum of usable weight values per product (repeated weight rows each count), in two parts.

    ``kg`` adds up exactly what a decimal with six places holds, so that an order's weight does not depend on the order
    of its lines. ``rest`` is what very long numbers have beyond that.
    """
    w = attribute_rows(values, attributes, "weight")
    num = trimmed(F.col("value"))
    exact = F.coalesce(num.try_cast("decimal(24,6)"), F.lit(0).cast("decimal(24,6)"))
    usable = w.where(num.rlike(PLAIN_NUMBER)).select("id_prod", exact.alias("kg"), (num.try_cast("double") - exact.cast("double")).alias("rest"))
    return usable.groupBy("id_prod").agg(F.sum("kg").alias("kg"), F.sum("rest").alias("rest"))


def order_weights(lines: DataFrame, values: DataFrame, attributes: DataFrame) -> DataFrame:
    """Total weight per order: ``sum(weight * q)`` over (line, weight row) pairs with a known ``q``."""
    weights = product_weights(values, attributes)
    j = dealt(lines.where(F.col("q").isNotNull()).select("id_o", "id_prod", "q").join(weights, "id_prod").drop("id_prod"), "id_o")
    total = F.sum(F.col("kg") * F.col("q")).cast("double") + F.sum(F.col("rest") * F.col("q"))
    return j.groupBy("id_o").agg(total.alias("weight"))


def heavy_order_users(weights: DataFrame, orders: DataFrame, threshold: float = 10) -> DataFrame:
    """Users with at least one order of total weight ``>= threshold`` and how many such orders."""
    heavy = weights.where(F.col("weight") >= threshold).select("id_o")
    j = orders.select("id_o", "user_id").join(heavy, "id_o")
    return j.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_heavy_orders"))


def basket_value_check(lines: DataFrame, orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose price differs from the total of their basket lines by more than ``tolerance``.

    The basket total is ``sum(q * price_for_one)`` over lines with known
    quantity and unit price; lines are totalled per order (a partial
    aggregate) before they meet the orders. Orders without usable lines are
    not compared.
    """
    totals = (
        lines.where(F.col("q").isNotNull() & F.col("price_for_one").isNotNull())
        .groupBy("id_o").agg(F.sum(F.col("q") * F.col("price_for_one").cast("decimal(18,2)")).alias("basket_total"))
    )
    j = orders.select("id_o", "user_id", "price").join(totals, "id_o")
    diff = F.col("price") - F.col("basket_total")
    return j.where(F.abs(diff) > F.lit(tolerance)).select(
        "id_o", "user_id", "price", F.col("basket_total").cast("decimal(20,2)").alias("basket_total"),
        diff.cast("decimal(20,2)").alias("difference"),
    )


def basket_integrity(lines: DataFrame, values: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Counts of suspect basket lines per check, repeated lines counted each time.

    Line counts per product and per order are aggregated before they are
    matched with the catalog and the order extract, so a very popular product
    reaches those joins as one row.
    """
    counts = lines.agg(
        F.count_if(F.col("q").isNull()).alias("q_null"),
        F.count_if(F.col("q") <= 0).alias("q_not_positive"),
        F.count_if(F.col("q") > 99).alias("q_over_99"),
        F.count_if(F.col("price_for_one").isNull()).alias("price_null"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_product = lines.groupBy("id_prod").agg(F.count(F.lit(1)).alias("n"))
    unknown_product = per_product.join(values.select("id_prod").distinct(), "id_prod", "left_anti") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_product"))
    per_order = lines.groupBy("id_o").agg(F.count(F.lit(1)).alias("n"))
    unknown_order = per_order.join(orders_raw.select("id_o").distinct(), "id_o", "left_anti") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_order"))
    distinct_rows = lines.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    c = (counts.crossJoin(unknown_product).crossJoin(unknown_order).crossJoin(distinct_rows)
         .withColumn("repeated_line", F.col("_rows") - F.col("_distinct")))
    checks = ["q_null", "q_not_positive", "q_over_99", "price_null", "unknown_product", "unknown_order", "repeated_line"]
    stack = "stack({n}, {pairs}) as (check_name, n_rows)".format(
        n=len(checks), pairs=", ".join(f"'{c}', cast({c} as bigint)" for c in checks)
    )
    return c.selectExpr(stack)


def weight_value_profile(values: DataFrame, attributes: DataFrame) -> DataFrame:
    """How weight values are written: kind, rows and distinct products per kind."""
    w = attribute_rows(values, attributes, "weight")
    t = trimmed(F.col("value"))
    kind = (
        F.when(F.col("value").isNull(), "null")
        .when(t == "", "blank")
        .when(t.rlike(r"^[0-9]*\.?[0-9]*$") & t.rlike("[0-9]"), "number")
        .when(t.rlike(r"^[0-9]*,[0-9]*$") & t.rlike("[0-9]"), "comma")
        .when(t.rlike(r"^[0-9]+([.,][0-9]+)? \p{L}+$"), "unit")
        .otherwise("other")
    )
    return w.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("id_prod").cast("bigint").alias("n_products"),
    )
