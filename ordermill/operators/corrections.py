"""Manual price corrections for the six-year extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import MONEY


def resolve_price_fixes(fixes: DataFrame) -> DataFrame:
    """One new price per order from the correction log.

    Only fixes with a usable (non-NULL) price count. The latest ``fixed_at``
    wins, ties going to the larger price. ``max_by`` keeps this a single
    partial aggregate per order id, however many times an order was fixed.
    """
    usable = fixes.where(F.col("price").isNotNull() & F.col("id_o").isNotNull())
    rank_key = F.struct(F.col("fixed_at"), F.col("price"))
    return usable.groupBy("id_o").agg(
        F.max_by(F.col("price"), rank_key).alias("_price"),
        F.max("fixed_at").alias("fixed_at"),
        F.count(F.lit(1)).alias("n_fixes"),
    ).select(
        "id_o",
        F.round(F.col("_price").try_cast("decimal(38,10)"), 2).try_cast(MONEY).alias("price"),
        "fixed_at",
        "n_fixes",
    )


def correction_log(fixes: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Resolved fixes with ``matched``: whether the order id exists in the raw extract.

    The raw ids are first cut down to those that have a fix (a semi join on
    the small side), so the distinct step never touches the whole extract.
    """
    resolved = resolve_price_fixes(fixes)
    known = (
        orders_raw.select("id_o").join(resolved.select("id_o"), "id_o", "left_semi")
        .distinct().withColumn("matched", F.lit(True))
    )
    return resolved.join(known, "id_o", "left").select(
        "id_o", "price", "fixed_at", "n_fixes", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )
