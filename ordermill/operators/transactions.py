"""Card payments: decoding packed date and time, per-holder summaries and
credit-limit use.

Per-holder figures are aggregated before they meet the holder table, so a
corporate card with a large share of all payments collapses to one row in
the map-side partial aggregate before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import packed_timestamp
from ordermill.functions.money import ratio


def decode_payment_times(payments: DataFrame) -> DataFrame:
    """Decoded ``paid_at`` of every payment and its time as ``hhmm`` text (NULL if undecodable)."""
    paid_at = packed_timestamp("transaction_date", "transaction_time")
    return payments.select(
        "id_transaction", paid_at.alias("paid_at"),
        F.when(paid_at.isNotNull(), F.lpad(F.col("transaction_time").cast("string"), 4, "0")).alias("time_text"),
    )


def classify_payments(payments: DataFrame, holders: DataFrame) -> DataFrame:
    """Decode payments and name the first rule each rejected payment breaks.

    Rules: ``null_date_or_time``, ``bad_date_or_time`` (not a real moment) and
    ``unknown_client`` (no card holder). The holder check is a left join to
    the distinct holder ids; adaptive execution broadcasts that side when it
    is small and splits skewed client partitions when it is not.
    """
    known = holders.select("id_client").distinct().withColumn("_known", F.lit(True))
    decoded = payments.select(
        "id_transaction", "id_client", "transaction_date", "transaction_time", "transaction_sum",
        packed_timestamp("transaction_date", "transaction_time").alias("paid_at"),
    )
    j = decoded.join(known, "id_client", "left")
    rule = (
        F.when(F.col("transaction_date").isNull() | F.col("transaction_time").isNull(), "null_date_or_time")
        .when(F.col("paid_at").isNull(), "bad_date_or_time")
        .when(F.col("_known").isNull(), "unknown_client")
    )
    return j.withColumn("reject_rule", rule).drop("_known")


def accepted_payments(payments: DataFrame, holders: DataFrame) -> DataFrame:
    """Decodable payments of known card holders: ``id_transaction, id_client, paid_at, transaction_sum``."""
    c = classify_payments(payments, holders)
    return c.where(F.col("reject_rule").isNull()).select("id_transaction", "id_client", "paid_at", "transaction_sum")


def client_transaction_summary(holders: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per holder: payment count, total, mean (0 dp) and first payment time."""
    per_client = accepted.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum("transaction_sum").alias("total_sum"),
        F.count("transaction_sum").alias("_n_sums"),
        F.min("paid_at").alias("first_at"),
    )
    j = holders.select("id_client", "limit_sum").join(per_client, "id_client", "left")
    return j.select(
        "id_client", "limit_sum",
        F.coalesce("n_tx", F.lit(0)).cast("bigint").alias("n_tx"),
        F.col("total_sum").cast("bigint"),
        F.round(ratio("total_sum", "_n_sums"), 0).cast("bigint").alias("mean_sum"),
        "first_at",
    )


def limit_utilisation(holders: DataFrame, accepted: DataFrame, pct: float = 70) -> DataFrame:
    """Holders with payments whose spending, as a rounded percent of their limit, is above ``pct``."""
    per_client = accepted.groupBy("id_client").agg(F.sum("transaction_sum").alias("total_sum"))
    j = holders.select("id_client", "limit_sum").join(per_client, "id_client", "inner")
    used = F.when(F.col("limit_sum") > 0, F.round(ratio(F.col("total_sum") * 100, "limit_sum"), 0))
    out = j.select("id_client", "limit_sum", F.col("total_sum").cast("bigint"), used.cast("bigint").alias("used_pct"))
    return out.where(F.col("used_pct") > pct)


def monthly_refunds(accepted: DataFrame) -> DataFrame:
    """Per holder and month: money spent, money refunded (negative payments), the rest, and the refunded share of spending.

    A refund counts in the month it was paid. The share is NULL in a month without spending.
    """
    amount = F.col("transaction_sum")
    sums = accepted.groupBy("id_client", F.trunc("paid_at", "month").alias("month")).agg(
        F.sum(F.when(amount > 0, amount).otherwise(0)).alias("spent"),
        F.sum(F.when(amount < 0, -amount).otherwise(0)).alias("refunded"),
    )
    share = F.when(F.col("spent") > 0, F.col("refunded") / F.col("spent"))
    return sums.select("id_client", "month", "spent", "refunded", (F.col("spent") - F.col("refunded")).alias("net_spent"), share.alias("refund_share"))


def key_change_outcomes(holders: DataFrame, payments: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` (``id_client``, ``new_id``) with ``blocked``: true if the new id is in use before the changes or wanted twice."""
    used = holders.select("id_client").unionByName(payments.select("id_client")).distinct()
    used = used.select(F.col("id_client").alias("new_id"), F.lit(True).alias("_used"))
    wanted = changes.groupBy("new_id").agg(F.count(F.lit(1)).alias("_wanted"))
    known = changes.join(wanted, "new_id").join(used, "new_id", "left")
    return known.select("id_client", "new_id", (F.coalesce("_used", F.lit(False)) | (F.col("_wanted") > 1)).alias("blocked"))


def change_client_ids(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Give the rows of changed clients their new id, all at once, and keep the id as given in ``old_id_client``."""
    moved = outcomes.where(~F.col("blocked")).select(F.col("id_client").alias("old_id_client"), "new_id")
    given = rows.withColumnRenamed("id_client", "old_id_client").join(moved, "old_id_client", "left")
    rest = [c for c in rows.columns if c != "id_client"]
    return given.select(F.coalesce("new_id", "old_id_client").alias("id_client"), *rest, "old_id_client")


def repeated_charges(payments: DataFrame, gap_minutes: int = 5) -> tuple[DataFrame, DataFrame]:
    """Groups of payments that were probably charged more than once, and the surplus payments with the one each repeats.

    Payments of one holder and sum belong together while each comes at most ``gap_minutes`` after the one before. They are
    first counted per moment, so the windows hold at most one row a minute, even for a card with very many payments.
    """
    alike = ["id_client", "transaction_sum"]
    paid = payments.where("transaction_sum > 0")
    moments = paid.groupBy(*alike, "paid_at").agg(F.min("id_transaction").alias("first"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*alike).orderBy("paid_at")
    starts = F.lag("paid_at").over(in_order) >= F.col("paid_at") - F.expr(f"interval {gap_minutes} minutes")
    runs = moments.withColumn("new", (~F.coalesce(starts, F.lit(False))).cast("int")).withColumn("run", F.sum("new").over(in_order))
    groups = runs.groupBy(*alike, "run").agg(
        F.min_by("first", "paid_at").alias("id_transaction"), F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"), F.sum("n").alias("n_payments")).where("n_payments > 1")
    charged = groups.select("id_transaction", *alike, "first_paid_at", "last_paid_at", "n_payments",
                            (F.col("transaction_sum") * (F.col("n_payments") - 1)).alias("overcharged"))
    marked = runs.join(groups.select(*alike, "run", F.col("id_transaction").alias("repeats")), [*alike, "run"]).select(*alike, "paid_at", "repeats")
    surplus = paid.join(marked, [*alike, "paid_at"]).where("id_transaction <> repeats")
    return charged, surplus.select("id_transaction", "repeats", *alike, "paid_at")
