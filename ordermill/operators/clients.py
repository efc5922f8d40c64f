"""Clients of the travel agency: registrations that belong to one person, and what each acquisition channel brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import SUM_MONEY
from ordermill.operators.components import components


def merged_ids(travellers: DataFrame) -> DataFrame:
    """``id``, ``surviving_id`` (the smallest id of the same client) and ``n_ids`` (ids of that client) of every traveller.

    Two ids are one client if they share a phone or an e-mail, directly or through a chain of others. Each id is linked
    to the smallest one with the same contact, so a phone that very many share costs one link each, not one a pair.
    """
    email = F.lower(F.trim("email"))
    contacts = F.array(F.struct(F.lit("phone").alias("kind"), F.col("phone").cast("string").alias("value")),
                       F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")))
    known = travellers.select("id", F.inline(contacts)).where("value is not null").distinct()
    first = known.groupBy("kind", "value").agg(F.min("id").alias("first"))
    links = known.join(first, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links)
    ids = travellers.select("id").distinct().join(found, F.col("id") == F.col("node"), "left")
    ids = ids.select("id", F.coalesce("component", "id").alias("surviving_id"))
    sizes = ids.groupBy("surviving_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return ids.join(sizes, "surviving_id").select("id", "surviving_id", "n_ids")


def with_surviving_ids(rows: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """``rows`` with the client id in ``column`` replaced by the surviving one. Unknown and NULL ids stay."""
    moved = merged.where("id <> surviving_id").select(F.col("id").alias("_old"), F.col("surviving_id").alias("_new"))
    joined = rows.join(moved, F.col(column) == F.col("_old"), "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*rows.columns)


def channel_sales(travellers: DataFrame, tickets: DataFrame, statuses: DataFrame) -> DataFrame:
    """Travellers, buyers, tickets, cancellations and revenue per acquisition channel (NULL is one of its own).

    A ticket is cancelled if any of its status rows says so. Tickets are summed per traveller before they meet the
    channels.
    """
    cancelled = statuses.where(F.col("status") == "отменён").select(F.col("id_ticket").alias("id")).distinct().withColumn("off", F.lit(True))
    off = F.coalesce("off", F.lit(False))
    sales = tickets.join(cancelled, "id", "left").groupBy(F.col("client_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(off).alias("n_off"), F.sum(F.when(~off, F.col("price"))).alias("paid"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return travellers.join(sales, "id", "left").groupBy(F.col("user_acquisition_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("n_travellers"), F.count_if(F.col("n") > F.col("n_off")).alias("n_buyers"),
        total("n").alias("n_tickets"), total("n_off").alias("n_cancelled"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
