"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.sequences import materialize


def _tally(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``) that is not itself the smallest.

    Links are rewired in turns, larger neighbours to a node's smallest one and then smaller ones likewise, until each
    component is a star around its smallest node. Every turn is a minimum per node and a join, so a node with very many
    links is summed before the shuffle and its join can be split.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    before, now = None, _tally(links)
    while now != before:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = materialize(small.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct())
        before, now = now, _tally(links)
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
