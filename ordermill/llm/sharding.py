"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. Shards take turns, each claiming its next
preferred slot that is free, until the table is full: all get the same number of slots, give or take one, and
when a shard is added or removed most slots keep their owner. A document's slot is its id's hash modulo the table size.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = [f"shard-{i:03d}" for i in range(64)]
#: A prime, and over a hundred times the number of shards, which keeps loads within one percent.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the owning shard for every slot."""
    number = lambda name, salt: int.from_bytes(blake2b(name.encode(), digest_size=8, salt=salt).digest(), "big")
    at = [number(s, b"offset") % slots for s in shards]
    step = [number(s, b"skip") % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while free and shards:
        for i in range(min(len(shards), free)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
        free = max(0, free - len(shards))
    return owner


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The key of every row with its ``slot`` and ``shard``. Equal keys, and rows without a key, share a shard.

    The table has ``slots`` rows at any corpus size and is broadcast.
    """
    if not shards:
        raise ValueError("no shards to place rows on")
    spark = rows.sparkSession
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    keyed = rows.select(key, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(key, "slot", "shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot and shard of every document."""
    return place(spark.read.parquet(f"{base_dir}/documents.parquet"), "doc_id", SHARDS)
