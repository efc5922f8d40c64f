"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints at most ``radius`` bits apart agree on all but ``radius`` of any blocks they are cut into. Every
fingerprint is therefore sent to one shard per choice of blocks that agree, and each pair within the radius meets in
some shard. A shard searches its fingerprints with a BK-tree: children are keyed by their distance to the parent, and
only edges within the radius of the query's own distance are followed.

Equal fingerprints are merged before the search, and a shard reports one link per fingerprint it could attach, not all
pairs, so a large group of copies costs no more than its number of different fingerprints. A shard that holds very many,
such as a large family of edited copies, is dealt into parts by hash, and every two parts are searched together in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ordermill.llm.common import checkpoint, join_groups
from ordermill.operators.components import components

SHINGLE = 4
RADIUS = 4
#: Expected fingerprints in a shard, above which they are cut into more and smaller blocks.
SHARD = 512
#: Fingerprints that one part of a shard holds, about; a search takes one or two parts.
PART = 1 << 14
_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z are lower-cased, only ASCII white space splits
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64)
    counts = sum(np.unpackbits(hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), _CHUNK))
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle) for x in texts], dtype="int64")

    return of(text)


def attach(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs (member, first) of indexes that join each group of linked codes to its first one. ``codes`` are distinct.

    Codes found once leave the tree, and branches without any left are not entered, which keeps dense groups cheap.
    """
    children: list[dict[int, int]] = [{} for _ in codes]
    parent = [-1] * len(codes)
    for i in range(1, len(codes)):
        at = 0
        while (down := children[at].setdefault((codes[at] ^ codes[i]).bit_count(), i)) != i:
            at = down
        parent[i] = at
    live = [1] * len(codes)
    for i in range(len(codes) - 1, 0, -1):
        live[parent[i]] += live[i]
    left = [True] * len(codes)

    def take(i: int) -> None:
        left[i] = False
        while i >= 0:
            live[i] -= 1
            i = parent[i]

    for first in range(len(codes)):
        if not left[first]:
            continue
        take(first)
        queries = [first]
        while queries:
            code, found, stack = codes[queries.pop()], [], [0]
            while stack:
                at = stack.pop()
                if live[at]:
                    d = (codes[at] ^ code).bit_count()
                    if d <= radius and left[at]:
                        found.append(at)
                    stack += [child for k, child in children[at].items() if d - radius <= k <= d + radius]
            for i in found:
                take(i)
                yield i, first
            queries += found


def _masks(n: int, radius: int) -> list[int]:
    """Bit masks of the blocks that must agree, for about ``n`` fingerprints."""
    for blocks in range(radius + 1, radius + 4):
        bounds = [64 * i // blocks for i in range(blocks + 1)]
        parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
        masks = [sum(x) for x in combinations(parts, blocks - radius)]
        if n >> min(m.bit_count() for m in masks) <= SHARD:
            break
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _search(radius: int):
    def of(shards: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in shards:
            links = [(int(nodes[i]), int(nodes[j])) for codes, nodes in zip(batch["codes"], batch["nodes"]) for i, j in attach([int(c) & (1 << 64) - 1 for c in codes], radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return of


def _with_parts(members: DataFrame) -> DataFrame:
    """``members`` (``fp``, ``node``, ``key``) once per search that they take part in, named by ``pair``: the two parts searched."""
    large = checkpoint(members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > PART))
    if large.isEmpty():
        return members.withColumn("pair", F.lit(0).cast("long"))
    members = join_groups(members, large.withColumn("parts", F.ceil(F.col("size") / PART)), ["key"], "size")
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != part)
    pairs = F.transform(others, lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    return members.select("fp", "node", "key", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))).alias("pair"))


def link(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fp`` and ``component_id`` for every distinct fingerprint of ``prints`` (``doc_id``, ``fp``): the smallest id reachable by links."""
    nodes = checkpoint(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")))
    masks = _masks(nodes.count(), radius)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]))
    members = nodes.select("fp", "node", keys.alias("key"))
    shards = (
        _with_parts(members).groupBy("key", "pair").agg(F.sort_array(F.collect_list(F.struct("node", "fp"))).alias("members"))
        .where(F.size("members") > 1).select(F.col("members.fp").alias("codes"), F.col("members.node").alias("nodes"))
    )
    found = components(shards.mapInPandas(_search(radius), "a long, b long"))
    return nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))


def with_components(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document. One without an id is linked with nothing and has no component."""
    prints = checkpoint(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    known = prints.where("doc_id is not null").join(link(prints, radius), "fp").select("doc_id", "fp", "component_id")
    return known.unionByName(prints.where("doc_id is null").select("doc_id", "fp", F.lit(None).cast("long").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group, that with the smallest id, with its own columns.

    Of rows that repeat an id one stays. Rows without an id can't be told apart and all stay.
    """
    keep = with_components(docs, shingle, radius).where("doc_id = component_id").select(F.col("doc_id").alias("keep")).distinct()
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    one = rows.where("id is not null").join(keep, F.col("id") == F.col("keep"), "left_semi").dropDuplicates(["id"])
    return one.unionByName(rows.where("id is null")).select("row.*")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_components(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
