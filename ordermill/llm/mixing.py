"""Mix sources to target weights by hash thresholds.

A source that should give more than it holds is passed several times; of the last pass it gives the documents whose
hash lies below a threshold. Thresholds come from histograms of words per source and hash bucket: the bucket in
which the budget ends is cut into finer buckets until it holds one document. Nothing is sorted, a large
source is summed before the shuffle, and the choice depends only on a document's id, so reruns agree.

Null texts have no words. A null source is a source. Documents that share an id are taken together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.common import WORD, checkpoint

#: A source is passed at most so many times.
MOST_PASSES = 3
#: Weights of the sources in the order of their names, repeating.
CYCLE = (1, 2, 3)
BITS, LEVELS = 12, 5


def cyclic_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... by name in the order of code points, the null source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: CYCLE[i % len(CYCLE)] for i, s in enumerate(ordered)}


def targets(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Words each source should give so that all give as many as there are; what a source can't give goes to the others by weight."""
    out, open_, left = {}, dict(sizes), float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total if total else 0.0 for s in open_}
        over = [s for s in open_ if share[s] > MOST_PASSES * open_[s]]
        if not over:
            return out | share
        for s in over:
            out[s] = float(MOST_PASSES * open_.pop(s))
            left -= out[s]
    return out


def _thresholds(rows: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """Per source the hash below which documents hold about ``budgets`` words."""
    spark, cuts = rows.sparkSession, {s: 0 for s in budgets}
    open_ = {s: (0, b) for s, b in budgets.items() if b > 0}
    for level in range(1, LEVELS + 1):
        if not open_:
            break
        shift = BITS * (LEVELS - level)
        bounds = spark.createDataFrame([(s, low, low + (1 << shift + BITS), b) for s, (low, b) in open_.items()], "s string, low long, high long, budget double")
        inside = rows.join(F.broadcast(bounds), F.col("source").eqNullSafe(F.col("s")) & (F.col("h") >= F.col("low")) & (F.col("h") < F.col("high")))
        buckets = inside.groupBy("s", "budget", "low", F.shiftright(F.col("h") - F.col("low"), shift).alias("bucket")).agg(F.sum("size").alias("size"), F.count_distinct("h").alias("n"))
        upto = F.sum("size").over(Window.partitionBy("s").orderBy("bucket"))
        found = buckets.withColumn("upto", upto).where("upto > budget and upto - size <= budget").collect()
        open_, before = {}, open_
        for r in found:
            low, rest = r["low"] + (r["bucket"] << shift), r["budget"] - (r["upto"] - r["size"])
            if r["n"] > 1 and shift:
                open_[r["s"]] = low, rest
            else:
                cuts[r["s"]] = low + (1 << shift) if 2 * rest > r["size"] else low
        for s in before.keys() - {r["s"] for r in found}:
            cuts[s] = before[s][0] + (1 << shift + BITS)
    return cuts


def hashed(doc_id) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BITS * LEVELS)


def plan_mix(docs: DataFrame, weigh: Callable[[list], dict] = cyclic_weights) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and one row per source: ``s``, ``source_size``, ``target``, ``passes``, ``cut``.

    ``weigh`` maps the list of sources to their weights, so the second table is as long as the list that somebody weighs.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = checkpoint(docs.select("doc_id", "source", size.alias("size"), hashed("doc_id").alias("h")))
    sizes = dict(rows.groupBy("source").agg(F.sum("size")).collect())
    goal = targets(sizes, weigh(list(sizes)))
    passes = {s: int(goal[s] // n) if n else 0 for s, n in sizes.items()}
    cuts = _thresholds(rows, {s: goal[s] - passes[s] * n for s, n in sizes.items()})
    table = [(s, n, goal[s], passes[s], cuts[s]) for s, n in sizes.items()]
    return rows, docs.sparkSession.createDataFrame(table, "s string, source_size long, target double, passes int, cut long")


def copies() -> F.Column:
    """How often the mix takes a document, from its hash ``h`` and its source's row of the plan."""
    return F.col("passes") + (F.col("h") < F.col("cut")).cast("int")


def mix_documents(docs: DataFrame, weigh: Callable[[list], dict] = cyclic_weights) -> DataFrame:
    """The mixed corpus, with the documents' own columns: each document as often as the mix takes it."""
    _, plan = plan_mix(docs, weigh)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), hashed("doc_id").alias("h"))
    taken = rows.join(F.broadcast(plan), F.col("of").eqNullSafe(F.col("s"))).withColumn("copies", copies()).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes from it."""
    rows, plan = plan_mix(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text"))
    joined = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s")))
    return joined.select("doc_id", "size", "source_size", "target", (copies() * F.col("size")).alias("taken"))
