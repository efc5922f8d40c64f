"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products within them.

No link is lost at a cell's border: a vector also visits each cell in which a vector within the threshold could
live, that is, whose border with its own cell is no farther than two linked vectors can be apart. Embeddings that cluster visit
few cells; evenly spread ones visit most, and the work then nears that of comparing all vectors with one label.

Equal vectors are merged first. Large cells are cut into blocks, and a pair of blocks reports sums and one link per
vector, never all pairs. Vectors without a label, and null, zero or non-finite ones, link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import checkpoint
from ordermill.operators.components import components

SIMILAR = 0.98
#: Vectors a cell should hold. Beyond the square of this number cells hold as many vectors as there are cells, so that
#: finding a vector's cell and comparing it there cost the same, and centroids stay small enough for every task.
CELL = 4096
ROUNDS = 2
#: Own and other vectors in one comparison.
BLOCK = 1024, 4096


#: Cosines of vectors with centroids held at once.
_AT_ONCE = 1 << 24


def n_cells(n: int) -> int:
    return max(1, min(-(-n // CELL), math.isqrt(n)))


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors).astype(float)
    return x / np.linalg.norm(x, axis=1)[:, None]


def _chunks(batches: Iterator[pd.DataFrame], cells: int) -> Iterator[pd.DataFrame]:
    step = max(1, _AT_ONCE // cells)
    for batch in batches:
        for at in range(0, len(batch), step):
            yield batch.iloc[at : at + step]


def fit_cells(vectors: DataFrame, n: int, size: int) -> np.ndarray:
    """Unit centroids for ``n`` vectors of ``size`` components, by k-means rounds over all of them from a start chosen by hash."""
    k = n_cells(n)
    start = vectors.orderBy(F.xxhash64("node"), "node").limit(k).select("v").toPandas()["v"]
    centroids = _units(start)
    for _ in range(ROUNDS if k > 1 else 0):
        def sums(batches: Iterator[pd.DataFrame], centroids=centroids) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(centroids), size))
            for batch in _chunks(batches, len(centroids)):
                x = _units(batch["v"])
                np.add.at(total, (x @ centroids.T).argmax(1), x)
            full = total.any(axis=1)
            yield pd.DataFrame({"cell": np.flatnonzero(full), "total": list(total[full])})

        parts = vectors.select("v").mapInPandas(sums, "cell int, total array<double>")
        sums_by_place = parts.select("cell", F.posexplode("total")).groupBy("cell", "pos").agg(F.sum("col").alias("x"))
        means = sums_by_place.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("x")).toPandas()
        moved = np.zeros_like(centroids)
        moved[means["cell"]] = np.stack(means["x"])
        norms = np.linalg.norm(moved, axis=1)[:, None]
        centroids = np.where(norms > 1e-9, moved / np.maximum(norms, 1e-9), centroids)
    return centroids


def _visits(centroids: np.ndarray, threshold: float):
    """Rows of ``cell`` and ``home`` for each vector: its own cell and those it visits."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches, len(centroids)):
            near = _units(batch["v"]) @ centroids.T
            home, at = np.unique(near.argmax(1), return_inverse=True)
            apart = np.sqrt(np.maximum(2 - 2 * centroids[home] @ centroids.T, 0))  # of unit vectors
            reach = np.sqrt(2 - 2 * threshold) * apart + 1e-7
            row, cell = np.nonzero(near.max(1)[:, None] - near <= reach[at])
            yield batch.iloc[row].assign(cell=cell, home=cell == home[at[row]])

    return of


def spanning(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links that join the nodes of each group linked by pairs ``a``, ``b`` to its smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = np.split(at, 2)
    label, before = np.arange(len(nodes)), None
    while before is None or (before != label).any():
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
    moved = label != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[moved], "links": 0, "other": nodes[label[moved]]})


def _compare(threshold: float):
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        own, all_ = rows[rows["own"]], rows[~rows["own"]]
        if own.empty or all_.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []})
        x, y = np.stack(own["v"]).astype(float), np.stack(all_["v"]).astype(float)
        cosine = x @ y.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
        hit = (cosine >= threshold) & (own["node"].to_numpy()[:, None] != all_["node"].to_numpy())
        links = hit @ all_["n"].to_numpy()
        i, j = np.nonzero(hit)
        counted = pd.DataFrame({"node": own["node"], "links": links, "other": -1})[links > 0]
        joined = spanning(own["node"].to_numpy()[i], all_["node"].to_numpy()[j])
        return pd.concat([counted.assign(other=counted["node"]), joined])

    return of


def link_vectors(embeddings: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``embeddings`` (``vec_id``, ``embedding``, ``label``)."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("v", fine) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = checkpoint(embeddings.select("vec_id", "label", F.col("embedding").alias("v")).withColumn("usable", usable))
    distinct = checkpoint(rows.where("usable").groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n")))
    found = None
    for size, n in distinct.groupBy(F.size("v")).count().collect():  # vectors of other lengths can't be compared
        vectors = distinct.where(F.size("v") == size)
        visits = checkpoint(vectors.mapInPandas(_visits(fit_cells(vectors, n, size), threshold), vectors.schema.simpleString()[7:-1].replace(":", " ") + ", cell int, home boolean"))
        key = ["label", "cell"]
        blocks = visits.groupBy(*key).agg(F.ceil(F.count_if("home") / BLOCK[0]).cast("int").alias("own_blocks"), F.ceil(F.count("*") / BLOCK[1]).cast("int").alias("all_blocks")).where("own_blocks > 0")
        placed = visits.join(blocks, key)
        block = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
        each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        own = placed.where("home").select(*key, "node", "n", "v", F.lit(True).alias("own"), block("own_blocks").alias("i"), each("all_blocks").alias("j"))
        others = placed.select(*key, "node", "n", "v", F.lit(False).alias("own"), each("own_blocks").alias("i"), block("all_blocks").alias("j"))
        part = own.unionByName(others).groupBy(*key, "i", "j").applyInPandas(_compare(threshold), "node long, links long, other long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = checkpoint(found)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    merged = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    joined = rows.where("usable").join(merged, ["label", "v"]).select("vec_id", "n_links", "component_id")
    return joined.unionByName(rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of links and group of every vector; the one with the group's smallest id is kept."""
    linked = link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
