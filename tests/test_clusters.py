"""Buyer clusters are as tight as the best of many direct searches, and few different buyers keep clusters of their own."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ordermill.operators import clusters


def profile(spark, rows):
    return spark.createDataFrame(rows, "user_id long, recency_days int, n_orders long, revenue double")


def cost(x: np.ndarray, label: np.ndarray) -> float:
    return sum(((x[label == i] - x[label == i].mean(0)) ** 2).sum() for i in set(label))


def test_clusters_are_nearly_the_tightest(spark):
    pick = np.random.default_rng(6)
    rows = [(i, int(pick.choice([10, 90, 300]) + pick.integers(0, 40)), int(1 + pick.poisson(pick.choice([0, 3]))), float(np.exp(pick.normal(8, 1)))) for i in range(600)]
    rows += [(1000 + i, *r[1:]) for i, r in enumerate(rows[:50])]
    members, means = clusters.buyer_clusters(profile(spark, rows))
    found = {r.user_id: r.cluster for r in members.collect()}
    assert all(found[i] == found[1000 + i] for i in range(50))
    x = np.array([[r[1], np.log(r[2]), np.log(r[3])] for r in rows])
    x, best = (x - x.mean(0)) / x.std(0), np.inf
    for _ in range(40):
        centres = x[pick.choice(len(x), 5, replace=False)]
        for _ in range(50):
            label = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[label == i].mean(0) if (label == i).any() else c for i, c in enumerate(centres)])
        best = min(best, cost(x, label))
    assert cost(x, np.array([found[r[0]] for r in rows])) <= 1.05 * best
    table = means.orderBy("cluster").collect()
    assert [r.cluster for r in table] == [1, 2, 3, 4, 5] and sum(r.n_buyers for r in table) == len(rows)
    assert [r.mean_revenue for r in table] == sorted((r.mean_revenue for r in table), reverse=True)


def test_few_different_buyers_and_none(spark):
    rows = profile(spark, [(1, 5, 1, 100.0), (2, 5, 1, 100.0), (3, 5, 2, 900.0)])
    assert {r.user_id: r.cluster for r in clusters.buyer_clusters(rows)[0].collect()} == {1: 2, 2: 2, 3: 1}
    assert clusters.buyer_clusters(rows.where(F.lit(False)))[0].count() == 0
