"""Products bought together and buyers' propensity to order again."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
import random

from pyspark.sql import functions as F

from ordermill.operators import cross_selling, propensity
from ordermill.plans import analysis


def test_pairs_of_very_large_orders_match_brute_force_and_spread(spark):
    pick = random.Random(2)
    orders = {i: pick.sample(range(60), pick.randint(1, 6)) for i in range(200)} | {900: list(range(60)), 901: list(range(30, 90))}
    lines = spark.createDataFrame([(o, p, q) for o, ps in orders.items() for p in ps for q in (1, 3)] + [(1, 7777, 0), (1, 7778, None)], "id_o long, id_prod long, q int")
    pairs = Counter(pair for ps in orders.values() for pair in combinations(sorted(set(ps)), 2))
    bought = lines.where("q > 0").select("id_o", "id_prod").distinct()
    assert {(r.a, r.b): r.n_orders for r in cross_selling.pair_counts(bought, part=7).collect()} == pairs
    holds = Counter(p for ps in orders.values() for p in ps)
    both = Counter({(a, b): n for (x, y), n in pairs.items() for a, b in ((x, y), (y, x))})
    expected = set()
    for p in holds:
        ranked = sorted(((-n, b) for (a, b), n in both.items() if a == p))[:3]
        expected |= {(p, i, b, -n, round(-n / holds[p], 9), round(-n / holds[p] / (holds[b] / len(orders)), 9)) for i, (n, b) in enumerate(ranked, 1)}
    assert {(*r[:4], round(r[4], 9), round(r[5], 9)) for r in cross_selling.also_bought(lines, top=3, part=7).collect()} == expected


def test_propensity_ranks_buyers_and_beats_the_mean(spark, sf001):
    rows = propensity.purchase_propensity(analysis.build_analysis_orders(spark, sf001), "2017-10-01").collect()
    scores = sorted((r.score, r.bought) for r in rows)
    below, better = 0, 0.0
    for score in sorted({s for s, _ in scores}):
        same = [b for s, b in scores if s == score]
        better += sum(same) * (below + (len(same) - sum(same)) / 2)
        below += len(same) - sum(same)
    bought = sum(b for _, b in scores)
    assert better / (bought * (len(scores) - bought)) >= 0.85
    mean = bought / len(scores)
    assert sum((s - b) ** 2 for s, b in scores) < len(scores) * mean * (1 - mean)


def test_later_orders_do_not_influence_a_score(spark, sf001):
    orders = analysis.build_analysis_orders(spark, sf001)
    score = lambda o: {r.user_id: round(r.score, 9) for r in propensity.purchase_propensity(o, "2017-10-01").collect()}
    assert score(orders) == score(orders.where("o_date < '2017-10-01' or id_o % 3 = 0").withColumn("price", F.when(F.col("o_date") < "2017-10-01", F.col("price")).otherwise(1)))


def test_propensity_without_a_lesson(spark):
    orders = spark.createDataFrame([(1, 5, 10.0, "2017-09-02")], "id_o long, user_id long, price double, o_date string").withColumn("o_date", F.to_date("o_date"))
    assert [tuple(r) for r in propensity.purchase_propensity(orders, "2017-10-01").collect()] == [(5, 0.5, False)]
