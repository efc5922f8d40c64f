"""Distributed running sums against a brute-force cumulative sum, with one very hot key."""

from __future__ import annotations

import random

from ordermill.operators.sequences import running_sum


def test_running_sum_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 7 if i % 3 == 0 else rnd.randint(1, 50)
        value = None if i % 97 == 0 else rnd.randint(-50, 500)
        rows.append((key, rnd.randint(0, 400), i, value))
    df = spark.createDataFrame(rows, "k long, t long, id long, v long")
    got = {r.id: r.running for r in running_sum(df, "k", ["t", "id"], "v", "running", partitions=6).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        total = 0
        for k, t, i, v in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            total += v or 0
            expected[i] = total
    assert got == expected
