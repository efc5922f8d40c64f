"""Basket weights from a text-valued catalog, on a few made-up orders."""

from __future__ import annotations

import pytest

from ordermill.operators import baskets


def frames(spark):
    attributes = spark.createDataFrame([(7, "weight"), (8, "colour")], "id_prop int, name string")
    catalog = [(1, 11, 7, "2.5"), (2, 12, 7, "0.25"), (3, 13, 7, "40"), (4, 11, 8, "teal"), (5, 13, 8, "9")]
    values = spark.createDataFrame(catalog, "id_pv long, id_prod long, id_prop int, value string")
    lines = [(1, 501, 11, 4, 1.0), (2, 501, 12, 2, 1.0), (1, 502, 13, 1, 1.0), (1, 503, 12, 8, 1.0), (1, 504, 11, 16, 1.0)]
    orders = spark.createDataFrame([(501, 71), (502, 72), (503, 71), (504, 72)], "id_o long, user_id long")
    return attributes, values, spark.createDataFrame(lines, "id_b int, id_o long, id_prod long, q int, price_for_one double"), orders


def test_order_weights(spark):
    attributes, values, lines, _ = frames(spark)
    got = {r.id_o: float(r.weight) for r in baskets.order_weights(lines, values, attributes).collect()}
    assert got == pytest.approx({501: 10.5, 502: 40, 503: 2, 504: 40})


def test_weights_of_any_length_count(spark):
    attributes, values, lines, _ = frames(spark)
    extra = spark.createDataFrame([(6, 12, 7, "0.0000004"), (7, 13, 7, "3" + "0" * 24), (8, 11, 7, "1" * 30 + "x")], values.schema)
    got = {r.id_o: r.weight for r in baskets.order_weights(lines, values.unionByName(extra), attributes).collect()}
    assert got == pytest.approx({501: 10.5000008, 502: 3e24, 503: 2.0000032, 504: 40}, rel=1e-12)


def test_an_order_at_the_threshold_is_heavy(spark):
    attributes, values, lines, orders = frames(spark)
    weights = baskets.order_weights(lines, values, attributes)
    assert {r.user_id: r.n_heavy_orders for r in baskets.heavy_order_users(weights, orders, 40).collect()} == {72: 2}


def test_how_weights_are_written(spark):
    attributes, values, _, _ = frames(spark)
    extra = spark.createDataFrame([(6, 14, 7, "2,5"), (7, 15, 7, "2.5 kg"), (8, 16, 7, " ")], values.schema)
    kinds = {r.kind: r.n_rows for r in baskets.weight_value_profile(values.unionByName(extra), attributes).collect()}
    assert kinds == {"number": 3, "comma": 1, "unit": 1, "blank": 1}
