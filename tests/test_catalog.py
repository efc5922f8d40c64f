"""Typed product catalog and repeated card charges on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from ordermill.operators import catalog, transactions


def test_values_are_typed_and_conflicts_set_aside(spark):
    attributes = spark.createDataFrame([(1, "weight"), (2, "colour"), (3, "length"), (4, "smell")], "id_prop int, name string")
    rows = [(1, 1, "2.50"), (1, 1, "\t2,5 KG "), (1, 2, "Синий"), (1, 2, " синий"), (2, 1, "3"), (2, 1, "4 kg"), (2, 3, "7 kg"), (2, 2, "N/A"),
            (3, 4, "mint"), (3, 9, "5"), (4, 2, None), (4, 3, "1.2.3"), (5, 2, "red"), (5, 2, "blue"), (5, 3, "12 cm\n")]
    values = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id_pv long, id_prod long, id_prop int, value string")
    typed = catalog.typed_values(values, attributes)
    got = {r.id_prod: (r.weight_kg, r.length_cm, r.colour, r.n_conflicts) for r in catalog.product_catalog(typed, values).collect()}
    assert got == {1: (2.5, None, "синий", 0), 2: (None, None, None, 1), 3: (None, None, None, 0), 4: (None, None, None, 0), 5: (None, 12.0, None, 1)}
    aside = {(r.id_pv, r.reason) for r in catalog.set_aside(typed).collect()}
    assert aside == {(4, "conflict"), (5, "conflict"), (6, "unusable"), (7, "unusable"), (10, "unusable"), (11, "unusable"), (12, "conflict"), (13, "conflict")}


def test_a_chain_of_charges_is_one_group(spark):
    at = lambda minute: dt.datetime(2017, 5, 1, 12, 0) + dt.timedelta(minutes=minute)
    rows = [(i, 7, 100, at(4 * i)) for i in range(5)] + [(10, 7, 100, at(22)), (11, 7, 100, at(22)), (12, 7, 90, at(0)), (13, 8, 100, at(1)), (14, 8, 0, at(1)), (15, 8, 0, at(1)), (16, 8, None, at(1))]
    payments = spark.createDataFrame(rows, "id_transaction long, id_client long, transaction_sum long, paid_at timestamp_ntz")
    charged, surplus = transactions.repeated_charges(payments)
    assert {tuple(r) for r in charged.collect()} == {(0, 7, 100, at(0), at(16), 5, 400), (10, 7, 100, at(22), at(22), 2, 100)}
    assert {(r.id_transaction, r.repeats) for r in surplus.collect()} == {(1, 0), (2, 0), (3, 0), (4, 0), (11, 10)}
