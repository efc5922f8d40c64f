"""Card summaries and limit use on made-up holders, one per boundary."""

from __future__ import annotations

import datetime as dt

from ordermill.operators import transactions as tx


def frames(spark):
    # 1 spends exactly 70 %, 2 a little more, 3 is refunded, 4 has no payments, 5 has no limit
    holders = spark.createDataFrame([(1, 1000), (2, 1000), (3, 300), (4, 50), (5, None)], "id_client long, limit_sum long")
    payments = [(1, 1, 20180301, 5, 300), (2, 1, 20180228, 2359, 400), (3, 2, 20180105, 0, 706), (4, 3, 20180601, 900, 400), (5, 3, 20180602, 900, -250), (6, 5, 20180701, 1300, 10)]
    return holders, spark.createDataFrame(payments, "id_transaction long, id_client long, transaction_date long, transaction_time long, transaction_sum long")


def test_summary_per_holder(spark):
    holders, payments = frames(spark)
    out = {r.id_client: r for r in tx.client_transaction_summary(holders, tx.accepted_payments(payments, holders)).collect()}
    assert (out[1].n_tx, out[1].total_sum, out[1].mean_sum, out[1].first_at) == (2, 700, 350, dt.datetime(2018, 2, 28, 23, 59))
    assert (out[3].n_tx, out[3].total_sum, out[3].mean_sum) == (2, 150, 75)
    assert (out[4].n_tx, out[4].total_sum, out[4].first_at) == (0, None, None)


def test_only_use_above_the_threshold_is_listed(spark):
    holders, payments = frames(spark)
    out = tx.limit_utilisation(holders, tx.accepted_payments(payments, holders), 70).collect()
    assert {r.id_client: r.used_pct for r in out} == {2: 71}


def test_rejects_undecodable_and_orphans(spark):
    holders, payments = frames(spark)
    extra = spark.createDataFrame(
        [(100, 1, 20171301, 1000, 5), (101, 1, 20171010, 2460, 5), (102, 99, 20171010, 1000, 5), (103, 1, None, 1000, 5), (104, 1, 20171010, 5, None)],
        payments.schema,
    )
    rules = {r.id_transaction: r.reject_rule for r in tx.classify_payments(payments.unionByName(extra), holders).collect()}
    assert rules[100] == "bad_date_or_time" and rules[101] == "bad_date_or_time" and rules[102] == "unknown_client"
    assert rules[103] == "null_date_or_time" and rules[104] is None
    decoded = {r.id_transaction: (r.paid_at, r.time_text) for r in tx.decode_payment_times(extra).collect()}
    assert decoded[104] == (dt.datetime(2017, 10, 10, 0, 5), "0005") and decoded[101] == (None, None)


def test_refunds_by_month(spark):
    rows = [(1, dt.datetime(2018, 3, 1), 300), (1, dt.datetime(2018, 3, 31, 23, 59), -75), (1, dt.datetime(2018, 4, 1), -20), (2, dt.datetime(2018, 4, 2), None)]
    found = tx.monthly_refunds(spark.createDataFrame(rows, "id_client long, paid_at timestamp_ntz, transaction_sum long")).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in found) == [(1, 0, 20, -20, None), (1, 300, 75, 225, 0.25), (2, 0, 0, 0, None)]


def test_client_ids_change_at_once_unless_taken(spark):
    holders = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40), (5, 50)], "id_client long, limit_sum long")
    payments = spark.createDataFrame([(1, 1), (2, 2), (3, 77), (4, 3)], "id_transaction long, id_client long")
    # 1 -> 2 is taken by a holder, 2 -> 77 by a payment, 4 and 5 want the same id, 3 -> 30 is free
    changes = spark.createDataFrame([(1, 2), (2, 77), (3, 30), (4, 90), (5, 90)], "id_client long, new_id long")
    outcomes = tx.key_change_outcomes(holders, payments, changes)
    assert {r.id_client for r in outcomes.collect() if r.blocked} == {1, 2, 4, 5}
    assert sorted(r.id_client for r in tx.change_client_ids(holders, outcomes).collect()) == [1, 2, 4, 5, 30]
    after = {r.id_transaction: (r.id_client, r.old_id_client) for r in tx.change_client_ids(payments, outcomes).collect()}
    assert after == {1: (1, 1), 2: (2, 2), 3: (77, 77), 4: (30, 3)}
