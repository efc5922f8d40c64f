"""Rows whose grouping columns rarely repeat are dealt by these before they are grouped, so no task holds its whole share of a file."""

from __future__ import annotations

from ordermill.operators import baskets, cleaning, cross_selling, retention

ORDERS = "id_o long, user_id long, price decimal(18,2), o_date date"


def grouped_where_read(df) -> bool:
    """Whether the plan groups rows below its first shuffle, which fills a task's memory with all it reads."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan.rsplit("Exchange", 1)[1]


def test_distinct_orders_and_disputed_ids_are_dealt_first(spark):
    orders = spark.createDataFrame([], ORDERS)
    assert not grouped_where_read(cleaning.distinct_rows(orders, ["id_o"]))
    assert not grouped_where_read(cleaning.disputed_keys(orders))


def test_buyer_months_are_dealt_first(spark):
    assert not grouped_where_read(retention.user_months(spark.createDataFrame([], ORDERS)))


def test_buyer_days_are_dealt_first(spark):
    assert not grouped_where_read(retention.user_days(spark.createDataFrame([], ORDERS)))


def test_order_weights_are_dealt_first(spark):
    lines = spark.createDataFrame([], "id_o long, id_prod long, q int")
    values = spark.createDataFrame([], "id_prod long, id_prop int, value string")
    plan = baskets.order_weights(lines, values, spark.createDataFrame([], "id_prop int, name string"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [id_o" in text


def test_products_of_orders_are_dealt_first(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)], "id_o long, id_prod long")
    pairs = cross_selling.pair_counts(bought)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 3
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, 2), (1, 3, 1), (2, 3, 1)}


def test_recommendations_group_scores_and_purchases_at_once(spark):
    bought = spark.createDataFrame([(7, 1), (7, 2), (8, 4)], "user_id long, id_prod long")
    together = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25), (2, 3, 0.5), (2, 5, 0.75)], "id_prod long, other_id_prod long, share double")
    found = cross_selling.recommendations(bought, together)
    assert {tuple(r) for r in found.collect()} == {(7, 1, 3, 0.75), (7, 2, 5, 0.75)}
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
