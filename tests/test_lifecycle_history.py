"""A history kept from deliveries equals the one computed from all orders."""

from __future__ import annotations

import uuid
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ordermill.operators.segments import lifecycle_segments
from ordermill.plans.analysis import build_analysis_orders
from ordermill.plans.lifecycle_history import LifecycleHistory
from ordermill.plans.reports import month_ends
from ordermill.sources.store import TableStore

DATES = month_ends("2016-10", "2017-03")


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    return build_analysis_orders(spark, sf0001).where("o_date <= '2017-03-31'").cache()


@pytest.fixture(scope="module")
def expected(orders):
    """Runs of equal categories, from a full computation of every snapshot."""
    runs = set()
    rows = sorted((r.user_id, r.as_of, r.category) for r in lifecycle_segments(orders, DATES).collect())
    for (user, category), run in groupby(rows, key=lambda r: (r[0], r[2])):
        days = [r[1] for r in run]
        runs.add((user, category, days[0], days[-1]))
    return runs


def test_late_repeated_and_interrupted_deliveries(spark, orders, expected, scratch, monkeypatch):
    history = LifecycleHistory(spark, f"h{uuid.uuid4().hex}", DATES, TableStore(spark, scratch))
    late = F.col("id_o") % 5 == 0
    old, new = orders.where((F.col("o_date") <= "2016-12-31") & ~late), orders.where((F.col("o_date") > "2016-12-31") | late)
    history.deliver(old, "2016-12-31")
    publish = history.store.publish

    def stopped(df, name, version):
        if name == history.history:
            raise RuntimeError("stopped after the state was written")
        return publish(df, name, version)

    monkeypatch.setattr(history.store, "publish", stopped)
    with pytest.raises(RuntimeError):
        history.deliver(new, "2017-03-31")
    monkeypatch.setattr(history.store, "publish", publish)
    history.deliver(new, "2017-03-31")
    history.deliver(old, "2017-03-31")
    assert {tuple(r) for r in history.read().collect()} == expected


def test_time_passes_without_orders(spark, orders, expected, scratch):
    history = LifecycleHistory(spark, "h", DATES, TableStore(spark, scratch))
    history.deliver(orders, "2016-11-30")
    assert max(r.last_as_of for r in history.read().collect()).isoformat() == "2016-11-30"
    history.deliver(orders.limit(0), "2017-03-31")
    assert {tuple(r) for r in history.read().collect()} == expected


def test_a_delivery_writes_only_the_history_of_its_buyers(spark, orders, expected, scratch):
    history = LifecycleHistory(spark, f"h{uuid.uuid4().hex}", DATES, TableStore(spark, scratch))
    buyer = orders.agg(F.max("user_id")).first()[0]
    history.deliver(orders.where(F.col("user_id") != buyer), "2017-03-31")
    history.deliver(orders.where(F.col("user_id") == buyer), "2017-03-31")
    assert {r.user_id for r in history.store.read(history.history).collect()} == {buyer}
    assert {tuple(r) for r in history.read().collect()} == expected
