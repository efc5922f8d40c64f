"""Forecast and segment formulas on small hand-built order sets with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordermill.operators import forecast, segments

ORDER_SCHEMA = "id_o long, user_id long, price decimal(18,2), o_date date"


def orders(spark, rows):
    return spark.createDataFrame(
        [(i + 1, u, Decimal(str(p)), dt.date.fromisoformat(d)) for i, (u, p, d) in enumerate(rows)], ORDER_SCHEMA
    )


def test_impute_period_golden(spark):
    df = orders(spark, [(1, 600, "2015-12-28"), (2, 400, "2015-12-31"), (1, 1450, "2016-12-30"),
                        (3, 1740, "2017-12-29"), (4, 999, "2017-12-27")])
    r = forecast.impute_period(df, "12-28", "12-31", 2018).first()
    assert (r.a, r.b, r.c, r.g1, r.g0, r.estimate) == (Decimal("1740.00"), Decimal("1450.00"), Decimal("1000.00"),
                                                       20, 45, 1935)
    filled = forecast.with_imputed_period(df, forecast.impute_period(df, "12-28", "12-31", 2018),
                                          "2018-12-28", "2018-12-31")
    last = filled.where("o_date = DATE'2018-12-31'").collect()
    assert [(x.id_o, x.user_id, x.price) for x in last] == [(0, 0, Decimal("1935.00"))]


def test_impute_period_null_when_growth_base_is_zero(spark):
    df = orders(spark, [(1, 1000, "2015-12-28"), (1, 1000, "2016-12-28"), (1, 1200, "2017-12-28")])
    assert forecast.impute_period(df, "12-28", "12-31", 2018).first().estimate is None


def test_annual_forecast_goldens(spark):
    rows = []
    for month, (c, b, a) in {1: (1000, 1500, 1800), 2: (1000, 1100, 1320), 3: (1000, 1000, 1200)}.items():
        rows += [(1, c, f"2016-{month:02d}-10"), (2, b, f"2017-{month:02d}-10"), (3, a, f"2018-{month:02d}-10")]
    rows.append((4, 500, "2018-04-02"))
    out = {r.month.month: r for r in forecast.annual_forecast(orders(spark, rows), 2018).collect()}
    assert (out[1].forecast, out[1].pct_vs_base) == (2016, Decimal("12.00"))
    assert (out[2].forecast, out[2].pct_vs_base) == (1056, Decimal("-20.00"))
    assert out[3].forecast is None and out[3].pct_vs_base is None
    assert out[4].a == 500 and out[4].b is None and out[4].forecast is None
    assert len(out) == 12


def test_annual_forecast_keeps_every_rouble(spark):
    a, b, c = 987_654_321, 876_543_219, 812_345_677
    rows = [(1, c, "2016-05-10"), (2, b, "2017-05-10"), (3, a, "2018-05-10")]
    got = {r.month.month: r.forecast for r in forecast.annual_forecast(orders(spark, rows), 2018).collect()}
    half_up = lambda x, places: x.quantize(Decimal(1).scaleb(-places), "ROUND_HALF_UP")
    a, b, c = Decimal(a), Decimal(b), Decimal(c)
    g1, g0 = half_up((a / b - 1) * 100, 2), half_up((b / c - 1) * 100, 2)
    assert got[5] == int(half_up(a - half_up(a / b - 1, 4) * half_up((g1 / g0 - 1) * 100, 2) / 100 * a, 0))


def test_next_month_forecast_by_hand(spark):
    rows = [
        ("A", 1000, "2017-04-10"), ("B", 500, "2017-03-20"), ("B", 700, "2017-04-10"), ("C", 400, "2017-04-20"),
        ("D", 100, "2017-04-01"), ("D", 200, "2017-04-02"), ("D", 300, "2017-04-03"),
        ("E", 300, "2016-04-05"), ("F", 100, "2016-03-01"), ("F", 100, "2016-04-06"),
        ("E", 100, "2016-05-01"), ("G", 100, "2016-05-02"), ("A", 50000, "2017-05-03"),
    ]
    ids = {u: i for i, u in enumerate("ABCDEFG")}
    df = orders(spark, [(ids[u], p, d) for u, p, d in rows])
    r = forecast.next_month_forecast(df, "2017-05").first()
    assert r.light == Decimal("30000.00")
    assert r.frequent == Decimal("600.00")
    assert r.share == Decimal("0.6250")
    assert r.forecast == Decimal("49725.00")
    assert r.actual == Decimal("50000.00")
    assert r.pct == Decimal("99.45")
    light = {x.user_id: (x.n_orders, x.price, x.o_date) for x in forecast.active_light_buyers(df, "2017-05").collect()}
    assert light == {0: (1, Decimal("1000.000"), dt.date(2017, 4, 10)), 1: (2, Decimal("600.000"), dt.date(2017, 4, 10)),
                     2: (1, Decimal("400.000"), dt.date(2017, 4, 20))}


def test_light_buyer_pair_gap_boundary(spark):
    df = orders(spark, [(1, 100, "2017-02-01"), (1, 100, "2017-04-01"), (2, 100, "2017-02-01"), (2, 100, "2017-04-02")])
    got = {r.user_id for r in forecast.active_light_buyers(df, "2017-05").collect()}
    assert got == {1}


@pytest.mark.parametrize("days,n,spend,code,status", [
    (45, 5, "20000.01", "333", "VIP"), (46, 4, "20000", "222", "REGULAR"), (91, 1, "9999.99", "111", "LOST"),
    (-3, 2, "10000", "122", "LOST"), (0, 1, "20001", "313", "REGULAR"),
])
def test_rfm_boundaries(spark, days, n, spend, code, status):
    last = dt.date(2017, 12, 31) - dt.timedelta(days=days)
    each = Decimal(spend) / n
    rows = [(1, each, str(last - dt.timedelta(days=i))) for i in range(n)]
    df = spark.createDataFrame([(i, u, p.quantize(Decimal("0.0001")), dt.date.fromisoformat(d))
                                for i, (u, p, d) in enumerate(rows)], "id_o long, user_id long, price decimal(18,4), o_date date")
    r = segments.rfm_scores(df, "2017-12-31").first()
    assert (r.code, r.status) == (code, status)


def test_lifecycle_boundaries(spark):
    as_of = dt.date(2017, 5, 31)

    def ago(days):
        return str(as_of - dt.timedelta(days=days))

    rows = [
        (1, 100, ago(90)), (2, 100, ago(91)),
        (3, 100, ago(200)), (3, 100, ago(120)), (4, 100, ago(200)), (4, 100, ago(121)),
        (5, 60000, ago(122)), (5, 100, ago(10)), (6, 60000, ago(124)), (6, 100, ago(10)),
        (7, 50000, ago(100)), (7, 100, ago(5)),
        (8, 100, "2017-06-01"),
    ]
    got = {r.user_id: r.category for r in segments.lifecycle_segments(orders(spark, rows), ["2017-05-31"]).collect()}
    assert got == {1: "new", 2: "lost", 3: "regular", 4: "lost", 5: "supervip", 6: "vip", 7: "regular"}
