"""Cleaning steps and the export load on hand-made raw rows.

The rows are made up for the test; they cover each kind of dirt the loader handles.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.operators import cleaning
from ordermill.plans.order_loads import load_order_dump_job
from ordermill.sources.store import TableStore

RAW_SCHEMA = "id_o long, user_id long, price string, o_date string"
RAW = [
    (1, 10, "1234,567", "05.03.2016"),
    (2, 10, "0,5", "06.03.2016"),
    (3, 11, "200", ""),
    (4, 12, "0", "00.00.0000"),
    (5, 13, "-300", "07.03.2016"),
    (6, 14, "100", "08.03.2016"),
    (6, 14, "100", "08.03.2016"),
    (7, 14, "150000,01", "09.03.2016"),
    (8, 15, "500", "22.08.2019"),
    (1, 16, "700", "10.03.2016"),
    (9, None, "300", "11.03.2016"),
    (10, 17, "1 234,50", "12.03.2016"),
    (11, 18, "49,99", "13.03.2016"),
    (12, 18, " 2500,5 ", "1.4.2016"),
    (13, 19, "800", "31.02.2017"),
]


def raw_df(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


def test_drop_invalid_keeps_raw_rows(spark):
    out = cleaning.drop_invalid_orders(raw_df(spark)).collect()
    ids = sorted(r.id_o for r in out)
    assert ids == [1, 1, 5, 6, 6, 7, 8, 10, 11, 12, 13]
    assert out[0].asDict().keys() == {"id_o", "user_id", "price", "o_date"}


def test_parse_keeps_every_row(spark):
    out = cleaning.parse_orders(raw_df(spark))
    assert out.count() == len(RAW)
    by_id = {(r.id_o, r.user_id): r for r in out.collect()}
    assert by_id[(1, 10)].price == Decimal("1234.57") and by_id[(1, 10)].o_date == dt.date(2016, 3, 5)
    assert by_id[(10, 17)].price is None
    assert by_id[(12, 18)].price == Decimal("2500.50") and by_id[(12, 18)].o_date == dt.date(2016, 4, 1)
    assert by_id[(13, 19)].o_date is None


def test_price_band_keeps_unknown_prices(spark):
    typed = cleaning.parse_orders(raw_df(spark))
    out = cleaning.filter_price_band(typed, 100, 150000)
    kept = sorted((r.id_o, r.user_id) for r in out.collect())
    assert (6, 14) in kept and (10, 17) in kept and (7, 14) not in kept and (5, 13) not in kept


def test_drop_top_removes_one_copy(spark):
    rows = [(1, 1, Decimal("10.00"), dt.date(2016, 1, 1)), (2, 1, Decimal("99.00"), dt.date(2016, 1, 1)),
            (2, 1, Decimal("99.00"), dt.date(2016, 1, 1)), (3, 2, Decimal("99.00"), dt.date(2016, 1, 2))]
    df = spark.createDataFrame(rows, "id_o long, user_id long, price decimal(18,2), o_date date")
    out = sorted(r.id_o for r in cleaning.drop_top_orders(df, 1).collect())
    assert out == [1, 2, 3]
    out2 = sorted(r.id_o for r in cleaning.drop_top_orders(df, 2).collect())
    assert out2 == [1, 3]


def test_drop_heavy_users(spark):
    rows = [(i, 1 if i < 5 else 2, Decimal("100.00"), dt.date(2016, 1, 1)) for i in range(7)]
    df = spark.createDataFrame(rows, "id_o long, user_id long, price decimal(18,2), o_date date")
    out = cleaning.drop_heavy_users(df, 4)
    assert sorted(r.id_o for r in out.collect()) == [5, 6]
    assert out.columns == df.columns


def test_resolve_repeats_flags_conflicts(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (2, 1, "a"), (2, 2, "a"), (3, None, "b"), (3, None, "b")]
    df = spark.createDataFrame(rows, "id_o long, user_id long, x string")
    out = {(r.id_o, r.user_id): (r.n_copies, r.conflict)
           for r in cleaning.resolve_repeats(df, "id_o", ["id_o", "user_id", "x"]).collect()}
    assert out == {(1, 1): (2, False), (2, 1): (1, True), (2, 2): (1, True), (3, None): (2, False)}


def test_export_load_end_to_end(spark, scratch):
    store = TableStore(spark, scratch)
    res = load_order_dump_job(spark, raw_df(spark), store, "t1")
    clean = {r.id_o: (r.user_id, r.price, r.o_date) for r in res.clean.collect()}
    assert clean == {
        6: (14, Decimal("100.00"), dt.date(2016, 3, 8)),
        8: (15, Decimal("500.00"), dt.date(2019, 8, 22)),
        12: (18, Decimal("2500.50"), dt.date(2016, 4, 1)),
    }
    rules = {(r.id_o, r.reject_rule) for r in res.quarantine.collect()}
    assert {(1, "conflicting_id"), (2, "sub_unit_price"), (3, "blank_o_date"), (4, "zero_date"),
            (5, "price_below_min"), (7, "dearest_order"), (9, "null_user_id"), (10, "bad_price"),
            (11, "price_below_min"), (13, "bad_o_date")} <= rules
    copies = {r.id_o: r.n_copies for r in res.quarantine.collect()}
    total = sum(r.n_copies for r in res.quarantine.collect()) + len(clean) + 1  # id 6 arrives twice
    assert total == len(RAW)
    counts = {r.step_name: r.rows_after for r in res.step_counts.collect()}
    assert counts["raw_rows"] == len(RAW) and counts["without_dearest"] == 3
    assert copies[1] == 1
    # A second run on the same version reuses the committed tables.
    again = load_order_dump_job(spark, raw_df(spark), store, "t1")
    assert again.clean_path == res.clean_path and again.clean.count() == 3
    assert res.quarantine.where(F.col("reject_rule") == "dearest_order").count() == 1
