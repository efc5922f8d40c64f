"""Column helpers: price text, day-first dates, packed timestamps, labels, exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.functions import day_first_date, packed_timestamp, parse_decimal_text, ratio, russian_day_label
from ordermill.operators import cleaning, quality


def _one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_text(spark):
    values = ["1234,567", "1234,565", "-300", " 12,5 ", "1 234,50", "", "12.", "abc", None, "0,5", "7.125", "1234"]
    got = _one_col(spark, values, parse_decimal_text)
    assert got == [Decimal("1234.57"), Decimal("1234.57"), Decimal("-300.00"), Decimal("12.50"), None, None, None,
                   None, None, Decimal("0.50"), Decimal("7.13"), Decimal("1234.00")]


def test_day_first_dates(spark):
    values = ["05.03.2016", "5.3.2016", "31.02.2017", "2016-03-05", "00.00.0000", "5.3.16", " 1.12.2017", None]
    got = _one_col(spark, values, day_first_date)
    assert got == [dt.date(2016, 3, 5), dt.date(2016, 3, 5), None, None, None, None, dt.date(2017, 12, 1), None]


def test_packed_timestamps(spark):
    rows = [(20171011, 1222), (20171015, 615), (20170101, 5), (20170132, 100), (20171301, 100),
            (20170101, 2400), (20170101, 1260), (None, 100), (20170101, None), (20160229, 2359), (20170229, 0)]
    df = spark.createDataFrame(rows, "d long, t long")
    got = [r[0] for r in df.select(packed_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2017, 10, 11, 12, 22), dt.datetime(2017, 10, 15, 6, 15), dt.datetime(2017, 1, 1, 0, 5),
                   None, None, None, None, None, None, dt.datetime(2016, 2, 29, 23, 59), None]


def test_russian_label(spark):
    df = spark.createDataFrame([(dt.date(2016, 3, 5),), (dt.date(2017, 12, 31),)], "d date")
    assert [r[0] for r in df.select(russian_day_label("d")).collect()] == ["5, март, 2016 год", "31, декабрь, 2017 год"]


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(8274, 4), (-5, 2), (1, 3), (2, 0), (None, 1)], "n long, d long")
    got = [r[0] for r in df.select(F.round(ratio("n", "d"), 0)).collect()]
    assert got == [Decimal("2069"), Decimal("-3"), Decimal("0"), None, None]


def test_ratio_of_very_large_numbers(spark):
    row = spark.sql("select cast('30000000000000000000000000' as decimal(38,2)) n, cast('20000000000000000000000000' as decimal(38,2)) d")
    assert float(row.select(ratio("n", "d")).first()[0]) == 1.5


def test_white_space_of_any_kind_is_trimmed_from_raw_text(spark):
    raw = spark.createDataFrame([(1, 2, "\t12,50\n", "\u00a05.03.2016\r\n"), (3, 4, "\t", "\n"), (5, 6, "7,5\n8", "5.03.2016")], "id_o long, user_id long, price string, o_date string")
    typed = [(r.price, r.o_date) for r in cleaning.parse_orders(raw).collect()]
    assert typed == [(Decimal("12.50"), dt.date(2016, 3, 5)), (None, None), (None, dt.date(2016, 3, 5))]
    assert [r.id_o for r in cleaning.drop_invalid_orders(raw).collect()] == [1, 5]
    blanks = {(r.table_name, r.column_name): r.n_blank for r in quality.missing_values(raw, raw.withColumn("price", F.lit(1.0))).collect()}
    assert blanks[("order_dump", "price")] == blanks[("order_dump", "o_date")] == 1
