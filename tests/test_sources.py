"""The shop's CSV export and the versioned table store."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from ordermill.operators import cleaning
from ordermill.plans import order_loads
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_order_csv


def test_csv_export_round_trip(spark, scratch):
    # Made-up rows in the export's format: ';' separator, quoted decimal-comma prices, CRLF line ends.
    text = (
        'id_o;user_id;price;o_date\r\n'
        '1;10;"1234,567";05.03.2016\r\n'
        '2;10;"0,5";06.03.2016\r\n'
        '3;11;200;\r\n'
        '4;12;0;00.00.0000\r\n'
        '6;14;"1 234,50";8.3.2016\r\n'
    )
    path = os.path.join(scratch, "orders.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    raw = read_order_csv(spark, path)
    assert raw.count() == 5
    typed = {r.id_o: (r.price, r.o_date) for r in cleaning.parse_orders(raw).collect()}
    assert typed[1] == (Decimal("1234.57"), dt.date(2016, 3, 5))
    assert typed[6] == (None, dt.date(2016, 3, 8))
    kept = sorted(r.id_o for r in cleaning.drop_invalid_orders(raw).collect())
    assert kept == ["1", "6"]


def test_load_from_csv_files(spark, scratch):
    # Made-up files: a header each, a quoted line break and separator, lines with a wrong id or too few fields.
    head = "id_o;user_id;price;o_date\r\n"
    files = ['1;10;"120,5";05.03.2016\r\n2;10;300;06.03.2016\r\n', '3;11;"1;\r\n2";07.03.2016\r\nx9;11;200;07.03.2016\r\n4;12\r\n5;12;999;08.03.2016\r\n']
    for i, body in enumerate(files):
        with open(os.path.join(scratch, f"{i}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(head + body)
    assert sorted(r.id_o for r in order_loads.load_order_csv(spark, scratch).collect()) == [1, 2]  # the dearest order goes
    store = TableStore(spark)
    assert store.read("order_csv_unreadable").count() == 2
    assert {r.id_o: r.reject_rule for r in store.read("order_dump_quarantine").collect()} == {3: "bad_price", 5: "dearest_order"}


def test_publish_switches_pointer_and_reuses_versions(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    store.publish(a, "t", "v1")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.publish(b, "t", "v2")
    assert [r.x for r in store.read("t").collect()] == [3]
    # A committed version is not written again.
    store.publish(b, "t", "v1")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    assert store.versions("t") == ["v1", "v2"]
    assert not glob.glob(os.path.join(scratch, "t", "*.tmp"))


def test_report_export_has_one_file_with_header(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(2016, 1, 5), (2016, 2, 7)], "year int, month int, n int").repartition(3)
    target = store.export_csv(df.orderBy("month"), "r")
    files = glob.glob(os.path.join(target, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines == ["year,month,n", "2016,1,5", "2016,2,7"]


def test_recorded_schema_matches_what_spark_infers(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame(
        [(1, "a", Decimal("1.50"), dt.date(2016, 1, 31)), (2, None, None, dt.date(2016, 2, 29))],
        "id bigint, name string, price decimal(18,2), as_of date",
    )
    flat = store.publish(df, "flat", "v1")
    parted = store.publish(df, "parted", "v1", partition_by=["as_of"])
    for target in (flat, parted):
        assert os.path.exists(os.path.join(target, "_schema.json"))
        recorded, inferred = store.read_path(target), spark.read.parquet(target)
        assert [(f.name, f.dataType) for f in recorded.schema] == [(f.name, f.dataType) for f in inferred.schema]
        assert sorted(recorded.collect()) == sorted(inferred.collect())
    # A version written before schemas were recorded is still readable.
    os.remove(os.path.join(flat, "_schema.json"))
    assert store.read_path(flat).count() == 2


def test_two_writers_of_one_version_leave_one_whole_table(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    rows = spark.range(100)
    committed, first = store.committed, []

    def late(path):
        """Says that nothing is there the first time, as for a writer that started before the other had finished."""
        first.append(path)
        return len(first) > 1 and committed(path)

    store.publish(rows, "t", "v1")
    monkeypatch.setattr(store, "committed", late)
    store.publish(rows, "t", "v1")
    assert store.read("t").count() == 100 and store.versions("t") == ["v1"]
    assert not [f for f in os.listdir(f"{scratch}/t") if f.startswith("_writing")]
