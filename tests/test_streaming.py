"""Streaming jobs: results must not depend on how input is split into files, on
arrival order, or on a restart, and must equal the batch computation."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from ordermill.operators.cleaning import classify_archive_rows, classify_dump_rows
from ordermill.operators.transactions import accepted_payments
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_table
from ordermill.streaming.card_alerts import first_limit_crossing, run_card_alerts, stream_card_limit_alerts
from ordermill.streaming.common import stream_source
from ordermill.streaming.daily_orders import run_daily_orders, stream_daily_orders
from ordermill.streaming.new_buyers import GROUPS, run_new_buyers, stream_new_buyers


def split_into_files(spark, df, folder, table, parts):
    """Write ``df`` as ``parts`` files, later files holding later (and some late) rows."""
    path = os.path.join(folder, f"{table}.parquet")
    n = df.count()
    numbered = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = numbered.orderBy("_i").collect()
    cols = df.columns
    for p in range(parts):
        chunk = ordered[p * n // parts:(p + 1) * n // parts]
        # Every part repeats a few rows of the first part, as re-sent rows would.
        chunk = chunk + ordered[:3]
        spark.createDataFrame([tuple(r[c] for c in cols) for r in chunk], df.schema).coalesce(1) \
            .write.mode("append").parquet(path)
    return folder


def test_daily_orders_stream_equals_batch(spark, sf001, scratch):
    raw = read_table(spark, sf001, "order_archive")
    src_dir = split_into_files(spark, raw.orderBy(F.desc("id_o")), os.path.join(scratch, "src"), "order_archive", 4)
    store = TableStore(spark, os.path.join(scratch, "out"))
    stream = stream_source(spark, src_dir, "order_archive", max_files_per_trigger=1)
    got = run_daily_orders(spark, stream, store, "k")
    valid = classify_archive_rows(raw).where("reject_rule IS NULL").dropDuplicates(["id_o", "user_id", "raw_price", "raw_o_date"])
    expected = valid.groupBy("o_date").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("r"))
    assert_same_rows(rows_of(got.collect(), got.columns), rows_of(expected.collect(), expected.columns), "daily")
    assert len(store.versions("k/daily_orders")) == 4
    # A restart with no new files changes nothing.
    again = run_daily_orders(spark, stream_source(spark, src_dir, "order_archive", 1), store, "k")
    assert_same_rows(rows_of(again.collect(), again.columns), rows_of(got.collect(), got.columns), "restart")


def test_new_buyers_stream_moves_users_on_late_orders(spark, sf001, scratch):
    raw = read_table(spark, sf001, "order_dump")
    # Newest rows first, so many users' earliest orders arrive late.
    src_dir = split_into_files(spark, raw.orderBy(F.desc("o_date")), os.path.join(scratch, "src"), "order_dump", 3)
    store = TableStore(spark, os.path.join(scratch, "out"))
    got = run_new_buyers(spark, stream_source(spark, src_dir, "order_dump", 1), store, "k")
    valid = classify_dump_rows(raw).where("reject_rule IS NULL")
    firsts = valid.groupBy("user_id").agg(F.trunc(F.min("o_date"), "month").alias("month"))
    expected = firsts.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(rows_of(got.collect(), got.columns), rows_of(expected.collect(), expected.columns), "new buyers")


def test_new_buyers_share_rows_of_state(spark, scratch):
    """Many buyers are updated by one call of the state function, which takes long to call."""
    orders = spark.range(3 * GROUPS).select("id", F.col("id").alias("user_id"), F.lit("100").alias("price"), F.lit("05.03.2017").alias("o_date"))
    orders.withColumnRenamed("id", "id_o").write.parquet(os.path.join(scratch, "order_dump.parquet"))
    store = TableStore(spark, os.path.join(scratch, "out"))
    got = run_new_buyers(spark, stream_source(spark, scratch, "order_dump"), store, "k")
    assert [r.new_users for r in got.collect()] == [3 * GROUPS]
    assert 0 < spark.read.format("statestore").load(store.path("k", "_checkpoint")).count() <= GROUPS


def test_card_alerts_stream_equals_batch(spark, sf001, scratch):
    pays = read_table(spark, sf001, "card_payments")
    holders = read_table(spark, sf001, "card_holders")
    src_dir = split_into_files(spark, pays.orderBy(F.desc("id_transaction")), os.path.join(scratch, "src"),
                               "card_payments", 3)
    store = TableStore(spark, os.path.join(scratch, "out"))
    got = run_card_alerts(spark, stream_source(spark, src_dir, "card_payments", 1), holders, store, "k")
    expected = first_limit_crossing(accepted_payments(pays, holders), holders, 70)
    assert_same_rows(rows_of(got.collect(), got.columns), rows_of(expected.collect(), expected.columns), "alerts")


def test_first_crossing_brute_force(spark, sf001):
    pays = read_table(spark, sf001, "card_payments")
    holders = read_table(spark, sf001, "card_holders")
    acc = accepted_payments(pays, holders).toPandas()
    limits = {r.id_client: r.limit_sum for r in holders.collect()}
    expected = []
    for client, g in acc.sort_values(["paid_at", "id_transaction"]).groupby("id_client"):
        limit = limits.get(client)
        if not limit or limit <= 0:
            continue
        total = 0
        for row in g.itertuples():
            total += 0 if row.transaction_sum != row.transaction_sum or row.transaction_sum is None else int(row.transaction_sum)
            pct = total * 100 / limit
            rounded = int(pct + 0.5) if pct >= 0 else -int(-pct + 0.5)
            if rounded > 70:
                expected.append((client, limit, row.id_transaction, total))
                break
    got = first_limit_crossing(accepted_payments(pays, holders), holders, 70)
    assert sorted((r.id_client, r.limit_sum, r.id_transaction, r.running_sum) for r in got.collect()) == sorted(expected)


@pytest.mark.parametrize("job,table,total", [
    (stream_daily_orders, "order_archive", lambda rows: sum(r.n_orders for r in rows)),
    (stream_new_buyers, "order_dump", lambda rows: sum(r.new_users for r in rows)),
    (stream_card_limit_alerts, "card_payments", len),
], ids=["daily orders", "new buyers", "card alerts"])
def test_a_replaced_file_starts_afresh_and_an_added_one_goes_on(spark, sf001, sf0001, tmp_path, job, table, total):
    base, folder = str(tmp_path), tmp_path / f"{table}.parquet"
    folder.mkdir()
    shutil.copyfile(os.path.join(sf001, "card_holders.parquet"), tmp_path / "card_holders.parquet")
    whole = total(job(spark, sf001).collect())
    shutil.copyfile(os.path.join(sf0001, f"{table}.parquet"), folder / "a.parquet")
    small = total(job(spark, base).collect())
    shutil.copyfile(os.path.join(sf001, f"{table}.parquet"), folder / "b.parquet")
    assert total(job(spark, base).collect()) >= whole > small  # both files
    assert total(job(spark, base).collect()) >= whole
    (folder / "b.parquet").unlink()
    shutil.copyfile(os.path.join(sf001, f"{table}.parquet"), folder / "a.parquet")
    assert total(job(spark, base).collect()) == whole
