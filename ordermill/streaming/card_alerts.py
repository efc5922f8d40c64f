"""Alerts when a card holder's cumulative spending first passes a share of the limit.

Payments are read as a stream and checked as in the payment load (decodable
date and time, known holder). For each holder with a positive limit,
payments are ordered by ``(paid_at, id_transaction)`` and summed; the alert
is the first payment whose running sum makes ``round(sum / limit * 100)``
exceed the threshold.

Every micro-batch appends its accepted payments to the holder history (the
per-holder state, kept as a table partitioned by holder bucket) and then recomputes the alert only for
holders whose alert can change: holders without an alert yet, and holders
that received a payment dated before their current alert. Payments after an
existing alert cannot move it, so a busy card that crossed long ago costs
nothing per batch. The recomputation uses a range-partitioned running sum, so
even a holder with a large share of all payments is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import ratio
from ordermill.operators.sequences import running_sum
from ordermill.operators.transactions import classify_payments
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_table, table_path
from ordermill.streaming.common import (
    batch_version,
    current_stream,
    previous_version,
    run_until_caught_up,
    stream_key,
    stream_source,
)

OUTPUT = "card_alerts"
ALERT_SCHEMA = "id_client bigint, limit_sum bigint, id_transaction bigint, crossed_at timestamp_ntz, running_sum bigint"


def first_limit_crossing(payments: DataFrame, holders: DataFrame, pct: float = 70) -> DataFrame:
    """Per holder (limit > 0), the first payment whose running sum passes ``pct`` percent of the limit."""
    limits = holders.where(F.col("limit_sum") > 0).select("id_client", "limit_sum")
    p = payments.select("id_client", "id_transaction", "paid_at", "transaction_sum").join(limits, "id_client", "left_semi")
    summed = running_sum(p, "id_client", ["paid_at", "id_transaction"], "transaction_sum", "running_sum")
    with_limit = summed.join(limits, "id_client")
    crossed = with_limit.where(F.round(ratio(F.col("running_sum") * 100, "limit_sum"), 0) > pct)
    first = crossed.groupBy("id_client", "limit_sum").agg(
        F.min(F.struct("paid_at", "id_transaction", "running_sum")).alias("f")
    )
    return first.select(
        F.col("id_client").cast("bigint"), F.col("limit_sum").cast("bigint"),
        F.col("f.id_transaction").cast("bigint").alias("id_transaction"),
        F.col("f.paid_at").alias("crossed_at"),
        F.col("f.running_sum").cast("bigint").alias("running_sum"),
    )


HISTORY_BUCKETS = 64


def merge_alerts(store: TableStore, name: str, history: str, holders: DataFrame, pct: float):
    """``foreachBatch`` sink: extend the history and refresh the alerts that can change.

    The history is partitioned by a hash bucket of the holder and by batch.
    A replayed batch overwrites only its own partitions (dynamic partition
    overwrite), and a refresh reads only the buckets of the holders it
    recomputes, so the cost of a batch follows the holders it touches, not
    the length of the history.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = batch.where(F.col("reject_rule").isNull()).select(
            "id_transaction", "id_client", "paid_at", "transaction_sum"
        )
        bucket = F.pmod(F.xxhash64("id_client"), F.lit(HISTORY_BUCKETS))
        logged = accepted.withColumn("bucket", bucket).withColumn("batch", F.lit(batch_id))
        logged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(history)
        prev = previous_version(store, name, batch_id)
        alerts = store.read_path(store.path(name, prev)) if prev else spark.createDataFrame([], ALERT_SCHEMA)
        written = spark.read.schema(logged.schema).parquet(history).where(F.col("batch") == batch_id)
        touched = written.groupBy("id_client").agg(F.min(F.struct("paid_at", "id_transaction")).alias("earliest"))
        stale = touched.join(alerts.select("id_client", "crossed_at", F.col("id_transaction").alias("a_tx")),
                             "id_client", "left").where(
            F.col("crossed_at").isNull()
            | (F.col("earliest") < F.struct(F.col("crossed_at"), F.col("a_tx")))
        ).select("id_client", bucket.alias("bucket"))
        # At most HISTORY_BUCKETS values: the partitions this batch must read.
        buckets = [r.bucket for r in stale.select("bucket").distinct().collect()]
        kept = alerts.join(stale.select("id_client"), "id_client", "left_anti")
        if buckets:
            history_rows = (
                spark.read.schema(logged.schema).parquet(history)
                .where(F.col("bucket").isin(*buckets) & (F.col("batch") <= batch_id))
                .drop("bucket", "batch")
            )
            redo = first_limit_crossing(history_rows.join(stale.select("id_client"), "id_client", "left_semi"),
                                        holders, pct)
            kept = kept.unionByName(redo)
        store.publish(kept, name, batch_version(batch_id))
    return merge


def run_card_alerts(spark: SparkSession, raw_stream: DataFrame, holders: DataFrame, store: TableStore, key: str,
                    pct: float = 70) -> DataFrame:
    name = f"{key}/{OUTPUT}"
    classified = classify_payments(raw_stream, holders)
    writer = classified.writeStream.outputMode("append").foreachBatch(
        merge_alerts(store, name, store.path(key, "history"), holders, pct)
    )
    run_until_caught_up(writer, store.path(key, "_checkpoint"))
    if store.current_version(name) is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return store.read(name)


def stream_card_limit_alerts(spark: SparkSession, base_dir: str, pct: float = 70,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Limit alerts of the payment stream under ``base_dir`` against its card holders."""
    store = TableStore(spark, TableStore(spark).path("streams"))
    key = stream_key("stream_card_limit_alerts", table_path(base_dir, "card_payments"),
                     table_path(base_dir, "card_holders"), str(pct))
    key = current_stream(store, key, [table_path(base_dir, "card_payments"), table_path(base_dir, "card_holders")])
    raw = stream_source(spark, base_dir, "card_payments", max_files_per_trigger)
    holders = read_table(spark, base_dir, "card_holders")
    return run_card_alerts(spark, raw, holders, store, key, pct)
