"""Daily order counts and revenue maintained from the archive read as a stream.

Valid rows follow the archive load's first step (real date in the extract's
span, known user and price, not the zero date). Rows identical in all four
raw columns count once, across micro-batches too: the streaming dedupe keeps
every seen row in the state store. A streaming aggregate keeps the per-day
totals, so a late row updates its own day, and the result does not depend on
how the input is split into batches or in which order rows arrive.

At large scale the dedupe state grows with the distinct rows; run it with
the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import SUM_MONEY
from ordermill.operators.cleaning import classify_archive_rows
from ordermill.sources.store import TableStore
from ordermill.sources.tables import table_path
from ordermill.streaming.common import (
    batch_version,
    current_stream,
    previous_version,
    run_until_caught_up,
    stream_key,
    stream_source,
)

OUTPUT = "daily_orders"


def daily_totals_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming plan: valid rows, deduplicated on the raw columns, totalled per day."""
    valid = classify_archive_rows(raw_stream).where(F.col("reject_rule").isNull())
    unique = valid.dropDuplicates(["id_o", "user_id", "raw_price", "raw_o_date"])
    return unique.groupBy("o_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"), F.sum("price").cast(SUM_MONEY).alias("revenue")
    )


def merge_updated_days(store: TableStore, name: str):
    """``foreachBatch`` sink: replace the updated days in the output table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = previous_version(store, name, batch_id)
        updated = batch.select("o_date", "n_orders", "revenue")
        if prev is None:
            store.publish(updated, name, batch_version(batch_id))
            return
        updated.persist()  # used twice below
        try:
            old = store.read_path(store.path(name, prev)).join(updated.select("o_date"), "o_date", "left_anti")
            store.publish(old.unionByName(updated), name, batch_version(batch_id))
        finally:
            updated.unpersist()
    return merge


def run_daily_orders(spark: SparkSession, raw_stream: DataFrame, store: TableStore, key: str) -> DataFrame:
    """Run the stream until it has caught up and return the output table."""
    name = f"{key}/{OUTPUT}"
    writer = daily_totals_stream(raw_stream).writeStream.outputMode("update").foreachBatch(merge_updated_days(store, name))
    run_until_caught_up(writer, store.path(key, "_checkpoint"))
    if store.current_version(name) is None:
        return spark.createDataFrame([], "o_date date, n_orders bigint, revenue decimal(20,2)")
    return store.read(name)


def stream_daily_orders(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily orders and revenue of the archive stream under ``base_dir``."""
    store = TableStore(spark, TableStore(spark).path("streams"))
    key = stream_key("stream_daily_orders", table_path(base_dir, "order_archive"))
    key = current_stream(store, key, [table_path(base_dir, "order_archive")])
    raw = stream_source(spark, base_dir, "order_archive", max_files_per_trigger)
    return run_daily_orders(spark, raw, store, key)
