"""The lifecycle history of every buyer, kept up to date from each delivery of orders alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.lifecycle_months import category_runs, month_facts, summed
from ordermill.sources.store import TableStore


class LifecycleHistory:
    """A stored state, rows per buyer and month with orders, and the history that follows from it.

    A delivery is summed up and added to the state; earlier orders are not read again. Orders count by their date, so
    late ones correct months already written. A part of the state names the delivery it took in, by a digest of its rows:
    one that comes again, or whose job was stopped, is not counted twice.

    Each delivery writes the corrected history of the buyers it has orders of. It reaches to the last snapshot, as if they
    ordered no more, so that the others' history stays right as time passes. Readers see it up to the latest delivery's date.
    """

    def __init__(self, spark: SparkSession, name: str, as_of_dates: list[str], store: TableStore | None = None):
        self.store = store or TableStore(spark)
        self.state, self.history, self.as_of_dates = f"{name}_state", f"{name}_history", sorted(as_of_dates)

    def deliver(self, orders: DataFrame, upto: str) -> None:
        """Take in ``orders`` and write the history that they change, for readers to see at all snapshots up to the date ``upto``."""
        store, rows = self.store, F.xxhash64("id_o", "user_id", "price", "o_date").cast("decimal(38,0)")
        n, total = orders.agg(F.count(F.lit(1)), F.coalesce(F.sum(rows), F.lit(0))).first()
        delivery, parts = f"{n}_{int(total) % (1 << 64):016x}", store.parts(self.state)
        if all(p.split("-")[1] != delivery for p in parts):
            # a delivery is a small part of all orders, so it is dealt over fewer tasks than a whole table
            buckets = -(-int(store.spark.conf.get("spark.sql.shuffle.partitions")) // 4)
            facts = month_facts(orders.repartition(buckets, "user_id"))
            store.add_part(facts, self.state, f"{len(parts):06d}-{delivery}", "user_id", buckets)
            parts = store.parts(self.state)
        written = max((int(v.split("-")[0][1:]) for v in store.versions(self.history)), default=0)
        buyers = store.read_parts(self.state, parts[written:]).select("user_id").distinct().hint("shuffle_hash")
        facts = summed(store.read_parts(self.state).join(buyers, "user_id", "left_semi"))
        shown = [d for d in self.as_of_dates if d <= upto] or self.as_of_dates[:1]
        corrected = category_runs(facts, self.as_of_dates).withColumn("n_parts", F.lit(len(parts)))
        store.publish(corrected, self.history, f"v{len(parts):06d}-{shown[-1]}")

    def read(self) -> DataFrame:
        """Every buyer's latest history, up to the last snapshot of the latest delivery."""
        store, current = self.store, self.store.current_version(self.history)
        n_parts, shown = current[1:].split("-", 1)
        versions = [store.path(self.history, v) for v in store.versions(self.history) if v[1:].split("-")[0] <= n_parts]
        rows = store.spark.read.schema(store.read(self.history).schema).parquet(*versions)
        latest = rows.withColumn("latest", F.max("n_parts").over(Window.partitionBy("user_id"))).where("n_parts = latest")
        last = F.lit(shown).cast("date")
        return latest.where(F.col("first_as_of") <= last).select(
            "user_id", "category", "first_as_of", F.least("last_as_of", last).alias("last_as_of"))
