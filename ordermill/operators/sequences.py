"""Ordered computations over keys that may be very hot.

A window partitioned by a key sends all of that key's rows to one task. For
running totals per key in time order, rows are instead range-partitioned on
``(key, order columns)``: a hot key spreads over many partitions in order,
each partition computes local running sums, and the totals of earlier
partitions of the same key are added from a small side table. Unless a caller
names their number, partitions follow ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.sources.store import work_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint directory and continue from the written rows.

    Range partitioning samples its bounds each time a plan runs, so two
    branches that both re-derive a range-partitioned frame can disagree on
    which row sits in which partition. Reading both branches from one
    reliable checkpoint makes the partition numbers consistent, and it also
    cuts the lineage a lost executor would otherwise recompute.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` over as many partitions as the session's ``spark.sql.shuffle.partitions``.

    Grouping by columns that rarely repeat fills a task's memory with all its rows. Where rows are dealt by these columns
    first, a task holds one such partition, and not whatever share of a file it happens to read. The number is given, so
    that adaptive execution doesn't join partitions which are small only while compressed.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def running_sum(df: DataFrame, key: str, order_cols: list[str], value: str, out: str = "running",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    Rows of a key are ordered by ``order_cols`` (which should make the order
    total). NULL values add nothing.
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), key, *order_cols).withColumn("_pid", F.spark_partition_id())
    local_w = (
        Window.partitionBy("_pid", key).orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = materialize(ranged.withColumn("_local", F.sum(F.coalesce(F.col(value), F.lit(0))).over(local_w)))
    totals = local.groupBy("_pid", key).agg(F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_part"))
    offsets = totals.select(
        "_pid", key,
        F.coalesce(
            F.sum("_part").over(Window.partitionBy(key).orderBy("_pid")
                                .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(offsets, ["_pid", key])
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def sequence_numbers(df: DataFrame, order_col: str, seq_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending ``order_col`` without a single-task window.

    Rows are range-partitioned on the key and sorted within each partition;
    ``monotonically_increasing_id`` then carries the partition index in its
    upper bits and the row's position in the lower 33 bits. Each row is
    shifted by the row counts of the partitions before it, read from a small
    table with one row per partition. The numbered rows are checkpointed once
    so that the sizes and the rows agree on the partitioning.
    """
    ranged = materialize(
        df.repartitionByRange(*([partitions] if partitions else []), order_col).sortWithinPartitions(order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset")
    )
    return ranged.join(F.broadcast(offsets), "_pid").withColumn(
        seq_col, (F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_mid", "_pid", "_local", "_offset")
