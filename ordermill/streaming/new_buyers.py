"""First-time buyers per month from the text export read as a stream.

A user's first month is the month of their earliest valid order (the export
load's validation, no price band). Users' first dates are kept as streaming
state (``applyInPandasWithState``); when a batch lowers one, the user moves
from the old month to the new one in the month table, so late orders with
earlier dates correct the months they affect.

Users are dealt into groups by a hash, and one call of the state function
updates the first dates of a whole group with array operations. It takes a
batch's rows in Arrow batches and keeps only one date per user of the group,
however many orders a user has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordermill.operators.cleaning import classify_dump_rows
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

OUTPUT = "new_buyers"
#: Groups of users that share a row of state: 12 bytes a user, so 10 million users make rows of 30 kB.
GROUPS = 4096
CHANGE_SCHEMA = "month_day int, d long"
STATE_SCHEMA = "users binary, days binary"


def earliest(users: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every user once, ascending, with their earliest day."""
    order = np.lexsort((days, users))
    users, days = users[order], days[order]
    first = np.r_[True, users[1:] != users[:-1]][: len(users)]
    return users[first], days[first]


def track_first_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the earliest day of each user of a group; emit by how many users each month grows or shrinks."""
    users, days = np.empty(0, "<i8"), np.empty(0, "<i4")
    for pdf in batches:
        users, days = earliest(np.r_[users, pdf["user_id"].to_numpy("<i8")], np.r_[days, pdf["day"].to_numpy("<i4")])
    known, known_days = (np.frombuffer(x, t) for x, t in zip(state.get if state.exists else (b"", b""), ("<i8", "<i4")))
    _, at, old = np.intersect1d(users, known, assume_unique=True, return_indices=True)
    lowered = days[at] < known_days[old]
    changed = np.ones(len(users), bool)
    changed[at] = lowered
    if not changed.any():
        return
    kept = earliest(np.r_[known, users[changed]], np.r_[known_days, days[changed]])
    state.update(tuple(x.tobytes() for x in kept))
    moves = np.r_[days[changed], known_days[old[lowered]]].astype("datetime64[D]").astype("datetime64[M]")
    months, month = np.unique(moves, return_inverse=True)
    d = np.bincount(month, np.where(np.arange(len(moves)) < changed.sum(), 1, -1)).astype("int64")
    yield pd.DataFrame({"month_day": months.astype("datetime64[D]").astype("int32"), "d": d})


def month_changes(raw_stream: DataFrame) -> DataFrame:
    """By how many first-time buyers each micro-batch changes a month, given by its first day since 1970."""
    valid = classify_dump_rows(raw_stream).where(F.col("reject_rule").isNull())
    rows = valid.select("user_id", F.unix_date("o_date").alias("day"), F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).alias("group"))
    return rows.groupBy("group").applyInPandasWithState(
        track_first_days, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def merge_month_changes(store: TableStore, name: str):
    """``foreachBatch`` sink: apply the changes to the month table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy(F.date_from_unix_date("month_day").alias("month")).agg(F.sum("d").alias("d"))
        prev = previous_version(store, name, batch_id)
        if prev is None:
            merged = deltas.select("month", F.col("d").alias("new_users"))
        else:
            old = store.read_path(store.path(name, prev))
            merged = old.join(deltas, "month", "full").select(
                "month", (F.coalesce("new_users", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("new_users")
            )
        merged = merged.where(F.col("new_users") != 0).select("month", F.col("new_users").cast("bigint"))
        store.publish(merged, name, batch_version(batch_id))
    return merge


def run_new_buyers(spark: SparkSession, raw_stream: DataFrame, store: TableStore, key: str) -> DataFrame:
    name = f"{key}/{OUTPUT}"
    writer = month_changes(raw_stream).writeStream.outputMode("append").foreachBatch(merge_month_changes(store, name))
    run_until_caught_up(writer, store.path(key, "_checkpoint"))
    if store.current_version(name) is None:
        return spark.createDataFrame([], "month date, new_users bigint")
    return store.read(name)


def stream_new_buyers(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New buyers per month of the export stream under ``base_dir``."""
    store = TableStore(spark, TableStore(spark).path("streams"))
    key = stream_key("stream_new_buyers", table_path(base_dir, "order_dump"))
    key = current_stream(store, key, [table_path(base_dir, "order_dump")])
    raw = stream_source(spark, base_dir, "order_dump", max_files_per_trigger)
    return run_new_buyers(spark, raw, store, key)
