"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of the white space that separates words: the space and the five control characters from tab on.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Groups that ``join_groups`` broadcasts at most.
MAX_GROUPS = 10_000


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share. Where none is set, a local session gets a new temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from the written rows.

    Later stages then neither repeat the work nor depend on the executors that did it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, inside a higher-order function."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the other columns of the group that has their ``keys`` (nulls match), or nulls where there is none.

    ``groups`` holds each group once, with its number of rows in ``size``. The largest groups, at most ``MAX_GROUPS``, are
    broadcast; only the rows of all others are shuffled. So neither the number of groups nor a group's size is limited.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    groups = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    large = F.col(size) * MAX_GROUPS >= total
    match = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys))
    most = rows.join(F.broadcast(groups.where(large)), match)
    rest = rows.join(F.broadcast(groups.where(large).select([f"_group_{k}" for k in keys])), match, "left_anti")
    rest = rest.join(groups.where(~large), match, "left")
    return most.unionByName(rest).drop(size, *[f"_group_{k}" for k in keys])
