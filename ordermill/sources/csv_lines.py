"""CSV files whose quoted values may hold line breaks, read by many tasks each.

A task that starts in the middle of a file can't tell whether its first line begins inside a quoted value. So each part of
a file is first scanned for both cases. What a part turns "outside" and "inside" into is two bits; chained in the file's
order they tell how every part really begins. Then whole lines are parsed where they are read, and only lines of values
that go on over several lines are brought together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.sequences import materialize

#: File parts whose beginnings are broadcast; beyond that they are joined by a shuffle.
BROADCAST_PARTS = 50_000
PARTS = "file string, part long, lines long, after array<boolean>, last_start array<long>"
LINES = "file string, part long, line long, value string, inside array<boolean>, after array<boolean>, start array<long>"


class QuoteState:
    """Whether a line that begins outside or inside a quoted value ends inside one."""

    def __init__(self, sep: str):
        s = re.escape(sep)
        field = rf'(?>"(?:[^"]|"")*+"[^{s}]*+|[^"{s}][^{s}]*+|)'
        self.outside = re.compile(rf"{field}(?:{s}{field})*+")
        self.inside = re.compile(rf'(?:[^"]|"")*+"[^{s}]*+(?:{s}{field})*+')

    def after(self, line: str, inside: bool) -> bool:
        return not (self.inside if inside else self.outside).fullmatch(line)


def scan(values: pa.Array, states: list[bool], quotes: QuoteState) -> tuple[np.ndarray, list[bool]]:
    """For each line, whether it begins inside a quoted value, for both ``states`` before the first; and the states after the last."""
    inside = np.empty((len(values), len(states)), bool)
    at = 0
    for i in np.flatnonzero(pc.match_substring(values, '"').to_numpy(zero_copy_only=False)).tolist():
        inside[at : i + 1] = states
        line = values[i].as_py()
        states, at = [quotes.after(line, s) for s in states], i + 1
    inside[at:] = states
    return inside, states


def _scanned(sep: str, whole: bool):
    """Lines with their states, or with ``whole`` one row per file part."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quotes, key, states, line, last = QuoteState(sep), None, [False, True], 0, np.array([-1, -1])

        def part() -> pa.RecordBatch:
            columns = [[key[0]], [key[1]], [line], [states], [last.tolist()]]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.bool_()), pa.list_(pa.int64())))], ["file", "part", "lines", "after", "last_start"])

        for batch in batches:
            files, parts = batch.column("file"), batch.column("part").to_numpy()
            new = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)][: len(parts)])
            for a, b in zip(new, np.r_[new[1:], len(parts)]):
                rows = batch.slice(a, b - a)
                if (found := (files[int(a)].as_py(), int(parts[a]))) != key:
                    if key and whole:
                        yield part()
                    key, states, line, last = found, [False, True], 0, np.array([-1, -1])
                inside, states = scan(rows.column("value"), states, quotes)
                number = line + np.arange(len(inside))
                start = np.maximum(np.maximum.accumulate(np.where(inside, -1, number[:, None])), last)
                line, last = line + len(inside), start[-1]
                if not whole:
                    after = np.concatenate([inside[1:], [states]])
                    pair = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, 2, dtype=np.int32), x.ravel())
                    columns = [rows.column("file"), rows.column("part"), pa.array(number), rows.column("value"), *map(pair, (inside, after, start))]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "part", "line", "value", "inside", "after", "start"])
        if key and whole:
            yield part()

    return of


def part_beginnings(parts: DataFrame) -> DataFrame:
    """``file``, ``part``, whether the part begins inside a quoted value (``state``, 0 or 1), and where that value's record began.

    A part that ends the same way however it begins fixes the state; one that ends the opposite way turns it.
    """
    order = Window.partitionBy("file").orderBy("part")
    before, upto = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    bit = lambda i: F.col("after")[i].cast("int")
    turns = F.sum(F.when(bit(0) > bit(1), 1).otherwise(0)).over(upto)
    chained = parts.withColumn("turns", turns).withColumn("fixed", F.when(bit(0) == bit(1), bit(0) - F.col("turns")))
    state = F.pmod(F.coalesce(F.last("fixed", True).over(before), F.lit(0)) + F.coalesce(F.last("turns").over(before), F.lit(0)), F.lit(2))
    last = F.get("last_start", F.col("state"))
    begun = chained.withColumn("state", state).withColumn("last", F.when(last >= 0, F.struct("part", last.alias("line"))))
    return begun.select("file", "part", "state", F.last("last", True).over(before).alias("begun"))


def csv_records(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """``record``: the text of every record of the CSV files at ``path``, without the header that begins each file.

    Records end in LF or CRLF; blank lines are skipped. Values are quoted with ``"``, doubled inside. A quote that is never
    closed makes the rest of its file one record.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value")
    begun = materialize(part_beginnings(text.mapInArrow(_scanned(sep, True), PARTS)))
    begun = F.broadcast(begun) if begun.count() <= BROADCAST_PARTS else begun
    own = F.get("start", "state")
    lines = text.mapInArrow(_scanned(sep, False), LINES).join(begun, ["file", "part"]).select(
        "file", "part", "line", "value", (F.get("inside", "state") | F.get("after", "state")).alias("open"),
        F.when(own >= 0, F.struct("part", own.alias("line"))).otherwise(F.col("begun")).alias("start"))
    pieces = lines.where("open").groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
    joined = pieces.select("start", F.array_join("lines.value", "\n").alias("record"))
    records = lines.where("not open").select("start", F.col("value").alias("record")).unionByName(joined)
    records = records.where("not (start.part = 0 and start.line = 0)").select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    return records.where("record <> ''")


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ";", corrupt: str = "unreadable") -> DataFrame:
    """Rows of the CSV files at ``path``; the column ``corrupt``, if ``schema`` has it, gets the text of records that don't fit."""
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, "multiLine": "true"}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return csv_records(spark, path, sep).select(F.from_csv("record", columns, options).alias("row")).select("row.*")
