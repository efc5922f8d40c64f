"""CSV files read in many parts give the rows that one task reads from a whole file. The text is made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.sources.csv_lines import read_csv

SCHEMA = StructType([StructField(c, StringType()) for c in ("id", "a", "b", "unreadable")])


@pytest.fixture()
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def written(folder, seed: int, end: str, n: int = 300) -> None:
    pick = random.Random(seed)
    plain = ["12,50", "1 234", "", "ё", "two words", 'in"side', " lead"]
    quoted = ["a;b", 'say ""hi""', f"first{end}second", f"{end}{end}", ";" * 9, f'""{end}x;""', "long " * 60 + end + "z;" * 80, ""]
    value = lambda: pick.choice(plain) if pick.random() < 0.7 else f'"{pick.choice(quoted)}"'
    lines = ["id;a;b"] + [f"{i};{value()};{value()}" for i in range(n)]
    with open(f"{folder}/{seed}.csv", "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + (end if seed % 2 else ""))


def test_parts_agree_with_whole_files(spark, scratch, small_parts):
    for seed, end in ((1, "\n"), (2, "\r\n"), (3, "\r\n")):
        written(scratch, seed, end)
    with open(f"{scratch}/empty.csv", "w"), open(f"{scratch}/header.csv", "w") as f:
        f.write("id;a;b\n")
    whole = spark.read.schema(SCHEMA).options(sep=";", quote='"', escape='"', multiLine=True, header=True, columnNameOfCorruptRecord="unreadable").csv(scratch)
    found = read_csv(spark, scratch, SCHEMA)
    assert found.rdd.getNumPartitions() > 50
    rows = found.collect()
    with_lf = Counter(tuple(v and v.replace("\r\n", "\n") for v in r) for r in rows)  # one task turns CRLF inside values into LF
    assert with_lf == Counter(map(tuple, whole.collect())) and len(rows) == 900
    assert any("first\r\nsecond" in tuple(r) for r in rows)
