"""Where jobs write their tables, and how they replace them safely.

A table is a directory of versions. A job writes each new version to its
own directory with Spark's committer, then switches a one-line pointer file
to it with an atomic rename. Readers always follow the pointer, so they see
either the old table or the new one, never a half-written one, and a job
that dies mid-write leaves the published table untouched.

The root defaults to a folder in the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "_CURRENT"
# Schema of a committed version, kept beside its data files. Reading with it
# spares the job Spark otherwise runs to infer the schema from Parquet footers.
SCHEMA_FILE = "_schema.json"
# What is known of a table that grows by parts: its columns, its buckets and the parts written to the end.
PARTS_FILE = "_PARTS"


def work_root(spark: SparkSession) -> str:
    """Shared folder for this library's tables and stream checkpoints.

    It sits in the folder the session names in ``spark.checkpoint.dir``
    (on a cluster, shared storage), not in the per-application subfolder
    Spark creates under it, so committed tables are found again by later
    applications. Without that setting, the folder of a checkpoint directory
    set on the context is used; failing both, a local session gets one under
    the SQL warehouse directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/ordermill"


def file_states(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Size and modification time of every file at or below ``paths``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    states = {}
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        for found in fs.globStatus(path) or []:
            files = fs.listFiles(found.getPath(), True)
            while files.hasNext():
                f = files.next()
                states[f.getPath().toString()] = f"{f.getLen()}:{f.getModificationTime()}"
    return states


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or work_root(spark)).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- paths -------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _hpath(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._hpath(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._hpath(p)))

    def committed(self, p: str) -> bool:
        """True when a Spark write to ``p`` finished (its ``_SUCCESS`` marker exists)."""
        return self.exists(p + "/_SUCCESS")

    def read_text(self, p: str) -> str | None:
        """First line of a small text file, or None when it does not exist."""
        fs = self._fs(p)
        try:
            stream = fs.open(self._hpath(p))
        except Exception as e:
            if "FileNotFoundException" in str(e):
                return None
            raise
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return None if line is None else str(line)
        finally:
            stream.close()

    def write_text_atomic(self, p: str, text: str) -> None:
        """Write a small text file by writing a sibling and renaming it over ``p``."""
        fs = self._fs(p)
        tmp = self._hpath(f"{p}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        jvm = self._jvm
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._hpath(p).toUri(), self._conf)
        gateway = self.spark.sparkContext._gateway
        opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(tmp, self._hpath(p), opts)

    def _take_name(self, private: str, target: str) -> None:
        """Rename the folder ``private``, which this call's job wrote, to ``target``, or drop it if another job was first."""
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._hpath(target).toUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(self._hpath(private), self._hpath(target), options)
        except Exception:
            if not self.committed(target):
                raise
            self._fs(private).delete(self._hpath(private), True)

    # -- tables ------------------------------------------------------------
    def current_version(self, name: str) -> str | None:
        return self.read_text(self.path(name, POINTER))

    def publish(self, df: DataFrame, name: str, version: str | None = None,
                partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of table ``name`` and switch readers to it.

        A given ``version`` that is already committed is not written again,
        which lets a restarted job skip work it finished before it stopped. It is
        written to a folder of its own and then renamed, so two applications
        that write the same version don't mix their files.
        """
        version = version or f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        target = self.path(name, version)
        if not self.committed(target):
            private = self.path(name, f"_writing-{uuid.uuid4().hex}")
            writer = df.write
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(private)
            schema = df.schema
            if partition_by:
                data = [f for f in schema.fields if f.name not in partition_by]
                parts = [schema[c] for c in partition_by]
                schema = StructType(data + parts)
            self.write_text_atomic(f"{private}/{SCHEMA_FILE}", schema.json())
            self._take_name(private, target)
        if self.current_version(name) != version:
            self.write_text_atomic(self.path(name, POINTER), version)
        return target

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first (by name)."""
        p = self.path(name)
        if not self.exists(p):
            return []
        out = []
        for st in self._fs(p).listStatus(self._hpath(p)):
            v = st.getPath().getName()
            if st.isDirectory() and not v.startswith("_") and self.committed(self.path(name, v)):
                out.append(str(v))
        return sorted(out)

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}")
        return self.read_path(self.path(name, version))

    def read_path(self, target: str) -> DataFrame:
        """Read a committed version, with its recorded schema when there is one."""
        text = self.read_text(f"{target}/{SCHEMA_FILE}")
        reader = self.spark.read
        if text:
            reader = reader.schema(StructType.fromJson(json.loads(text)))
        return reader.parquet(target)

    def publish_and_read(self, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
        """Publish ``df`` as table ``name`` and return the written table."""
        return self.read_path(self.publish(df, name, version))

    def bucketed(self, df: DataFrame, name: str, version: str, column: str) -> DataFrame:
        """``df`` written once as ``version`` of table ``name`` in buckets by ``column``, and read so that Spark knows them.

        Grouping, windows and joins by ``column`` then need no shuffle. There are as many buckets as the session has shuffle
        partitions when it writes.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        target = self.path(name, f"{version}-{buckets}")
        table = f"{name}_{hashlib.sha256(target.encode()).hexdigest()[:16]}"
        if not self.committed(target):
            rows = df.repartition(buckets, column).write.mode("overwrite").option("path", target)
            rows.bucketBy(buckets, column).sortBy(column).saveAsTable(table)
        elif not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{target}'")
        return self.spark.table(table)

    def _parts_of(self, name: str) -> dict:
        return json.loads(self.read_text(self.path(name, PARTS_FILE)) or '{"parts": []}')

    def _parts_table(self, name: str, about: dict) -> str:
        target = self.path(name, "parts")
        table = f"{name}_{hashlib.sha256(target.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(table):
            self.spark.sql(f"CREATE TABLE {table} ({about['columns']}, part string) USING parquet PARTITIONED BY (part) "
                           f"CLUSTERED BY ({about['column']}) INTO {about['buckets']} BUCKETS LOCATION '{target}'")
            if about["parts"]:
                self.spark.catalog.recoverPartitions(table)
        return table

    def parts(self, name: str) -> list[str]:
        """The parts of a table that grows by ``add_part``, oldest first."""
        return self._parts_of(name)["parts"]

    def add_part(self, df: DataFrame, name: str, part: str, column: str, buckets: int) -> None:
        """Add ``df`` to table ``name``, whose rows lie in buckets by ``column``, without writing its earlier rows again.

        The first part sets the number of buckets. Rows should come dealt by ``column`` over as many partitions. A part counts once it is recorded; what a stopped job left is never read.
        """
        about = self._parts_of(name)
        if not about["parts"]:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            about |= {"columns": columns, "column": column, "buckets": buckets}
        part = f"{part}-{uuid.uuid4().hex[:8]}"
        df.withColumn("part", F.lit(part)).write.insertInto(self._parts_table(name, about))
        about["parts"].append(part)
        self.write_text_atomic(self.path(name, PARTS_FILE), json.dumps(about))

    def read_parts(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The rows of some or all parts. Spark knows their buckets, so grouping and joins by that column need no shuffle."""
        about = self._parts_of(name)
        rows = self.spark.table(self._parts_table(name, about))
        return rows.where(F.col("part").isin(about["parts"] if parts is None else parts)).drop("part")

    def export_csv(self, df: DataFrame, name: str, one_file: bool = True) -> str:
        """Export a report as CSV with a header, for a spreadsheet.

        Aggregates of bounded size (months, codes, segments) are gathered into
        one file. A list that grows with the data needs ``one_file=False``.
        """
        target = self.path("reports", name, f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
        (df.coalesce(1) if one_file else df).write.mode("overwrite").option("header", True).csv(target)
        self.write_text_atomic(self.path("reports", name, POINTER), target.rsplit("/", 1)[1])
        return target
