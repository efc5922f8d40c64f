"""Shared pieces of the streaming jobs: file sources, checkpoint folders and
batch-versioned output tables.

Each stream reads a raw extract with Structured Streaming's file source, so
new files are picked up as they land and the offsets of processed files are
recorded in the checkpoint. Output tables are written from ``foreachBatch``
as one version per micro-batch, named by the batch id: a batch replayed after
a failure finds its version already committed and writes nothing twice.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.code import code_version
from ordermill.sources.store import TableStore, file_states
from ordermill.sources.tables import SCHEMAS, table_path


def stream_source(spark: SparkSession, base_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<table>.parquet`` (a file or a folder of files) as a stream."""
    path = table_path(base_dir, table)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)


def stream_key(name: str, *parts: str) -> str:
    """Folder name of a stream's checkpoint and outputs: the job name and a hash of its inputs and the library's code."""
    return f"{name}-" + hashlib.sha256("|".join([code_version(), *parts]).encode()).hexdigest()[:12]


def current_stream(store: TableStore, key: str, paths: list[str]) -> str:
    """Folder of the stream to go on with: the last one, or a fresh one if a file at ``paths`` that it knew has changed or gone.

    Files that were only added are read by the stream that is there.
    """
    note = store.path(key, "_INPUT")
    known = json.loads(store.read_text(note) or '{"run": 0, "files": {}}')
    now = file_states(store.spark, paths)
    changed = any(now.get(path) != state for path, state in known["files"].items())
    run = known["run"] + changed
    store.write_text_atomic(note, json.dumps({"run": run, "files": now}))
    return f"{key}/run{run}"


def batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def previous_version(store: TableStore, name: str, batch_id: int) -> str | None:
    """The latest committed version written by an earlier micro-batch."""
    latest = store.current_version(name)
    if latest and latest < batch_version(batch_id):
        return latest
    older = [v for v in store.versions(name) if v.startswith("b") and v < batch_version(batch_id)]
    return older[-1] if older else None


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")
    return q
