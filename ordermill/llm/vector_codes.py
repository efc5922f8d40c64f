"""Short codes for vectors: product quantisation in whole numbers, the same on every run and cluster.

Vectors are cut into parts, and each part position has a codebook of a few entries, moved by k-means rounds. To spare
most distances, a task sorts its vectors' parts along a Hilbert curve and cuts them into flat blocks that store their
corners and sums. Distances between an entry and a block's box tell which entries can be nearest to any of its vectors:
where one is left, the block's sums are added as they are, else only the entries on the short list are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import checkpoint, join_groups

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Whole numbers to a unit of a component, and the largest component that keeps all distances within 64 bits.
SCALE, LARGEST = 4096, 1 << 15
#: Vectors sorted together, and vectors in a block.
CHUNK, BLOCK = 1 << 14, 32


def hilbert(points: np.ndarray) -> np.ndarray:
    """Order of ``points`` (rows of whole numbers) along a Hilbert curve through the box around them."""
    axes = points[:, :64].T
    bits = min(64 // len(axes), 16)
    low = axes.min(1, keepdims=True)
    wide = np.maximum(axes.max(1, keepdims=True) - low, 1)
    x = ((axes - low) * ((1 << bits) - 1) // wide).astype(np.uint64)
    one = np.uint64(1)
    for bit in reversed(range(1, bits)):  # from the largest cubes to the smallest: undo how the curve turns in each
        high, below = np.uint64(bit), np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            turned = (x[i] >> high & one).astype(bool)
            swap = np.where(turned, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.uint64)
    for bit in range(1, bits):
        flip ^= np.where(x[-1] >> np.uint64(bit) & one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flip
    place = np.zeros(x.shape[1], np.uint64)
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << one | axis >> np.uint64(bit) & one
    return np.argsort(place, kind="stable")


def _sorted_chunks(width: int):
    """Rows of up to ``CHUNK`` vectors: ids, labels, and per part position the vectors' parts in sorted blocks."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(at, CHUNK)
                vectors = np.zeros((rows.num_rows, width), np.int64)
                values = rows.column("v").flatten().to_numpy(zero_copy_only=False)
                size = np.diff(rows.column("v").offsets.to_numpy())
                vectors[np.arange(width) < size[:, None]] = np.floor(SCALE * values.astype(float)).astype(np.int64)
                parts = vectors.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)
                order = np.stack([hilbert(x) for x in parts])
                parts = np.take_along_axis(parts, order[:, :, None], axis=1)
                first = np.arange(0, len(vectors), BLOCK)
                boxes = [f.reduceat(parts, first, axis=1) for f in (np.minimum, np.maximum, np.add)]
                whole = lambda column: pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), column)
                columns = [whole(rows.column("vec_id")), whole(rows.column("label")), *[pa.array([x.tobytes()], pa.binary()) for x in (order, parts, *boxes)]]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "order", "parts", "low", "high", "sums"])

    return of


def _arrays(chunk: dict, n: int, size: int) -> list[np.ndarray]:
    read = lambda name: np.frombuffer(chunk[name], np.int64).reshape(PARTS, -1, size)
    return [np.frombuffer(chunk["order"], np.int64).reshape(PARTS, n), *map(read, ("parts", "low", "high", "sums"))]


def short_list(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per block (row) and entry, whether the entry can be nearest to a point in the block's box, ties included."""
    under, over = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(2)
    return nearest <= farthest.min(1)[:, None]


def nearest_entries(points: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry among those its block lists, ties to the first, and the squared distance."""
    best, code = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    of_point = np.arange(len(points)) // BLOCK
    for i, entry in enumerate(entries):
        at = np.flatnonzero(listed[of_point, i])
        distance = ((points[at] - entry) ** 2).sum(1)
        closer = distance < best[at]
        best[at[closer]], code[at[closer]] = distance[closer], i
    return code, best


def _totals(codebooks: np.ndarray):
    """Number and sums of the vectors' parts nearest to each entry, one row per task, part position and entry."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = codebooks.shape[2]
        count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for chunk in batch.to_pylist():
                n = chunk["n"]
                _, parts, low, high, sums = _arrays(chunk, n, size)
                sizes = np.diff(np.r_[np.arange(0, n, BLOCK), n])
                for p, entries in enumerate(codebooks):
                    listed = short_list(low[p], high[p], entries)
                    alone = listed.sum(1) == 1
                    only = listed[alone].argmax(1)
                    np.add.at(count[p], only, sizes[alone])
                    np.add.at(total[p], only, sums[p][alone])
                    code, _ = nearest_entries(parts[p], listed & ~alone[:, None], entries)
                    rest = np.repeat(~alone, sizes)
                    np.add.at(count[p], code[rest], 1)
                    np.add.at(total[p], code[rest], parts[p][rest])
        p, e = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(np.c_[count[p, e], total[p, e]].tolist(), pa.list_(pa.int64()))], ["part", "entry", "totals"])

    return of


def _codes(codebooks: np.ndarray):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in enumerate(batch.select(["n", "order", "parts", "low", "high", "sums"]).to_pylist()):
                n = chunk["n"]
                order, parts, low, high, _ = _arrays(chunk, n, codebooks.shape[2])
                codes, error = np.zeros((n, PARTS), np.uint8), np.zeros(n, np.int64)
                for p, entries in enumerate(codebooks):
                    code, distance = nearest_entries(parts[p], short_list(low[p], high[p], entries), entries)
                    codes[order[p], p] = code
                    error[order[p]] += distance
                text = codes.tobytes().hex()
                code = pa.array([text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, batch.column("labels")[row].values, code, pa.array(error)], ["vec_id", "label", "code", "error"])

    return of


def compress(embeddings: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every usable row of ``embeddings`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Rows are left out if their vector is null or holds components that are null, not finite or beyond ``LARGEST``.
    Shorter vectors are filled up with zeros, as is a length that the parts don't divide. The codebooks (part position,
    entry, component) start from the rows with the smallest ids; rows that repeat an id all count, and come in the order of
    their vectors. Where there are fewer rows than entries, the codebooks are smaller. Other columns are not read.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("v")).where(F.forall("v", fine))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "v").limit(ENTRIES).select("v").collect()
    width = PARTS * max(1, -(-(rows.agg(F.max(F.size("v"))).first()[0] or 0) // PARTS))
    start = [np.pad(np.floor(SCALE * np.array(r["v"], float)).astype(np.int64), (0, width - len(r["v"]))) for r in first]
    codebooks = np.array(start, np.int64).reshape(-1, PARTS, width // PARTS).transpose(1, 0, 2)
    kinds = {c: embeddings.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    schema = f"ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, order binary, parts binary, low binary, high binary, sums binary"
    chunks = checkpoint(rows.mapInArrow(_sorted_chunks(width), schema))
    numbers = chunks.select(F.size("ids").alias("n"), "order", "parts", "low", "high", "sums")
    for _ in range(rounds):
        totals = numbers.mapInArrow(_totals(codebooks), "part int, entry int, totals array<long>")
        sums = totals.select("part", "entry", F.posexplode("totals")).groupBy("part", "entry", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("x"))
        found: dict[tuple[int, int], dict[int, int]] = {}
        for part, entry, pos, x in sums.collect():  # one number per entry and component
            found.setdefault((part, entry), {})[pos] = int(x)
        codebooks = codebooks.copy()
        for at, x in found.items():
            codebooks[at] = [x[i] // x[0] for i in range(1, len(x))]
    coded = chunks.withColumn("n", F.size("ids")).mapInArrow(_codes(codebooks), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    return coded, codebooks


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = compress(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    coded = checkpoint(coded)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("size"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_groups(coded, labels, ["label"], "size").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
