"""Language-model scores by prediction by partial matching: how likely each text is, given all training texts.

The model is a trie of byte contexts. A byte is predicted from the longest context it has followed before; for each
longer context the probability of escaping from it is charged, and bytes seen after that one are excluded from the next.
A text is read as its words, lower-cased in A-Z, with one space between them and an end mark, so its score is that of the
word sequence, comparable with a count of single words.

No task and no broadcast holds the whole trie. Documents are packed into blocks, and each block asks once for every
byte window it contains. Windows are dealt by the last two bytes of their context, so a context meets all of its
shorter forms in one slice; only the counts of byte pairs, 65,536 at most, go to every task. Slices return the
probabilities that a block asked for, and the block scores its texts. Words are counted in the same way, told apart by
64-bit hashes. All that is exchanged is compressed columns of numbers, far smaller than the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import checkpoint

#: Bytes in the longest context.
ORDER = 5
END = b"\n"
#: Bytes of text in a block and in one step of work, unless a single document has more.
BLOCK, STEP = 32 << 20, 2 << 20
#: Blocks whose numbers one task merges or answers at a time.
FAN = 64
NUMBERS = "part int, block long, n long, keys binary, numbers binary"


def pack(x: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, byte by byte of their places."""
    return pa.compress(np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind=np.int64) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, n).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack(data, n, np.uint64), dtype=np.uint64)


def merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z are lower-cased, only ASCII white space splits


def windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One key per byte of the texts and their end marks (context from its last byte back, then the byte), and each text's first key."""
    pad = END * ORDER
    bodies = [b" ".join(x) + END for x in texts]
    data = np.frombuffer(pad + pad.join(bodies), np.uint8).astype(np.uint64)
    sizes = np.array([len(x) for x in bodies])
    keys = np.zeros(len(data) - ORDER, np.uint64)
    for back in range(1, ORDER + 1):
        keys = keys << np.uint64(8) | data[ORDER - back : len(data) - back]
    keys = keys << np.uint64(8) | data[ORDER:]
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(keys), bool)
    gaps = (starts + ORDER * np.arange(len(starts)))[1:]
    inside[(gaps[:, None] - 1 - np.arange(ORDER)).ravel()] = False
    return keys[inside], starts


def hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Slice of each window: those with the same last two context bytes share one."""
    mixed = (keys >> np.uint64(8 * (ORDER - 1))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(x or "") for x in batch.column("text").to_pylist()]) + 1
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + STEP, "right")))
        yield batch.slice(first, last - first)
        first = last


def _blocks(parts: int):
    """Packs documents into blocks: per block one row with its texts, and per slice the windows or words it contains.

    Counts cover the training texts only; windows and words of other texts are asked for with a count of zero.
    """
    names = ["part", "block", "n", "keys", "numbers", "docs"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        docs: list[pa.RecordBatch] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []
        words: Counter = Counter()

        def rows() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for x in docs:
                    out.write_batch(x)
            made = [(None, block, None, None, None, sink.getvalue().to_pybytes())]
            word = merge([hashes(words)], [np.fromiter(words.values(), np.int64)])
            window = merge(*map(list, zip(*found)))
            for (keys, counts), part in ((window, part_of(window[0], parts)), (word, (word[0] % np.uint64(parts)).astype(np.int64) + parts)):
                order = np.argsort(part, kind="stable")
                used, first = np.unique(part[order], return_index=True)
                for p, at in zip(used.tolist(), np.split(order, first[1:])):
                    made.append((p, block, len(at), pack_keys(keys[at]), pack(counts[at]), None))
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*made), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names)

        size = 0
        for batch in batches:
            for step in _steps(batch):
                texts = [words_of(x) for x in step.column("text").to_pylist()]
                learn = step.column("learn").to_pylist()
                keys, starts = windows(texts)
                taught = np.repeat(learn, np.diff(np.r_[starts, len(keys)])).astype(np.uint64)
                keys, counts = np.unique(keys << np.uint64(1) | taught, return_counts=True)
                found.append(merge([keys >> np.uint64(1)], [np.where(keys & np.uint64(1), counts, 0)]))
                words.update(chain.from_iterable(x for x, t in zip(texts, learn) if t))
                words.update({b"": sum(learn)})  # the end mark, a word that no text holds
                words.update(dict.fromkeys(chain.from_iterable(x for x, t in zip(texts, learn) if not t), 0))
                docs.append(step)
                size += step.column("text").nbytes
                if len(found) > 8:
                    found[:] = [merge(*map(list, zip(*found)))]
                if size >= BLOCK:
                    yield rows()
                    block, size, words = block + 1, 0, Counter()
                    docs.clear()
                    found.clear()
        if docs:
            yield rows()

    return of


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    keys, counts = merge([unpack_keys(k, n) for k, n in zip(rows["keys"], rows["n"])], [unpack(c, n) for c, n in zip(rows["numbers"], rows["n"])])
    return pd.DataFrame([[rows["part"][0], rows["group"][0], len(keys), pack_keys(keys), pack(counts)]], columns=["part", "block", "n", "keys", "numbers"])


def _grouped(rows: DataFrame, groups: int) -> DataFrame:
    return rows.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))


def total_counts(asked: DataFrame, blocks: int) -> DataFrame:
    """The counts of all blocks, one row per slice. They are merged in turns of about ``FAN`` blocks a task."""
    while True:
        blocks = -(-blocks // FAN)
        asked = checkpoint(_grouped(asked, blocks).groupBy("part", "group").applyInPandas(_merged, NUMBERS))
        if blocks <= 1:
            return asked


def _small_totals(parts: int):
    """Counts of byte pairs (numbered from 0), of training tokens (-1) and of distinct ones (-2) in each batch of slices."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts = unpack(row.numbers, row.n)
                if row.part >= parts:
                    yield pd.DataFrame({"pair": [-1, -2], "n": [counts.sum(), (counts > 0).sum()]})
                else:
                    keys = unpack_keys(row.keys, row.n)
                    pair, at = np.unique(keys >> np.uint64(8 * ORDER) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
                    yield pd.DataFrame({"pair": pair.astype(np.int64), "n": np.bincount(at, counts).astype(np.int64)})

    return of


def log_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each window's byte after its context.

    ``keys`` are sorted windows, all those of their last two context bytes, with their ``counts``; ``pairs`` counts each byte
    after each other. A byte seen n times among N bytes, T of them different, has the probability (2n - 1) / 2N, and
    the escape T / 2N, all without excluded bytes. A byte that no context knows is one of those never seen.
    """
    entries, n = keys, counts  # one per context and byte
    at = np.arange(len(keys))  # each window's entry
    result, left = np.zeros(len(keys)), np.ones(len(keys), bool)
    excluded = np.zeros((2, len(keys)))
    for order in range(ORDER, -1, -1):
        context, of = np.unique(entries >> np.uint64(8), return_inverse=True)
        seen = n > 0
        if order > 1:
            total, kinds = np.bincount(of, n), np.bincount(of, seen)
        elif order == 1:
            total, kinds = pairs.sum(1)[context.astype(int)], (pairs > 0).sum(1)[context.astype(int)]
        else:
            total, kinds = np.array([pairs.sum()]), np.array([(pairs.sum(0) > 0).sum()])
        of_window = of[at]
        total, new = total[of_window] - excluded[0], kinds[of_window] - excluded[1]
        hit = left & seen[at]
        result[hit] += np.log10((2 * n[at[hit]] - 1) / (2 * total[hit]))
        left &= ~hit
        escape = left & (total > 0)
        result[escape] += np.log10(new[escape] / (2 * total[escape]))
        if order == 0:
            result[left] -= np.log10(256 - kinds[0])
            break
        shorter = entries >> np.uint64(16) << np.uint64(8) | entries & np.uint64(255)
        shorter, up = np.unique(shorter, return_inverse=True)
        if order > 2:
            n = np.bincount(up, n)
        else:
            n = (pairs.ravel() if order == 2 else pairs.sum(0))[shorter.astype(int)]
        known = np.bincount(of, np.where(seen, n[up], 0)) if order > 1 else ((pairs > 0) @ pairs.sum(0))[context.astype(int)]
        excluded = np.stack([known[of_window], kinds[of_window]])
        entries, at = shorter, up[at]
    return result


def _rated(pairs: np.ndarray, parts: int):
    """Slices with log probabilities (to single precision) in place of windows' counts; words keep theirs."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                numbers = unpack(row.numbers, row.n).astype(float)
                if row.part < parts:
                    numbers = log_probabilities(unpack_keys(row.keys, row.n), numbers, pairs).astype(np.float32).astype(float)
                yield pd.DataFrame([row._replace(numbers=pack(numbers))])

    return of


def _answer(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """For each block, the model's numbers for the keys that it asked for."""
    if asked.empty:
        return asked[["part", "block", "n", "keys", "numbers"]]
    keys, numbers = unpack_keys(model["keys"][0], model["n"][0]), unpack(model["numbers"][0], model["n"][0], float)
    found = [pack(numbers[np.searchsorted(keys, unpack_keys(k, n))]) for k, n in zip(asked["keys"], asked["n"])]
    return asked.assign(numbers=found)[["part", "block", "n", "keys", "numbers"]]


def _scores(tokens: int, distinct: int, parts: int):
    """Scores a block's texts with the numbers it asked for."""
    def of(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tables = {True: ([], []), False: ([], [])}
        for part, n, keys, numbers in zip(*(answers.column(c).to_pylist() for c in ("part", "n", "keys", "numbers"))):
            k, v = tables[part < parts]
            k.append(unpack_keys(keys, n))
            v.append(unpack(numbers, n, float))
        (keys, values), (word_keys, word_counts) = ((k[order], np.concatenate(v)[order]) for k, v in ((np.concatenate(k), v) for k, v in tables.values()) for order in [np.argsort(k, kind="stable")])
        out = []
        for batch in pa.ipc.open_stream(texts.column("docs")[0].as_py()):
            words = [x + [b""] for x in map(words_of, batch.column("text").to_pylist())]
            sizes = np.array([len(x) for x in words])
            known = list(set(chain.from_iterable(words)))
            counts = dict(zip(known, word_counts[np.searchsorted(word_keys, hashes(known))].tolist()))
            c = np.fromiter(map(counts.__getitem__, chain.from_iterable(words)), float, sizes.sum())
            per_text = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
            window, starts = windows([x[:-1] for x in words])
            score = np.add.reduceat(values[np.searchsorted(keys, window)], starts)
            columns = [batch.column("doc_id"), batch.column("learn"), sizes, per_text((c > 0).astype(np.int64)), np.full(len(words), tokens), per_text(np.log10((c + 1) / (tokens + distinct + 1))), score]
            out.append(pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out)

    return of


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``) by a model of the rows for which ``learn`` holds.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and the end), ``n_known`` (those among the training tokens),
    ``train_tokens``, ``base_score`` (log10 probability by single-token counts plus one) and ``score`` (by the byte
    contexts). A null text is empty, and an empty text is its end mark. Repeated rows and rows without an id are scored
    like any other. Without training rows every byte is equally likely. Other columns are not read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = checkpoint(rows.mapInArrow(_blocks(parts), NUMBERS + ", docs binary"))
    texts, asked = blocks.where("part is null").select("block", "docs"), blocks.where("part is not null").drop("docs")
    n_blocks = texts.count()
    counts = total_counts(asked, n_blocks)
    totals = dict(counts.mapInPandas(_small_totals(parts), "pair long, n long").groupBy("pair").agg(F.sum("n")).collect())  # 65,538 rows at most
    tokens, distinct = totals.pop(-1, 0), totals.pop(-2, 0)
    pairs = np.zeros(65536)
    pairs[list(totals)] = list(totals.values())
    model = counts.mapInPandas(_rated(pairs.reshape(256, 256), parts), NUMBERS)
    groups = max(1, -(-n_blocks // FAN))
    spread = model.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    answers = _grouped(asked, groups).groupBy("part", "group").cogroup(spread.groupBy("part", "group")).applyInPandas(_answer, NUMBERS)
    schema = f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scores(tokens, distinct, parts), schema)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them, chosen by hash of the id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
