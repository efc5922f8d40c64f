"""Token-id files compressed with a grammar per block of documents.

A block holds consecutive documents in ascending id order. Documents without an id follow after all others, in the order of
their texts' hashes; a block's ``doc_ids`` has entries only for its documents with an id, which come first. The pairs of ids that occur most often are replaced by new
symbols, again and again; the file keeps the rules, the number of ids that each rule stands for, and the shortened
sequence. No pair crosses the end of a document, so a document, or any range of its ids, is decoded without the rest.

Files are Parquet tables with one row per block, written and read by Spark: binary columns hold little-endian
unsigned 32-bit numbers. Every document ends with id 0; a null text is empty.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.byte_bpe import gather, word_encoder
from ordermill.llm.common import checkpoint, shared_folder

END = 0
#: Ids in a block, unless a single document has more.
BLOCK = 1 << 20
#: New symbols in a round of replacement at most, and how often a pair must occur. Rounds go on until no pair does.
PER_ROUND, LEAST = 4096, 8
#: Marks a document's last symbol while pairs are replaced.
_LAST = np.uint32(1 << 31)
#: Slots of the table that tells the positions of frequent pairs, as a power of two.
_SLOT_BITS = 18
#: Bytes of text encoded at a time, unless a single document has more.
PIECE = 1 << 23
SCHEMA = "shard int, block int, doc_ids binary, ends binary, first_rule long, rules binary, lengths binary, symbols binary"


def slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs of symbols, numbered from ``first_rule``), symbols, and the documents' ends among the symbols."""
    seq = ids.astype(np.uint32)
    seq[ends - 1] |= _LAST
    live = seq < _LAST  # where a pair starts that may be frequent: a rare one never becomes so, unless one of its symbols is new
    rules: list[np.ndarray] = []
    n_rules = 0
    while True:
        at = np.flatnonzero(live)
        pairs = seq[at].astype(np.uint64) << np.uint64(32) | seq[at + 1] & ~_LAST
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True][: len(ordered) + 1])
        n = np.diff(edges)
        found, n = ordered[edges[:-1][n >= LEAST]], n[n >= LEAST]
        if not len(found):
            break
        chosen = np.sort(np.argsort(-n, kind="stable")[:PER_ROUND])
        slot = slots(found[chosen])
        new = found[chosen[np.sort(np.unique(slot, return_index=True)[1])]]  # pairs that share a slot wait for the next round
        number = np.full(1 << _SLOT_BITS, -1, np.int16)
        number[slots(found)] = len(new)
        number[slots(new)] = np.arange(len(new))
        rule = number[slots(pairs)]
        live[at[rule < 0]] = False
        here = np.flatnonzero(rule.view(np.uint16) < len(new))
        here = here[new[rule[here]] == pairs[here]]
        at, rule = at[here], rule[here]
        odd, runs = (at & 1).astype(bool), np.flatnonzero(np.diff(at, prepend=-2) > 1)
        alternate = odd == np.repeat(odd[runs], np.diff(runs, append=len(at)))  # of overlapping pairs every other one is replaced
        at, rule = at[alternate], rule[alternate]
        seq[at] = rule.astype(np.uint32) + np.uint32(first_rule + n_rules) | seq[at + 1] & _LAST
        live[at] = live[at - 1] = True
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq, live = seq[keep], live[keep]
        live &= seq < _LAST
        rules.append(new)
        n_rules += len(new)
    packed = np.concatenate(rules) if rules else np.empty(0, np.uint64)
    pairs = np.stack([packed >> np.uint64(32), packed & np.uint64(0xFFFFFFFF)], 1)
    return pairs.astype("<u4"), (seq & ~_LAST).astype("<u4"), (np.flatnonzero(seq >= _LAST) + 1).astype("<u4")


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule stands for. A rule uses only earlier ones."""
    sizes = np.ones(first_rule + len(rules), "<u4")
    while (longer := sizes[rules].sum(1, dtype="<u4")).tobytes() != sizes[first_rule:].tobytes():
        sizes[first_rule:] = longer
    return sizes[first_rule:]


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (found := symbols >= first_rule).any():
        at = np.cumsum(1 + found) - (1 + found)
        out = np.empty(len(symbols) + found.sum(), symbols.dtype)
        out[at] = symbols
        pairs = rules[symbols[found] - first_rule]
        out[at[found]], out[at[found] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def expand_all(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """Like ``expand``, for many symbols: every rule is expanded once."""
    plain = np.arange(first_rule, dtype="<u4")
    values = np.concatenate([plain, expand(np.arange(first_rule, first_rule + len(rules), dtype="<u4"), rules, first_rule)])
    sizes = np.concatenate([np.ones(first_rule, "i4"), lengths.astype("i4")])
    return gather(values, (np.cumsum(sizes) - sizes)[symbols], sizes[symbols])


def read_ids(block, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the block's document number ``doc``: expansion lengths tell which symbols to decode."""
    numbers = lambda name: np.frombuffer(block[name], "<u4")
    ends, rules, first = numbers("ends"), numbers("rules").reshape(-1, 2), block["first_rule"]
    symbols = numbers("symbols")[ends[doc - 1] if doc else 0 : ends[doc]]
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first] = numbers("lengths")[symbols[symbols >= first] - first]
    upto = np.cumsum(sizes)
    stop = int(upto[-1]) if stop is None else min(stop, int(upto[-1]))
    a, b = np.searchsorted(upto, start, "right"), np.searchsorted(upto, stop) + 1
    skipped = int(upto[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first)[start - skipped : stop - skipped]


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``PIECE`` bytes of text each."""
    upto = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(upto // PIECE)) + 1).tolist(), len(upto)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]))


def _encode(model: str):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = word_encoder(model), TaskContext.get().partitionId(), 0
        first_rule = encoder.tokenizer.get_vocab_size()
        docs: list[int] = []  # ids of the block's documents that have one
        parts: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in parts])
            rules, symbols, ends = compress(np.concatenate(parts), ends, first_rule)
            lengths = rule_lengths(rules, first_rule)
            values = [pa.scalar(shard, pa.int32()), pa.scalar(block, pa.int32()), np.array(docs, "<i8").tobytes(), ends.tobytes(), first_rule, rules.tobytes(), lengths.tobytes(), symbols.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in values], [x.split()[0] for x in SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for piece in _pieces(batch):
                for doc, ids in zip(piece["doc_id"].to_pylist(), encoder.encode(piece["text"])):
                    if size and size + len(ids) >= BLOCK:
                        yield row()
                        block, size = block + 1, 0
                        docs.clear()
                        parts.clear()
                    if doc is not None:
                        docs.append(doc)
                    parts.append(np.append(ids, np.uint32(END)))
                    size += len(ids) + 1
        if parts:
            yield row()

    return of


def write_token_files(docs: DataFrame, path: str, model: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into token files at ``path``, in ascending order of ids, those without an id last. ``model``: contents of the tokenizer's JSON file."""
    order = [F.asc_nulls_last("doc_id"), F.asc("hash")]  # the hash spreads documents without an id over the files
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("doc_id", "text").mapInArrow(_encode(model), SCHEMA).write.option("compression", "zstd").parquet(path)


def _digests(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in blocks:
        for b in batch.to_dict("records"):
            docs, symbol_ends = np.frombuffer(b["doc_ids"], "<i8"), np.frombuffer(b["ends"], "<u4")
            symbols, rules = np.frombuffer(b["symbols"], "<u4"), np.frombuffer(b["rules"], "<u4").reshape(-1, 2)
            lengths = np.frombuffer(b["lengths"], "<u4")
            sizes = np.ones(len(symbols), np.int64)
            made = symbols >= b["first_rule"]
            sizes[made] = lengths[symbols[made] - b["first_rule"]]
            ends = np.cumsum(sizes)[symbol_ends.astype(np.int64) - 1]
            starts = np.r_[0, ends[:-1]]
            unknown = np.arange(len(ends)) >= len(docs)
            docs = pd.arrays.IntegerArray(np.r_[docs, np.zeros(unknown.sum(), np.int64)], unknown)
            ids = memoryview(expand_all(symbols, rules, lengths, b["first_rule"]).tobytes())
            yield pd.DataFrame({"shard": b["shard"], "block": b["block"], "doc_id": docs, "at": starts, "n_tokens": ends - starts, "ids_crc32": [zlib.crc32(ids[4 * i : 4 * j]) for i, j in zip(starts.tolist(), ends.tolist())]})


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id`` (null for one without an id), ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.schema(SCHEMA).parquet(path)
    docs = checkpoint(files.mapInPandas(_digests, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long"))
    blocks = docs.groupBy("shard", "block").agg(F.sum("n_tokens").alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", before(Window.orderBy("shard")).alias("first"))
    offsets = blocks.select("shard", "block", before(Window.partitionBy("shard").orderBy("block")).alias("inner")).join(shards, "shard")
    return docs.join(offsets, ["shard", "block"]).select("doc_id", (F.col("first") + F.col("inner") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents to the shared checkpoint folder, and read every document's digest back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path, model)
    return read_digests(spark, path)
