"""SentencePiece encoding through a relational lattice of words, and decoding.

A piece never reaches over a space, so a text's ids are those of its words. The frequent words of a corpus are encoded once
each: their substrings up to the longest piece are exploded and joined to the piece table, which gives the edges of a
lattice per word, and a higher-order aggregate folds the lattice into ids. A unigram model takes the path with the best
sum of scores (Viterbi). A BPE model does not score paths: it joins the best-scored neighbours first, and the fold does
the same, so that ids equal those of the model's own encoder.

The encoded words go to all tasks as a dictionary of at most ``MOST_WORDS`` words at any corpus size. The vocabulary itself has no
bound, for most of its words occur once; words outside the dictionary are encoded by the model where they occur.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import checkpoint, let

SPACE = "▁"
MOST_WORDS = 150_000
#: New words that a worker remembers besides; beyond that it starts afresh.
REMEMBER = 300_000
#: Longer words are left to the model's encoder: folding takes time that grows with the square of the length.
MOST_CHARS = 48
#: Words of a marked text: spaces with what follows up to the next space or line break, and line breaks.
WORDS = rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"


def piece_table(spark: SparkSession, model: bytes) -> DataFrame:
    """``piece``, ``id`` and ``score`` of the model's ordinary pieces."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
    rows = [(sp.id_to_piece(i), i, sp.get_score(i)) for i in range(sp.get_piece_size()) if not special(i)]
    if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece, _, _ in rows):
        raise ValueError("the model has pieces that reach over spaces or lines, so its words can't be encoded apart")
    return spark.createDataFrame(pd.DataFrame(rows, columns=["piece", "id", "score"]), "piece string, id int, score double")


def lattice(words: DataFrame, pieces: DataFrame, first_byte: int) -> DataFrame:
    """``word`` and ``edges``: structs of ``a``, ``b`` (the characters from a to before b), ``score`` and ``ids``.

    A character that is no piece gets an edge with the ids of its bytes, which start at ``first_byte``. ``words`` is dealt
    out by word once, and neither the join with the small piece table nor the grouping moves it again.
    """
    longest = pieces.agg(F.max(F.char_length("piece"))).first()[0] or 1
    n = F.char_length("word")
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a word has few bytes and much work: don't gather them by size
    cut = words.repartition(partitions, "word").select("word", n.alias("n"), F.explode(F.sequence(F.lit(0), n - 1)).alias("a"))
    cut = cut.select("word", "a", F.explode(F.sequence(F.col("a") + 1, F.least(F.col("n"), F.col("a") + longest))).alias("b"))
    cut = cut.withColumn("piece", F.substring("word", F.col("a") + 1, F.col("b") - F.col("a")))
    code = F.hex(F.encode("piece", "UTF-8"))
    as_bytes = F.transform(F.sequence(F.lit(0), F.octet_length("piece") - 1), lambda i: F.conv(F.substring(code, 2 * i + 1, F.lit(2)), 16, 10).cast("int") + first_byte)
    edges = cut.join(F.broadcast(pieces), "piece", "left").where("id is not null or b = a + 1")
    ids = F.when(F.col("id").isNull(), as_bytes).otherwise(F.array("id"))
    return edges.groupBy("word").agg(F.collect_list(F.struct("a", "b", F.coalesce("score", F.lit(-1e9)).alias("score"), ids.alias("ids"))).alias("edges"))


def viterbi(edges: Column, n: Column) -> Column:
    """Ids along the path over ``n`` characters with the best sum of scores; among equal paths the one whose last piece is shortest."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))

    def best(paths: Column, end: Column) -> Column:
        into = F.filter(edges, lambda e: e["b"] == end)
        steps = F.transform(into, lambda e: let(F.get(paths, e["a"]), lambda p: F.struct((p["score"] + e["score"]).alias("score"), e["a"].alias("a"), F.concat(p["ids"], e["ids"]).alias("ids"))))
        return let(F.array_max(steps), lambda s: F.struct(s["score"].alias("score"), s["ids"].alias("ids")))

    return F.aggregate(F.sequence(F.lit(1), n), start, lambda paths, end: F.concat(paths, F.array(best(paths, end))), lambda paths: F.get(paths, n)["ids"])


def merge_best_first(edges: Column, n: Column) -> Column:
    """Ids that are left when the best-scored edge over two neighbouring tokens replaces them, the leftmost among equals, until none does.

    The state holds, at the first character of each token, where the token ends, and null elsewhere.
    """
    longer = F.transform(F.filter(edges, lambda e: e["b"] > e["a"] + 1), lambda e: F.struct((-e["score"]).alias("cost"), e["a"].alias("a"), e["b"].alias("b")))

    def merge(ends: Column, e: Column) -> Column:
        return let(F.get(ends, e["a"]), lambda middle: F.transform(ends, lambda x, i: F.when(i == e["a"], e["b"]).when(i != middle, x)))

    def step(ends: Column, order: Column) -> Column:
        fits = F.filter(order, lambda e: F.coalesce(F.get(ends, F.get(ends, e["a"])) == e["b"], F.lit(False)))
        return let(F.get(fits, F.lit(0)), lambda e: F.when(e.isNull(), ends).otherwise(merge(ends, e)))

    steps = F.sequence(F.lit(1), n)
    ends = let(F.sort_array(longer), lambda order: F.aggregate(steps, steps, lambda ends, _: step(ends, order)))
    kept = let(ends, lambda ends: F.filter(edges, lambda e: F.coalesce(F.get(ends, e["a"]) == e["b"], F.lit(False))))
    return F.flatten(F.transform(F.sort_array(kept), lambda e: e["ids"]))


def encode_words(words: DataFrame, pieces: DataFrame, first_byte: int, bpe: bool = True) -> DataFrame:
    """``word`` and ``ids`` for distinct, non-empty words."""
    fold = merge_best_first if bpe else viterbi
    return lattice(words, pieces, first_byte).select("word", fold(F.col("edges"), F.char_length("word")).alias("ids"))


def marked(text: Column) -> Column:
    """The text as the model sees it: a space before the first word, and all spaces marked."""
    return F.when(F.char_length(text) > 0, F.concat(F.lit(SPACE), F.translate(text, " ", SPACE))).otherwise("")


def frequent_words(docs: DataFrame) -> DataFrame:
    """The most frequent words of all texts: as many whole counts of occurrences, from the top, as ``MOST_WORDS`` has room for."""
    found = docs.select(F.explode(F.regexp_extract_all(marked(F.col("text")), F.lit(WORDS), F.lit(0))).alias("word"))
    counts = checkpoint(found.groupBy("word").count().where((F.col("count") > 1) & (F.char_length("word") <= MOST_CHARS)))
    least, room = 1 << 62, MOST_WORDS
    for count, words in sorted(counts.groupBy(F.col("count").alias("c")).count().collect(), reverse=True):
        room -= words
        if room < 0:
            break
        least = count
    return counts.where(F.col("count") >= least).select("word")


def _values(sp: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id adds to the decoded text."""

    def value(i: int) -> bytes:
        piece = sp.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else piece.replace(SPACE, " ").encode()

    return [value(i) for i in range(sp.get_piece_size())]


def _text(ids: list[int], values: list[bytes]) -> str:
    return b"".join(map(values.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _encoder(model: bytes, dictionary):
    """Encodes and decodes a few hundred texts at a time, so that memory doesn't depend on Arrow's batches."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        known, own, split, values = dictionary.value, {}, re.compile(WORDS).findall, _values(sp)
        line = len(sp.encode("\n"))

        def encode(text: str) -> np.ndarray:
            words = split(SPACE + text.replace(" ", SPACE)) if text else []
            if len(own) > REMEMBER:
                own.clear()
            if new := [x for x in set(words) if x not in known and x not in own]:
                for word, ids in zip(new, sp.encode(["\n" + x for x in new], num_threads=1)):  # behind a line break the model adds no space of its own
                    own[word] = np.array(ids[line:], "<i4").tobytes()
            return np.frombuffer(b"".join([known.get(x) or own[x] for x in words]), "<i4")

        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                texts = [x or "" for x in part.column("text").to_pylist()]
                ids = [encode(x) for x in texts]
                sizes = np.array([len(x) for x in ids], "i4")
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype("i4"), np.concatenate(ids))
                same = [_text(x.tolist(), values) == text.replace(SPACE, " ") for x, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), lists, pa.array(same)], ["doc_id", "n_tokens", "ids", "round_trip"])

    return of


def decode(ids: Column, model: bytes) -> Column:
    """The text that ids stand for, as the model's own decoder gives it: bytes joined, marks turned to spaces, the first space dropped."""

    @F.pandas_udf("string")
    def of(all_ids: pd.Series) -> pd.Series:
        values = _values(sentencepiece.SentencePieceProcessor(model_proto=model))
        return pd.Series([None if x is None else _text(x.tolist(), values) for x in all_ids], dtype=object)

    return of(ids)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids``, and whether decoding the ids gave the text back. A null text has no ids, like an empty one."""
    spark, model = docs.sparkSession, read_model(tokenizer_dir)
    first_byte = sentencepiece.SentencePieceProcessor(model_proto=model).piece_to_id("<0x00>")
    words = encode_words(frequent_words(docs), piece_table(spark, model), first_byte).toPandas()
    dictionary = spark.sparkContext.broadcast({w: np.array(i, "<i4").tobytes() for w, i in zip(words["word"], words["ids"])})
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_encoder(model, dictionary), "doc_id long, n_tokens int, ids array<int>, round_trip boolean")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
