"""Chat formatting for training: conversations as prefix trees whose shared turns are stored once.

Turns are written as ``<|im_start|>role``, the text, and ``<|im_end|>``. Control strings inside texts are escaped with a
backslash, which is undone when they are read. Conversations that begin with the same turns share these nodes. Nodes
lie depth-first, and each carries what attention needs: where its tokens start in its tree, the position id of its
first token in the conversation, and the stretches of the tree that hold its ancestors.

Null texts and roles are empty. Rows of a conversation without a turn number come last, and rows
with equal numbers follow in the order of role and text. A conversation
is one training example and must fit a task; a tree may have any size.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.byte_bpe import byte_values, word_encoder
from ordermill.llm.common import checkpoint, let
from ordermill.operators.sequences import running_sum

HEAD, TAIL, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    """Put a backslash into ``<|``, and one more where there are some, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def tokenize(head: Column, text: Column, model: str) -> Column:
    """``ids`` of a turn's head, text and tail, encoded apart, and the range of those of the text."""

    @F.pandas_udf("ids array<int>, text_from int, text_to int")
    def of(heads: pd.Series, texts: pd.Series) -> pd.DataFrame:
        encoder = word_encoder(model)
        tail = encoder.encode([TAIL])[0]
        parts = list(zip(encoder.encode(heads), encoder.encode(texts)))
        return pd.DataFrame({"ids": [np.concatenate([a, b, tail]).astype("i4") for a, b in parts], "text_from": [len(a) for a, _ in parts], "text_to": [len(a) + len(b) for a, b in parts]})

    return of(head, text)


def detokenize(ids: Column, model: str) -> Column:
    table = byte_values(model)

    @F.pandas_udf("string")
    def of(all_ids: pd.Series) -> pd.Series:
        return pd.Series([b"".join([table[i] for i in ids]).decode("utf-8", "replace") for ids in all_ids], dtype=object)

    return of(ids)


def build_trees(conversations: DataFrame, model: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of all trees, and the nodes of each conversation in turn.

    Nodes: ``tree``, ``node``, ``ids``, ``start`` (of its first token in the tree), ``position`` (of that token in the
    conversation), ``ancestors`` (``from`` and ``to`` in the tree, neighbours joined), and ``loss_from`` and ``loss_to``, the
    tokens to learn from, which are an assistant's text. Conversations: ``conv_id``, ``i``, ``node``.
    """
    clean = lambda name: F.coalesce(F.col(name), F.lit(""))
    turns = conversations.select("conv_id", F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", clean("role").alias("role"), clean("text").alias("text")).alias("t"))
    turn = lambda t: F.struct(F.concat(F.lit(HEAD), F.regexp_replace(escape(t["role"]), "\n", LINE), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn"))
    convs = turns.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), turn).alias("turns"))
    name = lambda before, t: F.md5(F.concat(before, t["head"], t["text"]))
    keys = F.aggregate("turns", F.array(F.lit("")), lambda keys, t: F.concat(keys, F.array(name(F.element_at(keys, -1), t))))
    convs = convs.select("conv_id", F.posexplode(let(keys, lambda keys: F.transform("turns", lambda t, i: F.struct(
        F.get(keys, F.lit(1)).alias("tree"), F.get(keys, i + 1).alias("node"), t.alias("turn"),
        F.array_join(F.transform(F.slice(keys, F.lit(2), i + 1), lambda k: F.substring(k, 1, 16)), "").alias("path"),
    )))).alias("i", "x")).select("conv_id", "i", "x.*")
    convs = checkpoint(convs)

    nodes = convs.groupBy("tree", "node").agg(F.first("path").alias("path"), F.first("turn").alias("turn"))
    nodes = nodes.withColumn("t", tokenize(F.col("turn.head"), F.col("turn.text"), model))
    nodes = checkpoint(nodes.select("tree", "node", "path", "turn.learn", "t.*", F.size("t.ids").cast("long").alias("n")))  # sorting reads them twice
    nodes = running_sum(nodes, "tree", ["path"], "n", "end").withColumn("start", F.col("end") - F.col("n"))
    nodes = checkpoint(nodes.select("tree", "node", "learn", "ids", "text_from", "text_to", "start", "end"))

    steps = convs.select("conv_id", "i", "node").join(nodes.select("node", "start", "end"), "node")
    span = lambda a, b: F.struct(a.alias("from"), b.alias("to"))
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("i", "node", "start", "end"))).alias("s"))

    def before(s: Column, i: Column) -> Column:
        """Stretches of the tree that hold the first ``i`` nodes: each begins where a node doesn't follow its parent."""
        first = lambda x, k: (k == 0) | (x["start"] != F.get(s, k - 1)["end"])
        last = lambda x, k: (k == i - 1) | (x["end"] != F.get(s, k + 1)["start"])
        past = F.slice(s, F.lit(1), i)
        return F.zip_with(F.filter(past, first), F.filter(past, last), lambda a, b: span(a["start"], b["end"]))

    above = paths.select(F.explode(F.transform("s", lambda x, i: F.struct(x["node"].alias("node"), before(F.col("s"), i).alias("ancestors")))).alias("x"))
    above = above.groupBy("x.node").agg(F.first("x.ancestors").alias("ancestors"))
    position = F.aggregate("ancestors", F.lit(0).cast("long"), lambda n, a: n + a["to"] - a["from"])
    loss = lambda name: F.when(F.col("learn"), F.col(name)).otherwise(0)
    placed = nodes.join(above, "node").select("tree", "node", "ids", "start", position.alias("position"), "ancestors", loss("text_from").alias("loss_from"), loss("text_to").alias("loss_to"))
    return placed, convs.select("conv_id", "i", "node")


def read_back(nodes: DataFrame, conversations: DataFrame, model: str) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, decoded from the trees: ``role``, ``text``, ``learnt`` (the text under the loss mask) and ``chars``."""
    written = detokenize(F.col("ids"), model)
    learnt = detokenize(F.slice("ids", F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from")), model)
    texts = nodes.select("node", written.alias("written"), learnt.alias("learnt"))
    part = lambda k: F.regexp_extract("written", r"(?s)^<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n$", k)
    role = unescape(F.replace(part(1), F.lit(LINE), F.lit("\n")))
    texts = texts.select("node", role.alias("role"), unescape(part(2)).alias("text"), unescape(F.col("learnt")).alias("learnt"), F.char_length("written").alias("chars"))
    rows = conversations.join(texts, "node").groupBy("conv_id")
    return rows.agg(F.sort_array(F.collect_list(F.struct("i", "role", "text", "learnt", "chars"))).alias("turns"))


def chat_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), read them back and digest what was read."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    turns = read_back(*build_trees(conversations, model), model)
    joined = lambda part: F.array_join(F.transform("turns", part), "")
    learnt = joined(lambda t: t["learnt"])
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]).alias("formatted_chars"),
    )
