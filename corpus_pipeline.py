"""Prepare a training corpus: filter by rules and by a classifier, drop near-duplicates, mix the sources, encode.

Each stage takes ``(spark, docs, base_dir)`` and returns a table; ``run`` writes it and hands it to the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import mixing, pu_classifier, quality_rules, sentencepiece_lattice, simhash_dedup
from ordermill.llm.common import shared_folder


def keep_by_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return quality_rules.filter_documents(docs)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    corpus, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return pu_classifier.filter_documents(docs, labels, corpus)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return sentencepiece_lattice.encode_documents(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded corpus made from the ``documents`` table in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
