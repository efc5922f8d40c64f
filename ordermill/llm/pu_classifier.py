"""Quality classifier trained on trusted good texts and unlabelled text.

Good examples are easy to collect and bad ones are not, so the model never sees a labelled bad text. With a
share ``prior`` of good texts in the corpus, the risk of a linear score z under the logistic loss is::

    prior * mean over good texts of loss(z) + max(0, mean over all texts of loss(-z) - prior * mean over good texts of loss(-z))

While the second part is positive the risk is convex, and Newton steps minimise it; a step after which it
would be negative (a sign of over-fitting) is shortened. Each step sums over all documents in one Spark job
and brings a few hundred numbers to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ordermill.llm.common import checkpoint

STEPS = 8
RIDGE = 1e-4
#: Bytes whose shares describe the style of a text, besides the classes in ``describe``.
MARKS = b"!?.,;:|#*$%&<>/\\=+-_@()[]{}'\"~^"
N_FEATURES = len(MARKS) + 12


def describe(text: str | None) -> np.ndarray:
    """Style features of a whole text, each about 0 to 1; shares enter by their square root, so rare marks count."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, size = max(1, len(words)), max(1, len(raw))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    out = np.empty(N_FEATURES)
    out[0] = 1
    out[1] = np.log1p(len(words)) / 10
    out[2] = upper / max(1, upper + lower)
    out[3] = counts[48:58].sum() / size
    out[4] = counts[128:].sum() / size
    out[5] = (counts[32] + counts[9:14].sum()) / size
    out[6] = counts[10] / size
    out[7] = sum(map(eq, words, words[1:])) / n
    out[8] = len(set(words)) / n
    out[9] = 1 - len(set(lines)) / max(1, len(lines))
    out[10] = min(1, size / n / 20)
    out[11] = not words
    out[12:] = counts[list(MARKS)] / n
    out[2:10] = np.sqrt(out[2:10])
    out[12:] = np.sqrt(np.minimum(1, out[12:]))
    return out


def features(text: Column) -> Column:
    @pandas_udf("array<float>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(x).astype(np.float32) for x in texts])

    return of(text)


def _sums(weights: np.ndarray):
    """Partial sums over documents: risk parts, gradient and curvature at ``weights``."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if batch.empty:
                continue
            x, good = np.stack(batch["x"]).astype(float), batch["good"].to_numpy(bool)
            z = np.clip(x @ weights, -30, 30)
            p = 1 / (1 + np.exp(-z))
            curve = (x * (p * (1 - p))[:, None]).T @ x
            ahead = np.logaddexp(0, z)
            total = total + np.concatenate([[len(z), good.sum(), ahead.sum(), ahead[good].sum()], x.T @ p, x[good].sum(0), curve.ravel()])
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

    return of


def fit(rows: DataFrame, prior: float) -> np.ndarray:
    """Weights from rows of ``x`` (features) and ``good`` (trusted positive).

    Without rows or without positives there is nothing to learn: all weights but the intercept, which gives the prior, are zero.
    """
    start = np.zeros(N_FEATURES)
    start[0] = np.log(prior / (1 - prior))
    weights, before = start, start
    for _ in range(STEPS):
        sums = dict(rows.mapInPandas(_sums(weights), "i int, v double").groupBy("i").agg(F.sum("v")).collect())
        s = np.array([sums[i] for i in range(len(sums))])
        if not len(s) or not s[1]:
            return start
        n, n_good, ahead, ahead_good = s[:4]
        if ahead / n - prior * ahead_good / n_good < 0:
            weights = (weights + before) / 2
            continue
        mean, good, curve = np.split(s[4:], [N_FEATURES, 2 * N_FEATURES])
        gradient = mean / n - prior * good / n_good + RIDGE * weights
        step = np.linalg.solve(curve.reshape(N_FEATURES, -1) / n + RIDGE * np.eye(N_FEATURES), gradient)
        before, weights = weights, weights - step * min(1, 8 / max(1e-9, np.abs(step).max()))
    return weights


def held_out(doc_id: str) -> Column:
    """One document in five, by a checksum of its id: never used for learning, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def estimate_prior(labels: DataFrame) -> float:
    """Share of good texts among labelled ones, which are a fair draw from the corpus; kept off 0 and 1 by one text of each kind."""
    good, n = labels.agg(F.sum("quality"), F.count("quality")).first()
    return ((good or 0) + 1) / (n + 2)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """The weights, and the checkpointed features of every document (``doc_id``, ``x``).

    Labels of held-out documents are not read. A document whose repeated labels disagree is no trusted example.
    """
    known = labels.where(~held_out("doc_id") & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    described = checkpoint(docs.select("doc_id", features(F.col("text")).alias("x")))
    good = known.where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    rows = checkpoint(described.join(good, "doc_id", "left").select("x", F.coalesce("good", F.lit(False)).alias("good")))
    return fit(rows, estimate_prior(known)), described


def scorer(weights: np.ndarray):
    """A column function from features to the probability that a text is good."""

    @pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        if x.empty:
            return pd.Series([], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(np.stack(x).astype(float) @ weights, -30, 30))))

    return score


def filter_documents(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None, least: float = 0.3) -> DataFrame:
    """The documents, with their own columns, whose score is at least ``least``.

    ``corpus`` holds the documents that the labelled ones were drawn from. Name it where ``docs`` has been filtered before: the
    share of good texts among the labelled ones holds for the corpus, not for what a filter left of it.
    """
    weights, _ = train(docs if corpus is None else corpus, labels)
    return docs.select(F.struct("*").alias("row")).where(scorer(weights)(features(F.col("row.text"))) >= least).select("row.*")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of good quality for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    weights, described = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    scored = described.select("doc_id", held_out("doc_id").alias("held_out"), scorer(weights)("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
