"""Rule-based quality filter whose limits follow the data.

Every text is measured once (words, symbols, repeated lines, repeated passages). A quantile sketch per
language and source holds the spread of each measure, so the limit for, say, symbols per word in German
forum posts comes from German forum posts. Sketches merge: a source with few documents is judged by its
language's merged sketch, and a small language by the sketch of the whole corpus.

A null text counts as empty. Null languages and sources form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import SPACES, checkpoint, join_groups, words

WINDOW = 5
#: Measures held against adaptive limits, each with the least interquartile range to reckon with, so
#: that a group in which nearly all texts measure the same doesn't reject the first that differs.
RATIOS = {"symbol_ratio": 0.05, "upper_ratio": 0.05, "dup_line_ratio": 0.05, "repeat_ratio": 0.03, "word_length": 0.5}
#: Distance of a limit from the upper quartile, in interquartile ranges.
REACH = 6.0
#: Documents that a group needs for limits of its own.
MIN_GROUP = 100


def with_measures(docs: DataFrame) -> DataFrame:
    """Columns ``row`` (the input row), ``lang``, ``source``, and ``m``: a struct of the text's measures.

    ``n_repeat_words`` counts the words covered by five-word windows that occur at least twice in the text.
    Windows are compared by 64-bit hashes. Sorting them beside their positions finds the repeats, so the
    work per text grows hardly faster than the text.
    """
    return _measured(docs.select(F.struct("*").alias("row"), "lang", "source", "text"))


def _measured(df: DataFrame) -> DataFrame:
    """``row``, ``lang`` and ``source`` of ``df``, and the measures ``m`` of its ``text``."""
    df = df.withColumn("text", F.coalesce("text", F.lit("")))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    df = df.select(
        "row", "lang", "source", words(F.col("text")).alias("w"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
        F.char_length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("text", r"[^A-Z]+", "")).cast("long").alias("n_upper"),
    )
    window = lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(WINDOW)])
    df = df.withColumn("h", F.when(F.size("w") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("w") - WINDOW), window)))
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    df = df.withColumn("at", F.when(repeats, F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = lambda x, i: F.coalesce((x["h"] == F.get("at", i - 1)["h"]) | (x["h"] == F.get("at", i + 1)["h"]), F.lit(False))
    df = df.withColumn("at", F.sort_array(F.transform(F.filter("at", again), lambda x: x["i"])))
    covered = F.zip_with("at", F.slice("at", 2, F.size("at")), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    n = F.size("w").cast("long")
    # Exploding one element keeps the optimizer from moving filters on measures ahead and copying expressions into each use.
    return df.select("row", "lang", "source", F.explode(F.array(F.struct(
        n.alias("n_words"), "word_chars", "n_symbols", "n_upper", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
    ))).alias("m"))


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of its words in repeated passages."""
    return (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))


def ratios() -> dict[str, Column]:
    per = lambda a, b: F.col(f"m.{a}") / F.greatest(F.col(f"m.{b}"), F.lit(1))
    return {"symbol_ratio": per("n_symbols", "n_words"), "upper_ratio": per("n_upper", "word_chars"), "dup_line_ratio": per("n_dup_lines", "n_lines"), "repeat_ratio": per("n_repeat_words", "n_words"), "word_length": per("word_chars", "n_words")}


def fit_limits(measured: DataFrame) -> DataFrame:
    """One row per language and source: ``lang``, ``source``, ``n_docs`` and ``_limits``, a struct with a limit per measure.

    The limits are the group's own if at least ``MIN_GROUP`` of its documents pass the base rules, else those of its language
    if that has as many, else the corpus's; null if no document passes. The rows are checkpointed: sketches are
    randomised, and a lost executor must not lead to two different sets of limits in one run.
    """
    names = list(RATIOS)
    passed = ~base_failed()
    by_source = checkpoint(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(passed).alias("n"), *[F.kll_sketch_agg_double(F.when(passed, c)).alias(k) for k, c in ratios().items()]
    ))
    quantile = lambda k, q: F.kll_sketch_get_quantile_double(k, F.lit(q))
    limit = lambda k, spread: quantile(k, 0.75) + REACH * F.greatest(quantile(k, 0.75) - quantile(k, 0.25), F.lit(spread))
    limits = lambda least: F.when(F.col("n") >= least, F.struct(*[limit(k, spread).alias(k) for k, spread in RATIOS.items()]))
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in names]]
    by_lang = by_source.groupBy(F.col("lang").alias("of")).agg(*merged).select("of", limits(MIN_GROUP).alias("of_lang"))
    whole = by_source.agg(*merged).select(limits(1).alias("of_all"))
    groups = by_source.select("lang", "source", "n_docs", limits(MIN_GROUP).alias("own"))
    groups = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left").crossJoin(F.broadcast(whole))
    return checkpoint(groups.select("lang", "source", "n_docs", F.coalesce("own", "of_lang", "of_all").alias("_limits")))


def with_limits(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``_limits``, those of the row's language and source."""
    return join_groups(rows, limits, ["lang", "source"], "n_docs")


def judge(measured: DataFrame, limits: Column) -> DataFrame:
    """Add ``base_failed`` and ``kept``. Without limits, what passes the base rules is kept."""
    over = F.lit(False)
    for name, value in ratios().items():
        over = over | F.coalesce(value > limits[name], F.lit(False))
    return measured.select("row", "m", base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept"))


def filter_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, whatever these are called.

    Measures are taken again rather than kept beside the texts.
    """
    packed = with_limits(docs.select(F.struct("*").alias("doc"), "lang", "source"), fit_limits(with_measures(docs)))
    measured = _measured(packed.select(F.struct("doc", "_limits").alias("row"), "lang", "source", "doc.text"))
    return judge(measured, F.col("row._limits")).where("kept").select("row.doc.*")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    measured = checkpoint(with_measures(docs).select(F.struct("row.doc_id").alias("row"), "lang", "source", "m"))
    return judge(with_limits(measured, fit_limits(measured)), F.col("_limits")).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept"
    )
