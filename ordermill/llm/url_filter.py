"""URL filter: host and path rules, and path templates judged by the pages that rules or reviewers have labelled.

The paths of a host form a tree. A segment stays as it is if many pages have it, or if a fair share of its parent's pages do
and the parent has few different segments; all others are variable (ids, slugs) and become ``*``. Templates of one host and
depth whose labelled pages are blocked about equally often are merged, so that evidence adds up. A template is rejected if its
share of blocked pages, smoothed towards even odds, is high; one without labelled pages is allowed.

A rule labels only the paths that it names. Where a template with ``*`` mixes these with other paths, the rule's labels say
nothing about the others, and only the reviewers' labels count.
"""

from __future__ import annotations

import string
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import checkpoint, join_groups

#: Verdicts for a host with its subdomains and a path prefix; the longest rule that fits a page decides.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
#: Pages that always make a segment literal, and the share of its parent's pages that one with fewer needs.
MIN_PAGES, MIN_SHARE = 10, 0.02
#: Branches merge if their blocked share is within so many standard errors of the common one.
ERRORS = 2.0
PRIOR_PAGES, REJECT = 2.0, 0.9


def host(url: Column) -> Column:
    """Between ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule for ``host`` and ``path``, as a struct of ``rule`` and ``verdict``; null if none fits."""
    options = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + start))
        options.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*options) if options else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``, the page's host and path with variable segments as ``*``, to rows of ``host`` and ``path``.

    Each level counts the pages per parent and segment, which sums large hosts before the shuffle. What is joined back are
    the literal segments, and the parents themselves for pages that end there. Levels go on as long as two pages of one
    parent have a further segment; all segments of a page that is left alone are variable.
    """
    df = pages.withColumn("template", F.col("host")).withColumn("_segments", F.array_remove(F.split("path", "/"), ""))
    for depth in count():
        df = df.withColumn("_segment", F.get("_segments", F.lit(depth)))
        counts = checkpoint(df.groupBy("template", "_segment").agg(F.count(F.lit(1)).alias("_pages")))
        totals = counts.where("_segment is not null").groupBy("template").agg(F.sum("_pages").alias("total"), F.sum("_pages").alias("size"), F.count(F.lit(1)).alias("segments"))
        totals = checkpoint(totals)
        if (totals.agg(F.max("total")).first()[0] or 0) < 2:
            left = F.greatest(F.size("_segments") - depth, F.lit(0))
            return df.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), left))).drop("_segments", "_segment")
        few = (2 * F.col("segments") <= F.col("total")) & (F.col("_pages") >= MIN_SHARE * F.col("total"))
        common = join_groups(counts, totals, ["template"], "size").where((F.col("_pages") >= MIN_PAGES) | few).select("template", "_segment", "_pages", F.lit(True).alias("_literal"))
        common = common.where("_segment is not null").unionByName(counts.where("_segment is null").withColumn("_literal", F.lit(False)))
        df = join_groups(df, checkpoint(common), ["template", "_segment"], "_pages")
        step = F.when(F.col("_segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.when(F.col("_literal"), F.col("_segment")).otherwise("*")))
        df = checkpoint(df.withColumn("template", F.concat("template", step)).drop("_segment", "_literal"))


def template_verdicts(pages: DataFrame) -> DataFrame:
    """``template``, ``n_pages`` and ``rejected`` (null without labels) for pages of ``host``, ``template``, ``ruled`` (a rule decides) and ``blocked`` (null where unlabelled)."""
    depth = F.size(F.split("template", "/"))
    reviewed = F.when(~F.col("ruled"), F.col("blocked"))
    labels = lambda c: F.struct(F.count(c).alias("n"), F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias("bad"))
    counts = pages.groupBy("host", depth.alias("depth"), "template").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if("ruled").alias("n_ruled"), labels(F.col("blocked")).alias("all"), labels(reviewed).alias("reviewed")
    )
    mixed = F.contains("template", F.lit("/*")) & (F.col("n_ruled") < F.col("n_pages"))
    counts = checkpoint(counts.select("host", "depth", "template", "n_pages", F.when(mixed, F.col("reviewed")).otherwise(F.col("all")).alias("labels")))
    branch = counts.select("host", "depth", "template", "labels.*").where("n > 0")
    common = branch.groupBy("host", "depth").agg((F.sum("bad") / F.sum("n")).alias("share"))
    error = F.sqrt((F.col("share") * (1 - F.col("share")) + 0.25 / F.col("n")) / F.col("n"))
    alike = F.abs(F.col("bad") / F.col("n") - F.col("share")) <= ERRORS * error
    branch = branch.join(common, ["host", "depth"]).withColumn("merged", F.when(alike, F.lit("*")).otherwise(F.col("template")))
    pooled = branch.groupBy("host", "depth", "merged").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    purity = (F.col("bad") + PRIOR_PAGES / 2) / (F.col("n") + PRIOR_PAGES)
    judged = branch.drop("n", "bad").join(pooled, ["host", "depth", "merged"]).select("template", (purity >= REJECT).alias("rejected"))
    return checkpoint(counts.select("template", "n_pages").join(judged, "template", "left"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], reviewed: Column | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` of every page.

    ``reviewed`` may name a boolean column of ``pages``, true for pages that reviewers blocked; it labels pages
    that no rule decides. A null or malformed url has an empty host and path and is allowed.
    """
    known = reviewed.cast("boolean") if reviewed is not None else F.lit(None).cast("boolean")
    df = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), known.alias("known"))
    df = df.withColumn("found", longest_rule(rules))
    df = with_templates(df.withColumn("blocked", F.coalesce(F.col("found.verdict") == "block", "known")))
    verdicts = template_verdicts(df.withColumn("ruled", F.col("found").isNotNull()))
    df = join_groups(df, verdicts, ["template"], "n_pages")
    own = F.when(F.coalesce("known", (F.col("host") != "") & F.col("rejected"), F.lit(False)), "block").otherwise("allow")
    return df.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "template")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), RULES)
