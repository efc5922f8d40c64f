"""Customer profiles, RFM segments and lifecycle segments at snapshot dates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import SUM_MONEY, ratio
from ordermill.operators.retention import user_days

LIFECYCLE_CATEGORIES = ["new", "regular", "lost", "vip", "supervip"]


def customer_profile(orders: DataFrame | None, as_of: str, days: DataFrame | None = None) -> DataFrame:
    """One row per buyer: orders, spend, first and last order, days since the last order.

    ``days`` may pass precomputed ``user_days`` rows instead of ``orders``.
    """
    agg = (days if days is not None else user_days(orders)).groupBy("user_id").agg(
        F.sum("n").alias("n_orders"),
        F.sum("revenue").alias("revenue"),
        F.min("o_date").alias("first_date"),
        F.max("o_date").alias("last_date"),
    )
    return agg.select(
        F.col("user_id").cast("bigint"), F.col("n_orders").cast("bigint"),
        F.col("revenue").cast(SUM_MONEY), "first_date", "last_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).cast("int").alias("recency_days"),
    )


@dataclass(frozen=True)
class RfmThresholds:
    """Bounds of the recency, frequency and spend digits.

    R is 3 for ``0 <= days <= r3_days``, 2 up to ``r2_days``, else 1. F is 3
    from ``f3_orders`` orders, 2 from ``f2_orders``, else 1. M is 3 above
    ``m3_spend``, 2 from ``m2_spend`` up to ``m3_spend``, else 1.
    """

    r3_days: int = 45
    r2_days: int = 90
    f3_orders: int = 5
    f2_orders: int = 2
    m3_spend: float = 20000
    m2_spend: float = 10000


# Codes whose status is VIP; other codes are LOST when R is 1, else REGULAR.
VIP_CODES = ["333", "233", "323"]


def rfm_scores(orders: DataFrame | None, as_of: str, t: RfmThresholds = RfmThresholds(), days: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and spend per buyer with a three-digit code and a status.

    ``days`` may pass precomputed ``user_days`` rows instead of ``orders``.
    """
    agg = (days if days is not None else user_days(orders)).groupBy("user_id").agg(
        F.max("o_date").alias("last"), F.sum("n").alias("n_orders"), F.sum("revenue").alias("spend")
    )
    silent = F.datediff(F.lit(as_of).cast("date"), F.col("last"))
    r = F.when(silent.between(0, t.r3_days), "3").when(silent.between(t.r3_days + 1, t.r2_days), "2").otherwise("1")
    f = F.when(F.col("n_orders") >= t.f3_orders, "3").when(F.col("n_orders") >= t.f2_orders, "2").otherwise("1")
    m = (
        F.when(F.col("spend") > F.lit(t.m3_spend), "3")
        .when(F.col("spend") >= F.lit(t.m2_spend), "2")
        .otherwise("1")
    )
    scored = agg.select(
        F.col("user_id").cast("bigint"), silent.cast("int").alias("days"), F.col("n_orders").cast("bigint"),
        F.col("spend").cast(SUM_MONEY), F.concat(r, f, m).alias("code"),
    )
    status = (
        F.when(F.col("code").isin(*VIP_CODES), "VIP")
        .when(F.substring("code", 1, 1) == "1", "LOST")
        .otherwise("REGULAR")
    )
    return scored.withColumn("status", status)


def rfm_report(scores: DataFrame) -> DataFrame:
    """Buyers, revenue and shares per RFM code, with status totals of the rounded shares.

    Works on at most 27 code rows after one partial aggregate, so the
    totals and the per-status windows are tiny.
    """
    per_code = scores.groupBy("status", "code").agg(
        F.count(F.lit(1)).alias("users"), F.sum("spend").alias("spend")
    )
    everyone = Window.partitionBy()
    total_users = F.sum("users").over(everyone)
    total_spend = F.round(F.sum("spend").over(everyone), 0)
    rows = per_code.select(
        "status", "code", F.col("users").cast("bigint"),
        F.round(ratio(F.col("users") * 100, total_users), 2).cast("decimal(10,2)").alias("user_pct"),
        F.round("spend", 0).cast("bigint").alias("revenue"),
        F.round(ratio(F.col("spend") * 100, total_spend), 3).cast("decimal(10,3)").alias("revenue_pct"),
    )
    by_status = Window.partitionBy("status")
    out = rows.select(
        "*",
        F.sum("user_pct").over(by_status).cast("decimal(10,2)").alias("status_user_pct"),
        F.sum("revenue_pct").over(by_status).cast("decimal(10,3)").alias("status_revenue_pct"),
    )
    return out.orderBy(F.col("status_user_pct").desc(), F.col("user_pct").desc(), F.col("code"))


def rfm_reconciliation(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Segment buyers and spend against the base orders, in one row."""
    base = orders.agg(F.count_distinct("user_id").alias("base_users"), F.sum("price").alias("base_revenue"))
    seg = scores.agg(F.count(F.lit(1)).alias("segment_users"), F.sum("spend").alias("segment_revenue"))
    j = base.crossJoin(seg)
    return j.select(
        F.col("base_users").cast("bigint"), F.col("segment_users").cast("bigint"),
        F.coalesce("base_revenue", F.lit(0)).cast(SUM_MONEY).alias("base_revenue"),
        F.coalesce("segment_revenue", F.lit(0)).cast(SUM_MONEY).alias("segment_revenue"),
        (F.col("base_users") == F.col("segment_users")).alias("users_match"),
        (F.coalesce("base_revenue", F.lit(0)) == F.coalesce("segment_revenue", F.lit(0))).alias("revenue_match"),
    )


# ---------------------------------------------------------------------------
# Lifecycle segments
# ---------------------------------------------------------------------------
@dataclass(frozen=True)
class LifecycleRules:
    """Thresholds of the lifecycle segments.

    new: one order at most ``new_days`` old; lost: one older order, or a
    cheap repeat buyer (first price <= ``vip_price``) silent for at least
    ``lost_days``; regular: a cheap repeat buyer seen within ``lost_days - 1``
    days; vip / supervip: a dear repeat buyer (first price > ``vip_price``)
    whose cadence is at least / at most ``supervip_cadence`` and below.
    """

    new_days: int = 90
    lost_days: int = 121
    vip_price: float = 50000
    supervip_cadence: int = 60


def _snapshot_array(as_of_dates: list[str]) -> Column:
    return F.array(*[F.lit(d).cast("date") for d in sorted(as_of_dates)])


def _lifecycle_state(orders: DataFrame, as_of_dates: list[str], rules: LifecycleRules) -> DataFrame:
    """Segment, and revenue to date, of every buyer at every snapshot.

    Instead of copying every order once per snapshot, each order is tagged
    with the first snapshot on or after its date (an expression over the
    bounded snapshot list, no join), orders collapse to one row per
    (user, snapshot interval), and running totals over those few rows per
    user give the state at every later snapshot. Each (snapshot, user) row
    is produced once, so the work grows with the output, not with
    orders times snapshots.
    """
    snaps = _snapshot_array(as_of_dates)
    first_snap = F.array_min(F.filter(snaps, lambda d: d >= F.col("o_date")))
    tagged = orders.select("user_id", "id_o", "price", "o_date", first_snap.alias("bucket")).where(
        F.col("bucket").isNotNull()
    )
    # Earliest order by (o_date, id_o): first the cheapest id per day, then the
    # earliest day. Both steps are min_by on primitive keys, so they stay hash
    # aggregates (a struct key would force a sort-based aggregate).
    daily = tagged.groupBy("user_id", "bucket", "o_date").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("price", "id_o").alias("p_day"), F.sum("price").alias("rev"),
    )
    per_bucket = daily.groupBy("user_id", "bucket").agg(
        F.sum("n").alias("n"),
        F.min("o_date").alias("first_date"),
        F.max("o_date").alias("last_date"),
        F.min_by("p_day", "o_date").alias("p_first"),
        F.sum("rev").alias("rev"),
    )
    return snapshot_states(per_bucket, as_of_dates, rules)


def running_states(per_bucket: DataFrame, rules: LifecycleRules = LifecycleRules()) -> DataFrame:
    """What each row says of its user until the next one's ``bucket``: revenue to date, the segment, and its one change as time passes.

    A row sums up the orders since the user's previous one, dated up to the day ``bucket``: their number ``n`` and
    revenue ``rev``, ``first_date``, ``last_date``, and ``p_first``, the price of the earliest. Without another order,
    the segment is ``before`` up to the day ahead of ``turns``, and ``after`` from then on.
    """
    w = Window.partitionBy("user_id").orderBy("bucket")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    state = per_bucket.select(
        "user_id", "bucket", "last_date",
        F.sum("n").over(running).alias("n"),
        F.min("first_date").over(running).alias("first_date"),
        F.first("p_first").over(running).alias("p"),
        F.sum("rev").over(running).alias("revenue"),
        F.lead("bucket").over(w).alias("next_bucket"),
    )
    once, cheap = F.col("n") == 1, F.col("p") <= F.lit(rules.vip_price)
    # round(days / n - 1) exceeds the bound from days = n * (bound + 1.5) on
    slow = F.least(F.ceil(F.col("n") * (2 * rules.supervip_cadence + 3) / 2), F.lit(1_000_000)).cast("int")
    return state.select(
        "user_id", "bucket", "next_bucket", "revenue",
        F.when(once, "new").when(cheap, "regular").otherwise("supervip").alias("before"),
        F.when(once | cheap, "lost").otherwise("vip").alias("after"),
        F.when(once, F.date_add("last_date", rules.new_days + 1)).when(cheap, F.date_add("last_date", rules.lost_days))
        .otherwise(F.date_add("first_date", slow)).alias("turns"),
    )


def snapshot_states(per_bucket: DataFrame, as_of_dates: list[str], rules: LifecycleRules = LifecycleRules()) -> DataFrame:
    """Segment, and revenue to date, of every buyer at every snapshot from one row per (user, ``bucket``), as in ``running_states``."""
    valid = F.filter(
        _snapshot_array(as_of_dates),
        lambda d: (d >= F.col("bucket")) & (F.col("next_bucket").isNull() | (d < F.col("next_bucket"))),
    )
    snap = running_states(per_bucket, rules).select("*", F.explode(valid).alias("as_of"))
    category = F.when(F.col("as_of") < F.col("turns"), F.col("before")).otherwise(F.col("after"))
    return snap.select("as_of", F.col("user_id").cast("bigint"), category.alias("category"), "revenue")


def lifecycle_segments(orders: DataFrame, as_of_dates: list[str], rules: LifecycleRules = LifecycleRules()) -> DataFrame:
    """Label each buyer with a lifecycle segment at each snapshot date.

    Over the orders dated on or before a snapshot: ``n`` orders, ``days``
    since the last one, ``cadence = round(days since the first / n - 1)``
    and ``p``, the price of the earliest order by ``(o_date, id_o)``. See
    ``LifecycleRules`` for the segment bounds.
    """
    return _lifecycle_state(orders, as_of_dates, rules).select("as_of", "user_id", "category")


def lifecycle_revenue(orders: DataFrame, as_of_dates: list[str], rules: LifecycleRules = LifecycleRules()) -> DataFrame:
    """Per snapshot and segment: buyers and the revenue of their orders dated on or before the snapshot.

    Computed in the same pass as the segments, from running revenue over
    (user, snapshot interval) rows. Segments nobody is in have 0 buyers and 0 revenue.
    """
    state = _lifecycle_state(orders, as_of_dates, rules)
    agg = state.groupBy("as_of", "category").agg(
        F.count(F.lit(1)).alias("users"), F.sum("revenue").alias("revenue")
    )
    spark = orders.sparkSession
    grid = spark.range(1).select(F.explode(_snapshot_array(as_of_dates)).alias("as_of")).crossJoin(
        spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in LIFECYCLE_CATEGORIES])).alias("category"))
    )
    return F.broadcast(grid).join(agg, ["as_of", "category"], "left").select(
        "as_of", "category", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
    )


def lifecycle_counts(segments: DataFrame, as_of_dates: list[str]) -> DataFrame:
    """Buyers per segment per snapshot, with 0 for segments nobody is in."""
    spark = segments.sparkSession
    grid = spark.range(1).select(
        F.explode(_snapshot_array(as_of_dates)).alias("as_of"),
    ).crossJoin(spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in LIFECYCLE_CATEGORIES])).alias("category")))
    counts = segments.groupBy("as_of", "category").agg(F.count(F.lit(1)).alias("users"))
    return F.broadcast(grid).join(counts, ["as_of", "category"], "left").select(
        "as_of", "category", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


def lifecycle_reconciliation(orders: DataFrame, segments: DataFrame, as_of_dates: list[str]) -> DataFrame:
    """Per snapshot: base buyers and ``ceil`` of revenue against the segmented ones.

    Revenue up to each snapshot comes from per-snapshot-interval sums and a
    running total over the (bounded) snapshot list.
    """
    snaps = _snapshot_array(as_of_dates)
    tagged = orders.select(
        "user_id", "price", F.array_min(F.filter(snaps, lambda d: d >= F.col("o_date"))).alias("bucket")
    ).where(F.col("bucket").isNotNull())
    per_user_bucket = tagged.groupBy("user_id", "bucket").agg(F.sum("price").alias("rev"))
    w = Window.partitionBy("user_id").orderBy("bucket")
    user_state = per_user_bucket.select(
        "user_id", "bucket",
        F.sum("rev").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rev"),
        F.lead("bucket").over(w).alias("next_bucket"),
    )
    valid = F.filter(snaps, lambda d: (d >= F.col("bucket")) & (F.col("next_bucket").isNull() | (d < F.col("next_bucket"))))
    per_snap_user = user_state.select("user_id", "rev", F.explode(valid).alias("as_of"))
    joined = per_snap_user.join(segments.select("as_of", "user_id", F.lit(True).alias("seg")), ["as_of", "user_id"], "left")
    agg = joined.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("base_users"),
        F.sum(F.when(F.col("seg"), 1).otherwise(0)).alias("segment_users"),
        F.sum("rev").alias("base_rev"),
        F.sum(F.when(F.col("seg"), F.col("rev"))).alias("seg_rev"),
    )
    return agg.select(
        "as_of", F.col("base_users").cast("bigint"), F.col("segment_users").cast("bigint"),
        F.ceil("base_rev").cast("bigint").alias("base_revenue"),
        F.ceil(F.coalesce("seg_rev", F.lit(0))).cast("bigint").alias("segment_revenue"),
    )


def lifecycle_trend(counts: DataFrame, as_of_dates: list[str]) -> DataFrame:
    """Segment sizes side by side, one column per snapshot, plus the mean change in percent.

    Changes whose previous count is 0 are skipped; NULL when all are.
    """
    dates = sorted(as_of_dates)
    names = [f"users_{d[:4]}_{d[5:7]}" for d in dates]
    keys = [f"{d[:4]}_{d[5:7]}" for d in dates]
    pivoted = (
        counts.withColumn("_key", F.concat(F.lit("users_"), F.date_format("as_of", "yyyy_MM")))
        .groupBy("category").pivot("_key", [f"users_{k}" for k in keys]).agg(F.first("users"))
    )
    changes = [
        F.when(F.col(prev) != 0, (ratio(cur, prev) - 1) * 100)
        for prev, cur in zip(names[:-1], names[1:])
    ]
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in changes), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0)) for c in changes), F.lit(0))
    mean = F.when(present > 0, F.round(total / present, 2))
    return pivoted.select(
        "category", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
        mean.cast("decimal(10,2)").alias("mean_change_pct"),
    )


def lifecycle_transitions(segments: DataFrame, as_of_dates: list[str]) -> DataFrame:
    """Buyers moving between segments from one snapshot to the next (``none`` = not segmented before)."""
    dates = sorted(as_of_dates)
    spark = segments.sparkSession
    pairs = spark.createDataFrame(
        list(zip(dates[:-1], dates[1:])), "from_as_of string, to_as_of string"
    ).select(F.col("from_as_of").cast("date"), F.col("to_as_of").cast("date"))
    later = segments.join(F.broadcast(pairs), segments["as_of"] == pairs["to_as_of"]).select(
        "from_as_of", "to_as_of", "user_id", F.col("category").alias("to_category")
    )
    earlier = segments.select(F.col("as_of").alias("from_as_of"), "user_id", F.col("category").alias("from_category"))
    moved = later.join(earlier, ["from_as_of", "user_id"], "left").fillna("none", ["from_category"])
    return moved.groupBy("from_as_of", "to_as_of", "from_category", "to_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("users")
    )
